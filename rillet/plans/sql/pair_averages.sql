-- Per key, the truncated mean of each two consecutive values.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT pair_key, pair_index, max(seq) AS last_seq, (sum(value::HUGEINT) // 2)::BIGINT AS average FROM (
  SELECT *, (row_number() OVER (PARTITION BY pair_key ORDER BY seq) - 1) // 2 AS pair_index FROM v)
GROUP BY pair_key, pair_index HAVING count(*) = 2
