-- Delimited segments with one buffer per pair_key.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
, s AS (SELECT *, coalesce(sum((value = 1)::INT) OVER (PARTITION BY pair_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM v),
segs AS (SELECT pair_key, seg, string_agg(value::VARCHAR || ' ', '' ORDER BY seq) AS segment_text, count(*) AS value_count FROM s WHERE value <> 1 GROUP BY pair_key, seg)
SELECT s.pair_key, s.seq AS closing_seq, segment_text, value_count FROM s JOIN segs USING (pair_key, seg) WHERE s.value = 1
