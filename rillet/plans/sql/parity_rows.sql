-- Rows with their parity partition.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT seq, value, (CASE WHEN value % 2 = 0 THEN 0 ELSE 1 END)::INT AS partition_id FROM v
