-- Left values plus ten and right values as text.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT seq, source_name AS side, CASE WHEN source_name = 'left' THEN value + 10 END::BIGINT AS out_long, CASE WHEN source_name = 'right' THEN 'string_' || value::VARCHAR END AS out_text FROM n WHERE source_name IN ('left', 'right')
