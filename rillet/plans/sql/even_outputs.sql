-- Rows tagged even.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT seq, value, ['even'] AS tags FROM n WHERE value % 2 = 0
