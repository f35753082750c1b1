-- Union of left and right rows summed per two-second window.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start, sum(value)::BIGINT AS value_sum, count(*) AS row_count FROM v WHERE source_name IN ('left', 'right') GROUP BY ALL
