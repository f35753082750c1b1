-- Sum and count of values per key per five-second window.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT pair_key, time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start, sum(value)::BIGINT AS value_sum, count(*) AS value_count FROM v GROUP BY ALL
