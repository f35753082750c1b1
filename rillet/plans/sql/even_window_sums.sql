-- Sum of even values per two-second window.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start, time_bucket(INTERVAL 2 SECOND, arrived_at) + INTERVAL 2 SECOND AS window_end, sum(value)::BIGINT AS value_sum FROM v WHERE value % 2 = 0 GROUP BY ALL
