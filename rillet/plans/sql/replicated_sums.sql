-- Per two-second window and each of 4 replicas, the window sum.
WITH n AS (SELECT DISTINCT ON (seq) * FROM number_events), v AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start, r.replica::INT AS replica, sum(value)::BIGINT AS value_sum FROM v, range(4) r(replica) GROUP BY ALL
