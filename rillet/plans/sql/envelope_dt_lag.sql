-- Per hour of arrival: decodable envelopes, those with a readable dt, and the mean and greatest lag
-- in seconds from dt (read as UTC) to the broker time.
WITH msgs AS (
    SELECT DISTINCT topic_partition, kafka_offset, kafka_ts, payload FROM envelope_msgs
), t AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM msgs
), d AS (
    SELECT kafka_ts, j ->> '$.dt' AS dt,
           CASE WHEN json_type(j -> '$.data') = 'ARRAY' THEN true
                WHEN json_type(j -> '$.data') = 'VARCHAR' AND json_valid(j ->> '$.data')
                     AND json_type((j ->> '$.data')::JSON) = 'ARRAY' THEN true
                ELSE false END AS ok
    FROM t WHERE j IS NOT NULL
), l AS (
    SELECT kafka_ts,
           (epoch_us(kafka_ts) - epoch_us(try_strptime(dt, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC')) / 1000000.0 AS lag
    FROM d WHERE ok
)
SELECT time_bucket(INTERVAL 1 HOUR, kafka_ts) AS window_start, count(*) AS record_count, count(lag) AS dated_count,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
