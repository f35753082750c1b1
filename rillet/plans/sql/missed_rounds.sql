-- Gaps longer than 60 s between consecutive readings of one patient and type.
WITH scores AS (
WITH msgs AS (
    SELECT DISTINCT ON (topic_partition, kafka_offset) topic_partition, kafka_offset, kafka_ts, payload
    FROM vital_msgs
), obj AS (
    SELECT *, payload::JSON AS j FROM msgs
    WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
), r AS (
    SELECT topic_partition, kafka_offset, kafka_ts,
           j ->> '$.userid' AS userid, j ->> '$.type' AS type,
           CASE WHEN json_type(j -> '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j ->> '$.value')::DOUBLE
                WHEN json_type(j -> '$.value') = 'VARCHAR'
                     AND regexp_full_match(j ->> '$.value', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN (j ->> '$.value')::DOUBLE END AS value
    FROM obj
)
SELECT topic_partition, kafka_offset, kafka_ts, userid, type, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN type = 'HR' THEN (value <= 50)::INT + (value <= 40)::INT + (value >= 91)::INT + (value >= 110)::INT + (value >= 131)::INT
            WHEN type = 'SBP' THEN (value <= 110)::INT + (value <= 100)::INT + (value <= 90)::INT + 3 * (value >= 220)::INT
            WHEN type = 'TEMP' THEN (value <= 36)::INT + 2 * (value <= 35)::INT + (value >= 38.1::DOUBLE)::INT + (value >= 39.1::DOUBLE)::INT
            ELSE 0 END AS risk
FROM r
)

, r AS (SELECT userid, type, kafka_ts,
               lead(kafka_ts) OVER (PARTITION BY userid, type ORDER BY kafka_ts, topic_partition, kafka_offset) AS next_ts
        FROM scores WHERE type IN ('HR', 'SBP', 'TEMP') AND value IS NOT NULL AND userid IS NOT NULL)
SELECT userid, type, kafka_ts AS last_ts, next_ts, (epoch_us(next_ts) - epoch_us(kafka_ts)) / 1000000.0 AS gap_seconds
FROM r WHERE next_ts IS NOT NULL AND (epoch_us(next_ts) - epoch_us(kafka_ts)) / 1000000.0 > 60
