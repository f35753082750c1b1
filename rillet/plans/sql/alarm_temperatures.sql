-- Each stroke-risk alarm with the patient's latest temperature reading at or before its third reading.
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
, a AS (SELECT * FROM scores WHERE type = 'HR' AND risk >= 1 AND userid IS NOT NULL),
b AS (SELECT * FROM scores WHERE type = 'SBP' AND risk >= 2),
c AS (SELECT * FROM scores WHERE type = 'HR' AND risk >= 3),
ab AS (
    SELECT a.userid, a.topic_partition ap, a.kafka_offset ao, a.kafka_ts ats, a.risk ar,
           b.topic_partition bp, b.kafka_offset bo, b.kafka_ts bts, b.risk br
    FROM a JOIN b ON a.userid = b.userid
    WHERE (a.kafka_ts, a.topic_partition, a.kafka_offset) < (b.kafka_ts, b.topic_partition, b.kafka_offset)
      AND epoch_us(b.kafka_ts) - epoch_us(a.kafka_ts) < 10000000
)
, alarms AS (SELECT ab.userid, c.kafka_ts AS third_ts, ap AS first_partition, ao AS first_offset, bp AS second_partition, bo AS second_offset,
       c.topic_partition AS third_partition, c.kafka_offset AS third_offset,
       (ar + br + c.risk)::INT AS severity,
       'Stroke Risk Alert : { Patient : ' || ab.userid || ', Severity : ' || (ar + br + c.risk)::INT || ' }' AS alarm_line
FROM ab JOIN c ON ab.userid = c.userid
WHERE (bts, bp, bo) < (c.kafka_ts, c.topic_partition, c.kafka_offset)
  AND epoch_us(c.kafka_ts) - epoch_us(ats) < 10000000
),
temps AS (
    SELECT userid, value, risk,
           epoch_us(kafka_ts)::HUGEINT * 1000000000000000 + topic_partition::HUGEINT * 1000000000000 + kafka_offset AS k
    FROM scores WHERE type = 'TEMP' AND value IS NOT NULL
),
marks AS (
    SELECT *, epoch_us(third_ts)::HUGEINT * 1000000000000000 + third_partition::HUGEINT * 1000000000000 + third_offset AS k3
    FROM alarms
)
SELECT first_partition, first_offset, second_partition, second_offset, third_partition, third_offset, m.userid,
       t.value AS temp_value, t.risk AS temp_risk
FROM marks m ASOF LEFT JOIN temps t ON m.userid = t.userid AND m.k3 >= t.k
