-- Vital messages that cannot become a reading, with the first failing reason.
WITH msgs AS (
    SELECT DISTINCT ON (topic_partition, kafka_offset) topic_partition, kafka_offset, payload FROM vital_msgs
), t AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM msgs
)
SELECT topic_partition, kafka_offset,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN j ->> '$.userid' IS NULL THEN 'no_userid'
            WHEN j ->> '$.type' IS NULL THEN 'no_type'
            WHEN j ->> '$.value' IS NULL THEN 'no_value'
            WHEN NOT (json_type(j -> '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                      OR (json_type(j -> '$.value') = 'VARCHAR'
                          AND regexp_full_match(j ->> '$.value', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
            THEN 'bad_value' END AS reason,
       payload
FROM t
WHERE j IS NULL OR j ->> '$.userid' IS NULL OR j ->> '$.type' IS NULL OR j ->> '$.value' IS NULL
   OR NOT (json_type(j -> '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (json_type(j -> '$.value') = 'VARCHAR'
               AND regexp_full_match(j ->> '$.value', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
