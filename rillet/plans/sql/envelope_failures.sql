-- Envelopes that cannot be flattened, with the first failing reason.
WITH msgs AS (SELECT DISTINCT topic_partition, kafka_offset, payload FROM envelope_msgs),
t AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM msgs),
r AS (
    SELECT topic_partition, kafka_offset,
           CASE WHEN j IS NULL THEN 'not_json'
                WHEN json_type(j -> '$.data') IS NULL OR json_type(j -> '$.data') = 'NULL' THEN 'no_data'
                WHEN NOT (json_type(j -> '$.data') = 'ARRAY'
                          OR (json_type(j -> '$.data') = 'VARCHAR' AND coalesce(json_valid(j ->> '$.data'), false)
                              AND json_type((j ->> '$.data')::JSON) = 'ARRAY')) THEN 'bad_data' END AS reason,
           payload
    FROM t
)
SELECT topic_partition, kafka_offset, reason, payload FROM r WHERE reason IS NOT NULL
