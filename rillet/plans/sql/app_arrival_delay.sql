-- Per app and arrival hour: events, greatest delay and events more than a minute late.
WITH msgs AS (
    SELECT DISTINCT ON (topic_partition, kafka_offset) topic_partition, kafka_offset, kafka_ts, payload FROM app_event_msgs
), t AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM msgs
), d AS (
    SELECT topic_partition, kafka_offset, kafka_ts, j IS NOT NULL AS obj,
        CASE WHEN json_type(j -> '$.AppId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.AppId' AS BIGINT)
             WHEN json_type(j -> '$.AppId') = 'VARCHAR' AND regexp_full_match(j ->> '$.AppId', '[0-9]+') THEN TRY_CAST(j ->> '$.AppId' AS BIGINT) END AS app_id,
        CASE WHEN json_type(j -> '$.ProjId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.ProjId' AS BIGINT)
             WHEN json_type(j -> '$.ProjId') = 'VARCHAR' AND regexp_full_match(j ->> '$.ProjId', '[0-9]+') THEN TRY_CAST(j ->> '$.ProjId' AS BIGINT) END AS proj_id,
        CASE WHEN json_type(j -> '$.ReceivedTimeStamp') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.ReceivedTimeStamp' AS BIGINT)
             WHEN json_type(j -> '$.ReceivedTimeStamp') = 'VARCHAR' AND regexp_full_match(j ->> '$.ReceivedTimeStamp', '[0-9]+') THEN TRY_CAST(j ->> '$.ReceivedTimeStamp' AS BIGINT) END AS received_ms,
        CASE WHEN json_type(j -> '$.value') <> 'NULL' THEN (j -> '$.value')::VARCHAR END AS value_json,
        j -> '$.value' AS value
    FROM t
), ev AS (
    SELECT *, CASE WHEN NOT obj THEN 'malformed' WHEN app_id IS NULL OR received_ms IS NULL THEN 'incomplete' ELSE 'ok' END AS status FROM d
), ok AS (SELECT * FROM ev WHERE status = 'ok')
SELECT app_id, time_bucket(INTERVAL 1 HOUR, kafka_ts) AS window_start, count(*) AS event_count, max(epoch_us(kafka_ts) // 1000 - received_ms) AS max_delay_ms, count(*) FILTER (WHERE epoch_us(kafka_ts) // 1000 - received_ms > 60000) AS late_count FROM ok GROUP BY ALL
