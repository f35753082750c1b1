-- {ip, info} documents of well-formed log records.
WITH msgs AS (
    SELECT DISTINCT ON (topic_partition, kafka_offset) topic_partition, kafka_offset, kafka_ts, line FROM log_lines
), s AS (
    SELECT *, regexp_replace(line, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS st FROM msgs
), f AS (
    SELECT *, CASE WHEN st = '' THEN [''] WHEN regexp_replace(st, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(st, ',+$', ''), ',') END AS fields FROM s
), p AS (
    SELECT *, CASE WHEN line IS NULL THEN 'null_line' WHEN st = '' THEN 'empty' WHEN len(fields) < 2 THEN 'missing_info' END AS reason FROM f
), docs AS (SELECT topic_partition, kafka_offset, kafka_ts, fields[1] AS ip, fields[2] AS info FROM p WHERE reason IS NULL)
SELECT topic_partition, kafka_offset, ip, info FROM docs
