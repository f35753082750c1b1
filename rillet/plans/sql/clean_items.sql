-- Enriched envelope items: area from the snapshot in force set (or removed), envelope dt set (or removed).
WITH msgs AS (
    SELECT DISTINCT topic_partition, kafka_offset, kafka_ts, payload FROM envelope_msgs
), t AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM msgs
), d AS (
    SELECT topic_partition, kafka_offset, kafka_ts, j ->> '$.countryCode' AS cc, j ->> '$.dt' AS dt,
           CASE WHEN json_type(j -> '$.data') = 'ARRAY' THEN j -> '$.data'
                WHEN json_type(j -> '$.data') = 'VARCHAR' AND json_valid(j ->> '$.data')
                     AND json_type((j ->> '$.data')::JSON) = 'ARRAY' THEN (j ->> '$.data')::JSON END AS items
    FROM t WHERE j IS NOT NULL
), ok AS (
    SELECT * FROM d WHERE items IS NOT NULL
), versions AS (
    SELECT snapshot_id, min(read_at) AS read_at FROM area_snapshots GROUP BY snapshot_id
), inv AS (
    SELECT snapshot_id, country, max(area) AS area FROM (
        SELECT snapshot_id, area, unnest(CASE WHEN countries = '' THEN [''] WHEN regexp_replace(countries, ',+$', '') = '' THEN []::VARCHAR[]
                                              ELSE string_split(regexp_replace(countries, ',+$', ''), ',') END) AS country
        FROM area_snapshots)
    GROUP BY ALL
), rec AS (
    SELECT ok.*, coalesce(v.snapshot_id, (SELECT arg_min(snapshot_id, read_at) FROM versions)) AS sid
    FROM ok ASOF LEFT JOIN versions v ON ok.kafka_ts >= v.read_at
), enr AS (
    SELECT rec.*, inv.area FROM rec LEFT JOIN inv ON inv.snapshot_id = rec.sid AND inv.country = rec.cc
), items AS (
    SELECT kafka_ts, area, unnest(json_extract(items, '$[*]')) AS item FROM enr
)

, flat AS (
    SELECT topic_partition, kafka_offset, cc, area, dt, unnest(json_extract(items, '$[*]')) AS item,
           generate_subscripts(json_extract(items, '$[*]'), 1) AS i
    FROM enr
)
SELECT topic_partition, kafka_offset, (i - 1)::INT AS pos, cc AS country_code, area,
       json_merge_patch(item, json_object('area', area, 'dt', dt))::VARCHAR AS item_json
FROM flat
