-- The newest snapshot's country -> area rows.
WITH inv AS (
  SELECT snapshot_id, country, max(area) AS area FROM (
    SELECT snapshot_id, area, unnest(CASE WHEN countries = '' THEN [''] WHEN regexp_replace(countries, ',+$', '') = '' THEN []::VARCHAR[]
                                          ELSE string_split(regexp_replace(countries, ',+$', ''), ',') END) AS country FROM area_snapshots)
  GROUP BY ALL)
SELECT country, area, snapshot_id FROM inv WHERE snapshot_id = (SELECT max(snapshot_id) FROM area_snapshots)
