-- Countries whose area changed between consecutive snapshots.
WITH inv AS (
  SELECT snapshot_id, country, max(area) AS area FROM (
    SELECT snapshot_id, area, unnest(CASE WHEN countries = '' THEN [''] WHEN regexp_replace(countries, ',+$', '') = '' THEN []::VARCHAR[]
                                          ELSE string_split(regexp_replace(countries, ',+$', ''), ',') END) AS country FROM area_snapshots)
  GROUP BY ALL)
, ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev FROM (SELECT DISTINCT snapshot_id FROM area_snapshots)),
pairs AS (SELECT * FROM ids WHERE prev IS NOT NULL),
old AS (SELECT p.snapshot_id, i.country, i.area FROM pairs p JOIN inv i ON i.snapshot_id = p.prev),
new AS (SELECT p.snapshot_id, i.country, i.area FROM pairs p JOIN inv i ON i.snapshot_id = p.snapshot_id)
SELECT coalesce(new.snapshot_id, old.snapshot_id) AS snapshot_id, coalesce(new.country, old.country) AS country, old.area AS old_area, new.area AS new_area
FROM old FULL OUTER JOIN new ON old.snapshot_id = new.snapshot_id AND old.country = new.country
WHERE old.area IS DISTINCT FROM new.area
