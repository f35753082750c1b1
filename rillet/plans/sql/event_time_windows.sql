-- Per key, 3 s event-time windows of the lines kept under a 10 s watermark.
WITH l AS (SELECT DISTINCT ON (line_no) line_no, line FROM timed_lines),
f AS (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM l),
p AS (SELECT line_no, fields[1] AS key, TRY_CAST(fields[2] AS BIGINT) AS ts_ms FROM f
      WHERE len(fields) >= 2 AND regexp_full_match(fields[2], '-?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL),
m AS (SELECT *, ts_ms - (ts_ms % 3000 + 3000) % 3000 AS window_start_ms,
             max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms FROM p),
k AS (SELECT *, coalesce(window_start_ms + 3000 <= watermark_ms, false) AS late FROM m)
SELECT key, window_start_ms, window_start_ms + 3000 AS window_end_ms, count(*) AS row_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
  '(' || key || '),' || count(*) || ',' || strftime(make_timestamp(min(ts_ms) * 1000), '%Y-%m-%d %H:%M:%S,%g') || ','
  || strftime(make_timestamp(max(ts_ms) * 1000), '%Y-%m-%d %H:%M:%S,%g') || ','
  || strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S,%g') || ','
  || strftime(make_timestamp((window_start_ms + 3000) * 1000), '%Y-%m-%d %H:%M:%S,%g') AS report_line
FROM k WHERE NOT late GROUP BY key, window_start_ms
