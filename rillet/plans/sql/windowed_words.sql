-- Word counts per two-second window.
WITH w AS (
  SELECT line_no, arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                                         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word FROM text_lines)
SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS window_start, time_bucket(INTERVAL 2 SECOND, arrived_at) + INTERVAL 2 SECOND AS window_end, word, count(*) AS word_count FROM w GROUP BY ALL
