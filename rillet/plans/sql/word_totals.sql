-- Occurrences of each space-separated word.
WITH w AS (
  SELECT line_no, arrived_at, unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                                         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word FROM text_lines)
SELECT word, count(*) AS word_count FROM w GROUP BY word
