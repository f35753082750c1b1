-- List l_words after pushing every word at the head in (line_no, position) order.
WITH w AS (
    SELECT line_no, unnest(arr) AS word, generate_subscripts(arr, 1) AS pos
    FROM (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                               ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS arr FROM text_lines)
)
SELECT 'l_words' AS list_key, (row_number() OVER (ORDER BY line_no DESC, pos DESC) - 1)::BIGINT AS list_index, word FROM w
