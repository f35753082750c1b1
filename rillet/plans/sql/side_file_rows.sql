-- Every request with the side file's lines in file order.
WITH s AS (SELECT list(line ORDER BY line_no) AS side_text FROM side_lines)
SELECT request_id, side_text, coalesce(name, 'null') || '[' || array_to_string(side_text, ', ') || ']' AS line
FROM name_requests, s
