-- Every request with the sorted list of side line numbers.
WITH s AS (SELECT list(line_no ORDER BY line_no) AS side_set FROM side_lines)
SELECT request_id, side_set,
       coalesce(name, 'null') || ': [' || array_to_string(side_set, ', ') || ']' AS line
FROM name_requests, s
