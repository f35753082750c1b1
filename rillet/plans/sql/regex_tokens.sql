-- Tokens of each line split on runs of characters outside [A-Za-z0-9_], trailing empties dropped.
WITH s AS (SELECT line_no, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS parts FROM text_lines),
k AS (SELECT line_no, parts, list_max(list_transform(range(1, len(parts) + 1), lambda i: CASE WHEN parts[i] = '' THEN 0 ELSE i END)) AS last FROM s)
SELECT line_no, (pos - 1)::INT AS pos, token FROM (
    SELECT line_no, unnest(CASE WHEN len(parts) <= 1 THEN parts ELSE parts[1:last] END) AS token,
           generate_subscripts(CASE WHEN len(parts) <= 1 THEN parts ELSE parts[1:last] END, 1) AS pos
    FROM k)
