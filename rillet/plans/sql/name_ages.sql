-- Each request with the greatest age of its exact name.
WITH ages AS (SELECT name, max(age) AS age FROM people GROUP BY name)
SELECT request_id, r.name, a.age, coalesce(r.name, 'null') || ',' || coalesce(a.age::VARCHAR, 'null') AS line
FROM name_requests r LEFT JOIN ages a ON r.name = a.name
