-- Requested names without an age, with counts and absence.
WITH ages AS (SELECT name, max(age) AS age FROM people GROUP BY name)
SELECT r.name, count(*) AS request_count, bool_or(a.name IS NULL) AS absent
FROM name_requests r LEFT JOIN ages a ON r.name = a.name WHERE a.age IS NULL GROUP BY r.name
