-- Alert-count rows per minute: alerts met in Initial, in W or X, in Y, in Z, total, minute text.
WITH RECURSIVE e AS (
    SELECT DISTINCT event_seq, source_address, event_type, emitted_at FROM protocol_events WHERE event_type IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY source_address ORDER BY event_seq) AS rn FROM e
), t(src, ev, nx) AS (
    VALUES ('Initial', 'a', 'W'), ('Initial', 'c', 'X'), ('W', 'b', 'Y'), ('X', 'b', 'Y'), ('X', 'd', 'Z'),
           ('Y', 'e', 'Z'), ('Z', 'g', 'Initial')
), walk AS (
    SELECT o.source_address, o.rn, o.event_seq, o.event_type, o.emitted_at, 'Initial' AS state,
           t.nx IS NOT NULL AS legal, coalesce(t.nx, 'Initial') AS next_state
    FROM o LEFT JOIN t ON t.src = 'Initial' AND t.ev = o.event_type
    WHERE o.rn = 1
    UNION ALL
    SELECT o.source_address, o.rn, o.event_seq, o.event_type, o.emitted_at, w.next_state,
           t.nx IS NOT NULL, coalesce(t.nx, w.next_state)
    FROM walk w JOIN o ON o.source_address = w.source_address AND o.rn = w.rn + 1
    LEFT JOIN t ON t.src = w.next_state AND t.ev = o.event_type
)

SELECT count(*) FILTER (WHERE state = 'Initial') AS initial_alerts, count(*) FILTER (WHERE state IN ('W', 'X')) AS opening_alerts,
       count(*) FILTER (WHERE state = 'Y') AS middle_alerts, count(*) FILTER (WHERE state = 'Z') AS closing_alerts,
       count(*) AS total, strftime(time_bucket(INTERVAL 1 MINUTE, emitted_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time
FROM walk WHERE NOT legal GROUP BY time_bucket(INTERVAL 1 MINUTE, emitted_at)
