-- Protocol state machine per address in event_seq order; one alert per illegal event.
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
, a AS (SELECT *, CASE WHEN source_address < 0 THEN source_address::BIGINT + 4294967296 ELSE source_address::BIGINT END AS u FROM walk WHERE NOT legal)
SELECT event_seq, source_address,
       (u // 16777216)::VARCHAR || '.' || (u // 65536 % 256)::VARCHAR || '.' || (u // 256 % 256)::VARCHAR || '.' || (u % 256)::VARCHAR AS address_text,
       state, event_type,
       'ALERT ' || (u // 16777216)::VARCHAR || '.' || (u // 65536 % 256)::VARCHAR || '.' || (u // 256 % 256)::VARCHAR || '.' || (u % 256)::VARCHAR
       || ' : ' || state || ' -> ' || event_type AS alert_line
FROM a
