-- Protocol event report lines with dotted-quad addresses.
WITH e AS (SELECT DISTINCT ON (event_seq) * FROM protocol_events),
a AS (SELECT *, CASE WHEN source_address < 0 THEN source_address::BIGINT + 4294967296 ELSE source_address::BIGINT END AS u FROM e)
SELECT event_seq, (u // 16777216)::VARCHAR || '.' || (u // 65536 % 256)::VARCHAR || '.' || (u // 256 % 256)::VARCHAR || '.' || (u % 256)::VARCHAR AS address_text,
       'Event ' || (u // 16777216)::VARCHAR || '.' || (u // 65536 % 256)::VARCHAR || '.' || (u // 256 % 256)::VARCHAR || '.' || (u % 256)::VARCHAR || ' : ' || coalesce(event_type, 'null') AS event_line
FROM a
