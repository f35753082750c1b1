-- Tracking rows: an id per record and its line.
SELECT DISTINCT topic_partition::VARCHAR || '-' || kafka_offset::VARCHAR AS id, line AS message FROM log_lines
