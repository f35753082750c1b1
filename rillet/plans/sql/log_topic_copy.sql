-- Every log record once with its line unchanged.
SELECT DISTINCT topic_partition, kafka_offset, line AS value FROM log_lines WHERE line IS NOT NULL
