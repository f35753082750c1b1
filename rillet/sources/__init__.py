"""Readers for the inputs the jobs consume: stored topic dumps and tables,
file and Kafka streams, JDBC tables and literal rows."""
