"""Kafka topics as a sink.

Spark's Kafka sink is at-least-once: a retried micro-batch can publish a
message twice.  Each message therefore carries a stable id of its source
record (partition, offset and item position) in a header, so consumers can
drop repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_ID_HEADER = "source-id"


def stable_id(*parts: Column) -> Column:
    """Text id joined from source-record columns."""
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def to_messages(df: DataFrame, value: Column, record_id: Column, key: Column | None = None) -> DataFrame:
    """Rows in the Kafka sink's shape: ``key``, ``value`` and a header with the
    stable record id.  Without ``key`` messages are keyless."""
    header = F.array(F.struct(F.lit(SOURCE_ID_HEADER).alias("key"), record_id.cast("binary").alias("value")))
    return df.select(
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        value.cast("string").alias("value"),
        header.alias("headers"),
    )


def producer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "includeHeaders": "true"}


def publish_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger_seconds: float = 10.0):
    """Start a stream publishing ``messages`` (needs the Kafka connector)."""
    return (
        messages.writeStream.format("kafka")
        .options(**producer_options(bootstrap_servers, topic))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of ``messages`` (needs the Kafka connector)."""
    messages.write.format("kafka").options(**producer_options(bootstrap_servers, topic)).save()
