"""Streaming inputs.

Kafka topics are read with Spark's Kafka source; the records are mapped to
the same columns as the stored topic dumps (``topic_partition``,
``kafka_offset``, ``kafka_ts`` and the message), so every job runs unchanged
on either.  Folders of stored dumps can be replayed as a file stream, which is
how the streaming jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka topic source.

    A query resumes from the offsets in its checkpoint; ``starting_offsets``
    (``latest`` or ``earliest``) applies only to its first run.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def topic_records(kafka_df: DataFrame, value_name: str = "payload", key_name: str | None = None) -> DataFrame:
    """Kafka source rows as topic-dump columns; the value decoded as UTF-8."""
    cols = [
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
    ]
    if key_name:
        cols.append(F.col("key").cast("string").alias(key_name))
    cols.append(F.col("value").cast("string").alias(value_name))
    return kafka_df.select(*cols)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    value_name: str = "payload",
    starting_offsets: str = "latest",
    key_name: str | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of topic-dump rows (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, starting_offsets)).load()
    return topic_records(raw, value_name, key_name)


def replay_folder(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stored Parquet files in ``folder`` as a stream, ``files_per_trigger`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New text files in ``folder`` as a stream of ``line`` rows, stamped with
    the file's modification time as arrival time."""
    return spark.readStream.text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at")
    )
