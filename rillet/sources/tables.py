"""Stored tables: one Parquet dataset per table under a base folder.

Topic dumps (``vital_msgs``, ``envelope_msgs``, ``app_event_msgs``,
``log_lines``) are raw Kafka records: ``topic_partition``, ``kafka_offset``,
``kafka_ts`` and the message.  A redelivered record reappears as an identical
row, so a record is identified by (topic_partition, kafka_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_KEY = ["topic_partition", "kafka_offset"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record.

    Copies of a record are identical rows, and decoding them gives identical
    rows again, so a whole-row ``distinct`` keeps exactly one per record key.
    It plans as a hash aggregate (a key-only ``dropDuplicates`` keeps string
    columns through ``first`` and falls back to sorting).  Call it after
    projecting the decoded columns a job needs: the shuffle then moves only
    those, and the map-side partial aggregate drops most copies before it.
    """
    return df.distinct()
