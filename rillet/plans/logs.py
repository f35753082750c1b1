"""Raw log lines: parse into {IP, info} documents, count failures and
activity, find heavy hitters, and copy the topic onward.

Input: the log topic (``log_lines``), lines like ``IP,info[,more]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import split_dropping_trailing, strip_control
from rillet.functions.time import utc_date, window_start_ts
from rillet.session import ensure_utc
from rillet.sources.tables import RECORD_KEY, distinct_records, read_table


def parse_lines(msgs: DataFrame, delimiter: str = ",") -> DataFrame:
    """Every record with ``ip``, ``info`` and ``reason`` (null when the line
    is a document).

    The line is stripped of characters U+0000..U+0020 at both ends and split
    on ``delimiter`` with trailing empty fields dropped; fields 1 and 2 are
    the IP and the info, further fields are discarded.
    """
    stripped = strip_control(F.col("line"))
    fields = split_dropping_trailing(stripped, delimiter)
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(stripped == "", "empty")
        .when(F.size(fields) < 2, "missing_info")
    )
    return msgs.select(
        *RECORD_KEY,
        "kafka_ts",
        "line",
        F.when(reason.isNull(), F.get(fields, 0)).alias("ip"),
        F.when(reason.isNull(), F.get(fields, 1)).alias("info"),
        reason.alias("reason"),
    )


def documents_from(msgs: DataFrame, delimiter: str = ",") -> DataFrame:
    """One {ip, info} document per well-formed record."""
    parsed = parse_lines(msgs, delimiter).where(F.col("reason").isNull())
    return distinct_records(parsed.select(*RECORD_KEY, "kafka_ts", "ip", "info"))


def _logs(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "log_lines")


def log_line_indexing(spark: SparkSession, tables: str, delimiter: str = ",") -> DataFrame:
    """The documents the search sink indexes, keyed by record."""
    return documents_from(_logs(spark, tables), delimiter).select(*RECORD_KEY, "ip", "info")


def log_parse_failures(spark: SparkSession, tables: str, delimiter: str = ",") -> DataFrame:
    """Records that cannot become documents, per hour and reason."""
    failed = distinct_records(
        parse_lines(_logs(spark, tables), delimiter).where(F.col("reason").isNotNull()).select(*RECORD_KEY, "kafka_ts", "reason")
    )
    return failed.groupBy(window_start_ts(F.col("kafka_ts"), 3600).alias("window_start"), "reason").agg(
        F.count(F.lit(1)).alias("record_count")
    )


def log_ip_activity_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and distinct info texts per IP per minute."""
    docs = documents_from(_logs(spark, tables))
    return docs.groupBy("ip", window_start_ts(F.col("kafka_ts"), 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.countDistinct("info").alias("distinct_info")
    )


def approx_heavy_hitter_ips(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """IPs with at least ``share`` of a UTC day's documents.

    Counts per (day, ip) are exact: a partial aggregate per task, then one
    shuffle of the per-task counts, which is as cheap as a sketch here and
    leaves no error band at the threshold.
    """
    docs = documents_from(_logs(spark, tables)).withColumn("day", utc_date(F.col("kafka_ts")))
    per_ip = docs.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("doc_count"))
    per_day = docs.groupBy("day").agg(F.count(F.lit(1)).alias("_total"))
    return per_ip.join(per_day, "day").where(F.col("doc_count") >= F.col("_total") * F.lit(share)).select("day", "ip", "doc_count")


def copy_messages_from(msgs: DataFrame) -> DataFrame:
    """Every record once, value unchanged, in (partition, offset) order.

    Range partitioning on (source partition, offset) keeps each source
    partition's records in offset order across consecutive output
    partitions, and splits a large source partition over several tasks
    instead of funnelling it into one.
    """
    once = distinct_records(msgs.where(F.col("line").isNotNull()).select(*RECORD_KEY, F.col("line").alias("value")))
    parts = once.sparkSession.sparkContext.defaultParallelism
    return once.repartitionByRange(parts, "topic_partition", "kafka_offset").sortWithinPartitions("topic_partition", "kafka_offset")


def topic_to_topic_copy(spark: SparkSession, tables: str) -> DataFrame:
    """The messages copied to the target topic: one per source record."""
    return copy_messages_from(_logs(spark, tables))


def tracking_rows_from(msgs: DataFrame) -> DataFrame:
    """Rows of the ``tracking`` table: a stable id per record and its line."""
    once = distinct_records(msgs.select(*RECORD_KEY, "line"))
    return once.select(
        F.concat_ws("-", F.col("topic_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("id"),
        F.col("line").alias("message"),
    )


def tracking_messages_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The rows the relational sink inserts into ``tracking``."""
    return tracking_rows_from(_logs(spark, tables))
