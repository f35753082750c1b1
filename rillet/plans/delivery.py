"""What became of every delivered row: gaps and repeats in the topics, and
the accounts of the jobs that read them.

A record is identified by its partition and offset, a timed line by its
number; further rows of the same record are redeliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.plans import app_events, envelopes, logs, timed_lines, vitals
from rillet.session import ensure_utc, materialize
from rillet.sources.tables import RECORD_KEY, read_table

TOPICS = ["vital_msgs", "envelope_msgs", "app_event_msgs", "log_lines"]

# Each job and the table it reads.
JOB_INPUTS = {
    "vitals_stroke_alarms": "vital_msgs",
    "clean_enrich_envelopes": "envelope_msgs",
    "decode_app_events": "app_event_msgs",
    "log_line_indexing": "log_lines",
    "keyed_event_time_windows": "timed_lines",
}


def delivery_from(rows: DataFrame, target_rows: int = 1 << 20) -> DataFrame:
    """Lost offsets, redeliveries and steps back in time of each ``topic`` and partition."""
    records = materialize(rows.groupBy("topic", *RECORD_KEY).agg(
        F.min(F.unix_micros("kafka_ts")).alias("us"), F.count(F.lit(1)).alias("copies")
    ))
    buckets = plan_buckets(records, "kafka_offset", target_rows)
    seen = prefix_aggregate(records, ["topic", "topic_partition"], ["kafka_offset"], buckets, {"latest": ("max", F.col("us"))})
    n, first, last = F.count(F.lit(1)), F.min("kafka_offset"), F.max("kafka_offset")
    return seen.groupBy("topic", "topic_partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), n.alias("record_count"), (F.sum("copies") - n).alias("redelivered_rows"),
        (last - first + 1 - n).alias("missing_offsets"), F.count_if(F.col("us") < F.col("latest")).alias("backward_count"),
    )


def topic_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lost offsets, redelivered records and records whose time runs backwards, per topic partition."""
    ensure_utc(spark)
    rows = None
    for topic in TOPICS:
        own = read_table(spark, tables, topic).select(F.lit(topic).alias("topic"), *RECORD_KEY, "kafka_ts")
        rows = own if rows is None else rows.unionByName(own)
    return delivery_from(rows)


def ledger(job: str, rows: DataFrame) -> DataFrame:
    """One entry for each row that ``job`` reads: which record it is and whether it can be used.

    ``rows`` may be a stream.  Appended to a table by a checkpointed query,
    the entries outlive stops and restarts, and :func:`accounts_from` gives
    the job's accounts whenever a run ends.
    """
    def entries(decoded: DataFrame, failed: Column) -> DataFrame:
        return decoded.select(
            F.lit(job).alias("job"), F.col("topic_partition").alias("part"), F.col("kafka_offset").alias("number"), failed.alias("failed"),
            F.lit(None).cast("string").alias("key"), F.lit(None).cast("long").alias("ts_ms"),
        )

    if job == "vitals_stroke_alarms":
        return entries(vitals.decode_readings(rows), vitals.failure_reason().isNotNull())
    if job == "clean_enrich_envelopes":
        return entries(envelopes.decode_envelopes(rows), F.col("reason").isNotNull())
    if job == "decode_app_events":
        return entries(app_events.decoded_rows(rows), F.col("status") != "ok")
    if job == "log_line_indexing":
        return entries(logs.parse_lines(rows), F.col("reason").isNotNull())
    if job == "keyed_event_time_windows":
        return timed_lines.timed_fields(rows).select(
            F.lit(job).alias("job"), F.lit(0).alias("part"), F.col("line_no").alias("number"), F.col("ts_ms").isNull().alias("failed"), "key", "ts_ms"
        )
    raise ValueError(f"no accounts for job {job}")


def accounts_from(entries: DataFrame, window_ms: int = 3000, delay_ms: int = 10_000) -> DataFrame:
    """Rows read by each job: repeated, failed, late and used ones, which add up to all."""
    spark = entries.sparkSession
    records = materialize(entries.groupBy("job", "part", "number").agg(
        F.count(F.lit(1)).alias("rows"), F.max("failed").alias("failed"), F.max("key").alias("key"), F.max("ts_ms").alias("ts_ms")
    ))
    timed = records.where("ts_ms is not null").select("job", F.col("number").alias("line_no"), "key", "ts_ms")
    late = timed_lines.with_watermark(timed, window_ms, delay_ms).groupBy("job").agg(F.count_if("late").alias("late_records"))
    n, failed = F.count(F.lit(1)), F.count_if("failed")
    counts = records.groupBy("job").agg(
        F.sum("rows").alias("rows_read"), (F.sum("rows") - n).alias("repeated_rows"), failed.alias("failed_records"), (n - failed).alias("sound")
    )
    jobs = spark.createDataFrame([(job,) for job in JOB_INPUTS], "job string")
    found = jobs.join(counts, "job", "left").join(late, "job", "left").na.fill(0)
    return found.select(
        "job", "rows_read", "repeated_rows", "failed_records", "late_records", (F.col("sound") - F.col("late_records")).alias("used_records")
    )


def stream_run_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Every row that the streaming jobs read, by what became of it, so that no loss goes unseen."""
    ensure_utc(spark)
    entries = None
    for job, table in JOB_INPUTS.items():
        own = ledger(job, read_table(spark, tables, table))
        entries = own if entries is None else entries.unionByName(own)
    return accounts_from(entries)
