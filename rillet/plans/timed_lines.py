"""Keyed event-time windows over ``key,epoch_ms`` lines with a watermark.

Input: ``timed_lines`` (``line_no`` is the arrival order).  A line is late,
and dropped, when its window has ended at or before the watermark, which is
the greatest event time among earlier arrivals minus the delay, shared by all
keys.  In batch the watermark is a running maximum over arrival order,
computed with the bucketed prefix scan so that the unkeyed order is not one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import utc_millis_text
from rillet.functions.text import split_dropping_trailing
from rillet.functions.time import window_start_ms
from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.session import materialize
from rillet.sources.tables import read_table

MAX_MS = 9_000_000_000_000_000  # a timestamp holds about 9.2e18 microseconds


def timed_fields(lines: DataFrame) -> DataFrame:
    """Every line's ``key`` (text, leading zeros kept) and ``ts_ms``, null in malformed lines.

    A line needs at least two comma-separated fields, the second a whole
    decimal number without spaces that a timestamp can hold.
    """
    fields = split_dropping_trailing(F.col("line"), ",")
    ts_text = F.get(fields, 1)
    ts_ms = F.when((F.size(fields) >= 2) & ts_text.rlike(r"\A-?[0-9]+\z"), ts_text.try_cast("bigint"))
    return lines.select("line_no", F.get(fields, 0).alias("key"), F.when(ts_ms.between(-MAX_MS, MAX_MS), ts_ms).alias("ts_ms"))


def parse_timed(lines: DataFrame) -> DataFrame:
    """The well-formed lines of :func:`timed_fields`."""
    return timed_fields(lines).where(F.col("ts_ms").isNotNull())


def with_watermark(parsed: DataFrame, window_ms: int, delay_ms: int, target_rows: int = 1 << 20) -> DataFrame:
    """Add window bounds, ``watermark_ms`` (null for the first line) and ``late``."""
    buckets = plan_buckets(parsed, "line_no", target_rows)
    seen = prefix_aggregate(parsed, [], ["line_no"], buckets, {"_max_before": ("max", F.col("ts_ms"))})
    return (
        seen.withColumn("window_start_ms", window_start_ms(F.col("ts_ms"), window_ms))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(window_ms))
        .withColumn("watermark_ms", F.col("_max_before") - F.lit(delay_ms))
        .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False)))
        .drop("_max_before")
    )


def report_line() -> Column:
    """A window as text: key, count, first and last time, bounds."""
    return F.concat(
        F.lit("("), F.col("key"), F.lit("),"), F.col("row_count").cast("string"), F.lit(","),
        F.concat_ws(",", *[utc_millis_text(F.col(c)) for c in ("first_ms", "last_ms", "window_start_ms", "window_end_ms")]),
    )


def window_summaries(marked: DataFrame) -> DataFrame:
    """Per key and window of kept lines: count, first and last time, report line."""
    kept = marked.where(~F.col("late"))
    agg = kept.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    return agg.select("key", "window_start_ms", "window_end_ms", "row_count", "first_ms", "last_ms", report_line().alias("report_line"))


def corrected_windows(marked: DataFrame) -> DataFrame:
    """Windows that lost late lines, as they are with all their lines, and what was published."""
    late = F.count_if("late")
    agg = marked.groupBy("key", "window_start_ms", "window_end_ms").agg(
        late.alias("late_count"), (F.count(F.lit(1)) - late).alias("published_count"), F.count(F.lit(1)).alias("row_count"),
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
    )
    return agg.where("late_count > 0").withColumn("report_line", report_line()).drop("window_end_ms")


def _marked(spark: SparkSession, tables: str, window_ms: int, delay_ms: int) -> DataFrame:
    lines = read_table(spark, tables, "timed_lines").distinct()
    return with_watermark(materialize(parse_timed(lines)), window_ms, delay_ms)


def keyed_event_time_windows(spark: SparkSession, tables: str, window_ms: int = 3000, delay_ms: int = 10_000) -> DataFrame:
    """Per key, three-second event-time window summaries under a ten-second watermark."""
    return window_summaries(_marked(spark, tables, window_ms, delay_ms))


def late_row_audit(spark: SparkSession, tables: str, window_ms: int = 3000, delay_ms: int = 10_000) -> DataFrame:
    """The lines the window job drops as late, with the watermark they missed."""
    m = _marked(spark, tables, window_ms, delay_ms)
    return m.where("late").select("line_no", "key", "ts_ms", "window_start_ms", "watermark_ms")


def late_window_corrections(spark: SparkSession, tables: str, window_ms: int = 3000, delay_ms: int = 10_000) -> DataFrame:
    """Windows whose published summary lacks late lines, computed again with them, to repair reports."""
    return corrected_windows(_marked(spark, tables, window_ms, delay_ms))
