"""A stream of numbers: windowed sums, named outputs, partition placement,
replication, unions, per-key pair means and delimited segments.

Input: ``number_events`` (``seq`` is the arrival order; ``source_name`` is
``left`` or ``right``; ``pair_key`` a key; ``value`` a number).  A repeated
``seq`` is a copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import window_end_ts, window_start_ts
from rillet.operators.ordered import plan_buckets
from rillet.operators.routing import connect, place_in_partitions, replicate, select_outputs, tag_outputs
from rillet.operators.sequences import delimited_segments, group_means
from rillet.session import materialize
from rillet.sources.tables import read_table


def _numbers_once(spark: SparkSession, tables: str, columns: tuple[str, ...] = ("source_name", "pair_key", "value", "arrived_at")) -> DataFrame:
    """One row per ``seq`` with the given columns.

    Copies share ``seq`` and are identical, so projecting first and then
    dropping identical rows is exact, and the scan reads only these columns.
    """
    return read_table(spark, tables, "number_events").select("seq", *columns).distinct()


def _valued(spark: SparkSession, tables: str, columns: tuple[str, ...]) -> DataFrame:
    return _numbers_once(spark, tables, columns).where(F.col("value").isNotNull())


def _is_even(value):
    return F.pmod(value, F.lit(2)) == 0


def even_number_window_sums(spark: SparkSession, tables: str, size_seconds: int = 2) -> DataFrame:
    """Sum of the even values per two-second window."""
    ev = _valued(spark, tables, ("value", "arrived_at")).where(_is_even(F.col("value")))
    return ev.groupBy(
        window_start_ts(F.col("arrived_at"), size_seconds).alias("window_start"),
        window_end_ts(F.col("arrived_at"), size_seconds).alias("window_end"),
    ).agg(F.sum("value").cast("long").alias("value_sum"))


def replicated_window_sums(spark: SparkSession, tables: str, copies: int = 4, size_seconds: int = 2) -> DataFrame:
    """Every row sent to each of ``copies`` consumers, summed per window and consumer."""
    rep = replicate(_valued(spark, tables, ("value", "arrived_at")).select("arrived_at", "value"), copies)
    return rep.groupBy(window_start_ts(F.col("arrived_at"), size_seconds).alias("window_start"), "replica").agg(
        F.sum("value").cast("long").alias("value_sum")
    )


def keyed_incremental_window_sums(spark: SparkSession, tables: str, size_seconds: int = 5) -> DataFrame:
    """Sum and count of values per key per five-second window."""
    v = _valued(spark, tables, ("pair_key", "value", "arrived_at"))
    return v.groupBy("pair_key", window_start_ts(F.col("arrived_at"), size_seconds).alias("window_start")).agg(
        F.sum("value").cast("long").alias("value_sum"), F.count(F.lit(1)).alias("value_count")
    )


def even_odd_split(spark: SparkSession, tables: str, selected: tuple[str, ...] = ("even",)) -> DataFrame:
    """Numbers tagged ``even``/``odd`` and filtered to the selected outputs."""
    v = _numbers_once(spark, tables, ("value",))
    tagged = tag_outputs(v, [("even", _is_even(F.col("value"))), ("odd", F.pmod(F.col("value"), F.lit(2)) == 1)])
    return select_outputs(tagged, list(selected)).select("seq", "value", "tags")


def parity_partitioning(spark: SparkSession, tables: str, num_partitions: int = 2) -> DataFrame:
    """Even values placed in output partition 0, odd values in partition 1."""
    v = _valued(spark, tables, ("value",)).select("seq", "value", F.pmod(F.col("value"), F.lit(2)).cast("int").alias("partition_id"))
    return place_in_partitions(v, F.col("partition_id"), num_partitions)


def union_window_sums(spark: SparkSession, tables: str, size_seconds: int = 2) -> DataFrame:
    """Left and right inputs unioned (duplicates kept), summed per window."""
    raw = read_table(spark, tables, "number_events").select("seq", "source_name", "value", "arrived_at").where(F.col("value").isNotNull())
    left = raw.where(F.col("source_name") == "left").distinct()
    right = raw.where(F.col("source_name") == "right").distinct()
    both = left.unionByName(right)
    return both.groupBy(window_start_ts(F.col("arrived_at"), size_seconds).alias("window_start")).agg(
        F.sum("value").cast("long").alias("value_sum"), F.count(F.lit(1)).alias("row_count")
    )


def connect_two_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Left numbers plus ten and right numbers as ``string_<n>``, merged."""
    v = _numbers_once(spark, tables, ("source_name", "value"))
    left = v.where(F.col("source_name") == "left").select("seq", (F.col("value") + 10).alias("out_long"))
    right = v.where(F.col("source_name") == "right").select(
        "seq", F.concat(F.lit("string_"), F.col("value").cast("string")).alias("out_text")
    )
    return connect(left, right).select("seq", "side", F.col("out_long").cast("long"), F.col("out_text").cast("string"))


def keyed_pair_averages(spark: SparkSession, tables: str, group_size: int = 2, target_rows: int = 1 << 20) -> DataFrame:
    """Per key, the truncated mean of each two consecutive values."""
    v = materialize(_valued(spark, tables, ("pair_key", "value")))
    buckets = plan_buckets(v, "seq", target_rows)
    out = group_means(v, ["pair_key"], "seq", "value", buckets, group_size)
    return out.select("pair_key", F.col("group_index").alias("pair_index"), "last_seq", "average")


def number_segments(spark: SparkSession, tables: str, delimiter: int = 1, target_rows: int = 1 << 20) -> DataFrame:
    """Unkeyed: values buffered until the delimiter, emitted as text with a count."""
    v = materialize(_valued(spark, tables, ("value",)))
    buckets = plan_buckets(v, "seq", target_rows)
    return delimited_segments(v, [], "seq", "value", F.col("value") == delimiter, buckets)


def keyed_delimited_segments(spark: SparkSession, tables: str, delimiter: int = 1, target_rows: int = 1 << 20) -> DataFrame:
    """Delimited segments with one buffer per pair_key."""
    v = materialize(_valued(spark, tables, ("pair_key", "value")))
    buckets = plan_buckets(v, "seq", target_rows)
    return delimited_segments(v, ["pair_key"], "seq", "value", F.col("value") == delimiter, buckets)
