"""Per-key sequences over an arrival order: fixed-size groups and delimited
segments.

Both rest on exact running counts from :mod:`rillet.operators.ordered`, so a
hot key is spread over many tasks instead of being replayed in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.lookups import broadcast_if_small
from rillet.operators.ordered import OrderBuckets, ordinal_within_key, prefix_aggregate
from rillet.session import materialize


def group_means(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    buckets: OrderBuckets,
    group_size: int = 2,
) -> DataFrame:
    """Per key, cut the values into consecutive groups of ``group_size`` and
    give each complete group's mean, truncated toward zero.

    Returns ``keys``, ``group_index`` (0-based), ``last_<order>`` (the order
    value of the group's last row) and ``average``.  A trailing incomplete
    group gives nothing.  The sum is exact (38-digit decimal), so no overflow.
    """
    ranked = ordinal_within_key(df, keys, [order], buckets, "_pos")
    grouped = ranked.withColumn("group_index", F.floor(F.col("_pos") / F.lit(group_size)).cast("long"))
    agg = grouped.groupBy(*keys, "group_index").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"),
        F.max(order).alias(f"last_{order}"),
    )
    return agg.where(F.col("_n") == group_size).select(
        *keys,
        "group_index",
        f"last_{order}",
        F.expr(f"_sum div {int(group_size)}").cast("long").alias("average"),
    )


def delimited_segments(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    delimiter: Column,
    buckets: OrderBuckets,
) -> DataFrame:
    """Segments of values closed by a delimiter, per key.

    A segment is the values since the previous delimiter of the same key (or
    since its start), closed by the next delimiter, which is not part of it.
    One row per non-empty closed segment: ``closing_<order>``,
    ``segment_text`` (each value followed by one space) and ``value_count``.
    Consecutive delimiters and an unterminated tail give nothing.

    The segment number of a row is the count of delimiters before it.  Texts
    are built per (segment, order bucket) first and then concatenated in
    bucket order, so a long segment is sorted in pieces.
    """
    flagged = df.withColumn("_is_delim", delimiter)
    numbered = prefix_aggregate(
        flagged, keys, [order], buckets, {"_segment": ("sum", F.col("_is_delim").cast("long"))}
    ).withColumn("_is_delim", delimiter)

    closers = numbered.where(F.col("_is_delim")).select(*keys, "_segment", F.col(order).alias(f"closing_{order}"))
    # values after a key's last delimiter are dropped before any are gathered
    last = materialize(closers.groupBy(*keys).agg(F.max("_segment").alias("_last_segment")))
    values = numbered.where(~F.col("_is_delim")).withColumn("_bucket", buckets.bucket())
    values = values.join(broadcast_if_small(last), keys) if keys else values.crossJoin(F.broadcast(last))
    values = values.where(F.col("_segment") <= F.col("_last_segment"))
    pieces = values.groupBy(*keys, "_segment", "_bucket").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
                lambda x: F.concat(x["v"].cast("string"), F.lit(" ")),
            ),
            "",
        ).alias("_text"),
        F.count(F.lit(1)).alias("_n"),
    )
    segments = pieces.groupBy(*keys, "_segment").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "_text"))), lambda x: x["_text"]), ""
        ).alias("segment_text"),
        F.sum("_n").alias("value_count"),
    )
    return segments.join(closers, [*keys, "_segment"], "inner").select(
        *keys, f"closing_{order}", "segment_text", F.col("value_count").cast("long")
    )
