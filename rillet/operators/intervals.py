"""Merging overlapping time intervals per key, without a key in one task.

Whether an interval continues the group before it depends on the latest end of
all earlier ones.  That is a running maximum, and the number of its group a
running count, so both come from the bucketed scans of
:mod:`rillet.operators.ordered`: no task sorts more than one bucket of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import DEFAULT_TARGET_ROWS, plan_buckets, prefix_aggregate
from rillet.session import materialize


def merge_overlapping(
    rows: DataFrame, key: str, start: str, end: str, sums: dict[str, Column], maxima: dict[str, Column],
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """One row per group of intervals that share an instant, directly or through others.

    ``start`` and ``end`` are integers (such as microseconds), both within the
    interval, so intervals that only touch belong together.  Returns the key,
    the group's first ``start`` and last ``end``, and ``sums`` and ``maxima`` of
    expressions over its rows.  ``key`` must not be null.
    """
    # Intervals with an equal start always share it: one row stands for them.
    starts = materialize(rows.groupBy(key, start).agg(
        F.max(end).alias(end),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[F.max(expr).alias(name) for name, expr in maxima.items()],
    ))
    buckets = plan_buckets(starts, start, target_rows)
    reached = prefix_aggregate(starts, [key], [start], buckets, {"_reached": ("max", F.col(end))})
    opens = F.when(F.col("_reached").isNull() | (F.col("_reached") < F.col(start)), 1)
    numbered = prefix_aggregate(materialize(reached), [key], [start], buckets, {"_group": ("count", opens)}, inclusive=True)
    merged = numbered.groupBy(key, "_group").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxima]
    )
    return merged.drop("_group")
