"""Exact running aggregates over an order, without funnelling a key into one task.

Several jobs need, for each row, an aggregate over the rows of its key that
came earlier: an ordinal, a running count of delimiters, a running maximum of
event time, the latest reading so far.  A window ``partitionBy(key)
.orderBy(order)`` computes that, but it sorts a whole key in one task, and an
unkeyed scan runs on a single task.  With one key holding a third of the rows,
that task is the job.

Here the order is cut into buckets of about ``target_rows`` rows each:

1. partial aggregate per (key, bucket), a table far smaller than the input;
2. a running aggregate over that table per key, in bucket order;
3. a running aggregate inside each (key, bucket), sorted in its own task;
4. both joined back on (key, bucket) and combined.

No task ever sorts more than one bucket of one key, and the result is exact.
Sums, counts and maxima (including maxima of structs, which give "the latest
row so far") combine this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 1 << 20
BUCKET = "_order_bucket"


@dataclass(frozen=True)
class OrderBuckets:
    """Buckets of a numeric order column: ``(value - origin) div width``."""

    column: str
    origin: int
    width: int
    top: int | None = None

    def span_buckets(self) -> int | None:
        """How many buckets the planned order range covers (None if unknown)."""
        if self.top is None:
            return None
        return (self.top - self.origin) // self.width + 1

    def bucket(self) -> Column:
        return F.floor((F.col(self.column) - F.lit(self.origin)) / F.lit(self.width)).cast("long")


def plan_buckets(df: DataFrame, order_column: str, target_rows: int = DEFAULT_TARGET_ROWS) -> OrderBuckets:
    """Choose bucket widths so that a bucket holds about ``target_rows`` rows.

    Runs one small aggregate job (min, max, count of the order column); the
    driver receives three numbers.
    """
    row = df.agg(F.min(order_column), F.max(order_column), F.count(order_column)).first()
    lo, hi, n = row[0], row[1], row[2]
    if not n:
        return OrderBuckets(order_column, 0, 1)
    span = int(hi) - int(lo) + 1
    width = max(1, -(-span * int(target_rows) // int(n)))
    return OrderBuckets(order_column, int(lo), width, int(hi))


_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max}
_INNER = {"sum": F.sum, "count": F.count, "max": F.max}


def prefix_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    buckets: OrderBuckets,
    aggregates: dict[str, tuple[str, Column]],
    inclusive: bool = False,
) -> DataFrame:
    """Add one column per aggregate: its value over the earlier rows of the key.

    ``aggregates`` maps an output name to ``(kind, expression)`` with kind
    ``sum``, ``count`` or ``max``.  ``order`` must be a total order within a
    key, and ``buckets`` must be non-decreasing along it.  With ``inclusive``
    the row itself is included.  An empty prefix gives 0 for sums and counts
    and null for maxima.
    """
    staged = df.withColumn(BUCKET, buckets.bucket())
    for name, (_, expr) in aggregates.items():
        staged = staged.withColumn(f"_x_{name}", expr)

    group = keys + [BUCKET]
    upto = 0 if inclusive else -1
    if buckets.span_buckets() == 1:
        # the whole order is one bucket, at most about target_rows rows:
        # the running aggregate inside it is the answer
        whole = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
        out = []
        for name, (kind, _) in aggregates.items():
            agg = _INNER[kind](f"_x_{name}").over(whole)
            out.append((agg if kind == "max" else F.coalesce(agg, F.lit(0))).alias(name))
        return staged.select(*df.columns, *out)

    per_bucket = staged.groupBy(*group).agg(
        *[_INNER[kind](f"_x_{name}").alias(f"_b_{name}") for name, (kind, _) in aggregates.items()]
    )
    earlier_buckets = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(
        *group,
        *[_COMBINE[kind](f"_b_{name}").over(earlier_buckets).alias(f"_pre_{name}") for name, (kind, _) in aggregates.items()],
    )

    in_bucket = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    inner = staged.select(
        "*",
        *[_INNER[kind](f"_x_{name}").over(in_bucket).alias(f"_in_{name}") for name, (kind, _) in aggregates.items()],
    )

    before_renamed = before.select(*[F.col(c).alias(f"_k_{c}") for c in group], *[c for c in before.columns if c.startswith("_pre_")])
    cond = None
    for c in group:
        term = inner[c].eqNullSafe(before_renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = inner.join(before_renamed, cond, "inner")

    out_cols = []
    for name, (kind, _) in aggregates.items():
        pre, cur = F.col(f"_pre_{name}"), F.col(f"_in_{name}")
        if kind == "max":
            out_cols.append(F.greatest(pre, cur).alias(name))
        else:
            out_cols.append((F.coalesce(pre, F.lit(0)) + F.coalesce(cur, F.lit(0))).alias(name))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out_cols)


def ordinal_within_key(
    df: DataFrame, keys: list[str], order: list[str], buckets: OrderBuckets, name: str = "ordinal"
) -> DataFrame:
    """0-based position of each row within its key, in ``order``."""
    return prefix_aggregate(df, keys, order, buckets, {name: ("count", F.lit(1))})


def next_within_key(
    df: DataFrame, keys: list[str], order: list[str], buckets: OrderBuckets, value: str, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key in ``order``
    (null for a key's last row), like ``lead`` over ``partitionBy(keys)``
    but without sorting a whole key in one task.

    Inside a bucket the next row comes from ``lead``; a bucket's last row
    takes the first row of the key's next non-empty bucket, found with a
    ``lead`` over the small per-bucket table.
    """
    staged = df.withColumn(BUCKET, buckets.bucket())
    group = keys + [BUCKET]
    first_key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    firsts = staged.groupBy(*group).agg(F.min(first_key).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    following = firsts.select(*[F.col(c).alias(f"_k_{c}") for c in group],
                              F.lead("_first").over(by_bucket)["_v"].alias("_next_bucket_first"))
    in_bucket = Window.partitionBy(*group).orderBy(*order)
    inner = staged.withColumn("_lead", F.lead(value).over(in_bucket)).withColumn(
        "_last", F.row_number().over(in_bucket.orderBy(*[F.col(c).desc() for c in order])) == 1
    )
    cond = None
    for c in group:
        term = inner[c].eqNullSafe(following[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = inner.join(following, cond, "inner")
    nxt = F.when(F.col("_last"), F.col("_next_bucket_first")).otherwise(F.col("_lead"))
    return joined.select(*df.columns, nxt.alias(name))
