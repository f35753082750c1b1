"""Time-bounded sequence patterns per key ("A, then B, then C, within T").

Matching uses relaxed contiguity with every combination: each ordered tuple
of qualifying rows of one key whose last row is less than ``within`` after
its first is a match, rows may serve many matches and equal matches are not
merged.

Each step is filtered first, then the steps are chained with equi-joins on
(key, time bucket) plus an order-and-bound condition.  With buckets as wide as
the bound, an earlier row within the bound lies in its last row's bucket or the
one before, so each partial match is joined against two buckets only: no
cartesian product and no unbounded range scan.  Adaptive execution splits a
hot key's buckets when they are skewed.

The chain starts at the last step.  Patterns escalate, so their last step is the
strictest: few partial matches are sent to two buckets each, and the many rows
of the first step are sent to one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """A named step: rows of the input that pass ``condition``."""

    name: str
    condition: Column


def lex_less(left: list[Column], right: list[Column]) -> Column:
    """Strict lexicographic order of two column tuples."""
    cond = left[-1] < right[-1]
    for a, b in zip(reversed(left[:-1]), reversed(right[:-1])):
        cond = (a < b) | ((a == b) & cond)
    return cond


def sequence_matches(
    rows: DataFrame,
    key: str,
    time_col: str,
    order: list[str],
    steps: list[Step],
    within_seconds: float,
    carry: list[str],
) -> DataFrame:
    """All matches of ``steps`` in order within ``within_seconds``.

    ``order`` is a total order of rows that starts with ``time_col``.  The
    result has ``key`` and, per step, the ``carry`` and ``order`` columns
    prefixed with the step name and an underscore.
    """
    bound = int(round(within_seconds * 1_000_000))
    fields = list(dict.fromkeys([*order, *carry]))

    def step_rows(step: Step) -> DataFrame:
        picked = rows.where(step.condition).select(
            F.col(key).alias(key),
            F.unix_micros(F.col(time_col)).alias(f"{step.name}__us"),
            *[F.col(c).alias(f"{step.name}_{c}") for c in fields],
        )
        return picked.withColumn(f"{step.name}__bucket", F.floor(F.col(f"{step.name}__us") / F.lit(bound)).cast("long"))

    last = steps[-1].name
    matches = step_rows(steps[-1])
    later = steps[-1]
    for step in reversed(steps[:-1]):
        earlier = step_rows(step)
        probe = matches.withColumn(
            "_join_bucket", F.explode(F.array(F.col(f"{last}__bucket") - 1, F.col(f"{last}__bucket")))
        )
        cond = (
            (probe[key] == earlier[key])
            & (probe["_join_bucket"] == earlier[f"{step.name}__bucket"])
            & lex_less([earlier[f"{step.name}_{c}"] for c in order], [probe[f"{later.name}_{c}"] for c in order])
            & ((probe[f"{last}__us"] - earlier[f"{step.name}__us"]) < F.lit(bound))
        )
        matches = probe.join(earlier, cond, "inner").drop(earlier[key]).drop(
            "_join_bucket", f"{step.name}__bucket", f"{step.name}__us"
        )
        later = step
    return matches.select(key, *[f"{s.name}_{c}" for s in steps for c in fields])
