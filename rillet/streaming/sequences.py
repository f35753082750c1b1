"""Three-step patterns on a stream, matched by time-bounded joins.

Each step is a filtered copy of the readings.  A later step joins the earlier
ones on the key, with the bound as a condition on their times; Spark then knows
how long a reading can still find partners and clears its state by itself.  All
of it runs in the JVM.  Repeated readings repeat their matches, and those are
dropped at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.patterns import Step, lex_less


def stream_sequence_matches(
    rows: DataFrame, key: str, time: str, order: list[str], steps: list[Step], within_seconds: float, carry: list[str]
) -> DataFrame:
    """Streaming :func:`rillet.operators.patterns.sequence_matches`.

    ``rows`` has a watermark on ``time``, the first column of ``order``; its
    delay is how late a row may come and still match.
    """
    bound = F.expr(f"INTERVAL '{within_seconds}' SECOND")

    def filtered(step: Step) -> DataFrame:
        return rows.where(step.condition & F.col(key).isNotNull()).select(
            F.col(key).alias(f"{step.name}_key"), *[F.col(c).alias(f"{step.name}_{c}") for c in dict.fromkeys([*order, *carry])]
        )

    def place(step: Step) -> list[Column]:
        return [F.col(f"{step.name}_{c}") for c in order]

    first = steps[0]
    start = F.col(f"{first.name}_{time}")
    matches = filtered(first)
    for before, step in zip(steps, steps[1:]):
        at = F.col(f"{step.name}_{time}")
        bounded = (at >= start) & (at < start + bound)
        same = F.col(f"{first.name}_key") == F.col(f"{step.name}_key")
        matches = matches.join(filtered(step), same & bounded & lex_less(place(before), place(step))).drop(f"{step.name}_key")
        # Only one column may carry the watermark on: the start into further joins, the end out of the last.
        plain = f"{step.name}_{time}" if step is not steps[-1] else f"{first.name}_{time}"
        matches = matches.withColumn(plain, F.timestamp_micros(F.unix_micros(plain)))
    ids = [f"{step.name}_{c}" for step in steps for c in order if c != time]
    return matches.withColumnRenamed(f"{first.name}_key", key).dropDuplicatesWithinWatermark(ids)
