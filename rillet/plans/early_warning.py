"""Periods in which a patient's latest readings together show a high risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.plans.vitals import VITAL_TYPES, vital_risk_scores
from rillet.session import materialize

HIGH_SCORE = 5
ORDER = ["us", "topic_partition", "kafka_offset"]


def warning_periods_from(scores: DataFrame, high: int = HIGH_SCORE, target_rows: int = 1 << 20) -> DataFrame:
    """Longest runs of a patient's readings after which the combined risk is at least ``high``.

    The combined risk adds up the patient's latest heart rate, blood pressure
    and temperature.  Readings between the same two low ones form a period, so
    a running count of low readings tells periods apart; both running values
    come from the bucketed scan, so no patient is one task.
    """
    readings = materialize(
        scores.where(F.col("type").isin(*VITAL_TYPES) & F.col("value").isNotNull() & F.col("userid").isNotNull())
        .select("userid", "topic_partition", "kafka_offset", F.unix_micros("kafka_ts").alias("us"), "kafka_ts", "type", "risk")
    )
    buckets = plan_buckets(readings, "us", target_rows)
    latest = {f"latest_{t}": ("max", F.when(F.col("type") == t, F.struct(*ORDER, "risk"))) for t in VITAL_TYPES}
    carried = prefix_aggregate(readings, ["userid"], ORDER, buckets, latest, inclusive=True)
    score = sum((F.coalesce(f"{name}.risk", F.lit(0)) for name in latest), F.lit(0)).cast("int")
    scored = materialize(carried.select("userid", *ORDER, "kafka_ts", score.alias("score")))
    low = F.col("score") < high
    numbered = prefix_aggregate(scored, ["userid"], ORDER, buckets, {"lows": ("sum", low.cast("long"))})
    # the low reading that ends a period has the same count as the period
    periods = numbered.groupBy("userid", "lows").agg(
        F.min(F.when(~low, F.struct(*ORDER, "kafka_ts"))).alias("start"), F.max(F.when(low, F.col("kafka_ts"))).alias("ended_at"),
        F.max(F.when(~low, F.col("score"))).alias("peak_score"), F.count_if(~low).alias("reading_count"),
    )
    return periods.where("reading_count > 0").select(
        "userid", F.col("start.topic_partition").alias("start_partition"), F.col("start.kafka_offset").alias("start_offset"),
        F.col("start.kafka_ts").alias("started_at"), "ended_at", "peak_score", "reading_count",
    )


def early_warning_periods(spark: SparkSession, tables: str, high: int = HIGH_SCORE) -> DataFrame:
    """Periods of high combined risk from heart rate, blood pressure and temperature, so that the ward can watch the patient."""
    return warning_periods_from(vital_risk_scores(spark, tables), high)
