"""Forecasts of stroke-risk alarms from a patient's vital signs so far.

For each patient and minute a logistic regression estimates whether an alarm
follows in the next minute.  What it sees of a minute is known at its end: the
readings and alarms of that minute, of the few before it, and the patient's
history.  The model learns from the time before a cut and is stored, so that
readings of later days are scored without learning again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.plans.vitals import VITAL_TYPES, alarms_from, pattern_candidates, risk_scores_from
from rillet.session import ensure_checkpoint_dir, ensure_utc, materialize
from rillet.sources.tables import read_table

CUT = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
RECENT_MINUTES = 5
COUNTS = ["readings", "raised_heart", "high_heart", "low_pressure", "alarms"]
LATEST = ["heart_risk", "pressure_risk", "idle_seconds"]
FEATURES = COUNTS + LATEST + [f"recent_{c}" for c in COUNTS] + ["past_alarm_share", "past_raised_share"]


def patient_minutes(scores: DataFrame, within_seconds: float = 10.0, target_rows: int = 1 << 20) -> DataFrame:
    """One row per patient and minute with a reading: what is known at its end, and ``alarm_next``.

    Minutes (``minute``, since 1970) are small sums of readings.  Those of the
    recent past are sent forward to the minutes that look back on them, and the
    patient's history is a bucketed running sum, so no patient is sorted in one
    task.
    """
    readings = scores.where(F.col("type").isin(*VITAL_TYPES) & F.col("value").isNotNull() & F.col("userid").isNotNull())
    readings = materialize(readings)
    heart, pressure, risk = F.col("type") == "HR", F.col("type") == "SBP", F.col("risk")
    minute = F.floor(F.unix_micros("kafka_ts") / F.lit(60_000_000)).cast("long")
    order = F.struct("kafka_ts", "topic_partition", "kafka_offset")

    def latest(of):
        return F.coalesce(F.max(F.when(of, F.struct(order.alias("at"), "risk")))["risk"], F.lit(0))

    by_minute = readings.groupBy("userid", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(heart & (risk >= 1), 1)).alias("raised_heart"),
        F.count(F.when(heart & (risk >= 3), 1)).alias("high_heart"), F.count(F.when(pressure & (risk >= 2), 1)).alias("low_pressure"),
        latest(heart).alias("heart_risk"), latest(pressure).alias("pressure_risk"),
        (F.lit(60.0) - F.max(F.unix_micros("kafka_ts") % 60_000_000) / 1e6).alias("idle_seconds"),
    )
    third = F.floor(F.unix_micros("third_ts") / F.lit(60_000_000)).cast("long")
    alarms = alarms_from(pattern_candidates(readings), within_seconds).groupBy("userid", third.alias("minute")).agg(F.count(F.lit(1)).alias("alarms"))
    alarms = materialize(alarms)
    following = alarms.select("userid", (F.col("minute") - 1).alias("minute"), F.lit(True).alias("alarm_next"))
    minutes = by_minute.join(alarms, ["userid", "minute"], "left").join(following, ["userid", "minute"], "left")
    minutes = materialize(minutes.fillna(0, ["alarms"]).fillna(False, ["alarm_next"]))

    ahead = F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + RECENT_MINUTES)).alias("minute")
    recent = minutes.select("userid", ahead, *COUNTS).groupBy("userid", "minute").agg(*[F.sum(c).alias(f"recent_{c}") for c in COUNTS])
    buckets = plan_buckets(minutes, "minute", target_rows)
    past = prefix_aggregate(minutes, ["userid"], ["minute"], buckets, {
        "past_minutes": ("count", F.lit(1)), "past_alarms": ("count", F.when(F.col("alarms") > 0, 1)),
        "past_raised": ("count", F.when(F.col("raised_heart") > 0, 1)),
    }, inclusive=True)
    known = past.join(recent, ["userid", "minute"], "left").fillna(0, [f"recent_{c}" for c in COUNTS])
    # Shares lean towards zero until a patient has some history.
    share = {f"past_{c}_share": F.col(past) / (F.col("past_minutes") + 20.0) for c, past in (("alarm", "past_alarms"), ("raised", "past_raised"))}
    damped = {c: F.log1p(c) for c in COUNTS + [f"recent_{c}" for c in COUNTS]}
    return materialize(known.withColumns(share | damped).select("userid", "minute", "alarm_next", *[F.col(f).cast("double") for f in FEATURES]))


def train(minutes: DataFrame, cut: dt.datetime) -> PipelineModel | None:
    """A model of ``alarm_next`` from minutes whose next minute also ends by ``cut``; None if there are none."""
    known = minutes.where(F.col("minute") + 2 <= int(cut.timestamp()) // 60).withColumn("label", F.col("alarm_next").cast("double"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-3)]).fit(known)


def forecast(minutes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each minute with its ``score``, 0 to 1; 0 for all without a model."""
    scored = minutes.withColumn("score", F.lit(0.0)) if model is None else model.transform(minutes).withColumn("score", vector_to_array("probability")[1])
    return scored.select("userid", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "alarm_next", "score")


def stroke_alarm_forecast(spark: SparkSession, tables: str, cut: dt.datetime = CUT, model_path: str | None = None) -> DataFrame:
    """For each patient and minute from ``cut`` on, how likely an alarm follows in the next minute.

    The model is written to ``model_path``, which must not exist yet (by default
    a new folder beside the session's checkpoints), and read from there;
    ``PipelineModel.load`` and :func:`forecast` score other readings with it.
    """
    ensure_utc(spark)
    minutes = patient_minutes(risk_scores_from(read_table(spark, tables, "vital_msgs")))
    model = train(minutes, cut)
    if model is not None:
        path = model_path or f"{ensure_checkpoint_dir(spark).rstrip('/')}/forecast-{uuid.uuid4().hex}"
        model.save(path)
        model = PipelineModel.load(path)
    return forecast(minutes.where(F.col("minute") >= int(cut.timestamp()) // 60), model)
