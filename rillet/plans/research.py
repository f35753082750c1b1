"""Vital signs for research, without anything that tells who a patient is or when they were ill."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.lookups import broadcast_if_small
from rillet.plans.vitals import VITAL_TYPES, vital_risk_scores
from rillet.session import materialize


def research_rows_from(scores: DataFrame, secret: bytes) -> DataFrame:
    """Readings by ``subject``, a keyed hash of the patient id, and microseconds since the subject's first one.

    The hash is taken in Python, once for each patient: as a column expression
    the secret would stand in query plans and event logs.  Rows come in the
    order of a hash of what they show, which tells nothing of their origin.
    """
    @F.pandas_udf("string")
    def subject(userids: pd.Series) -> pd.Series:
        return userids.map(lambda userid: hmac.new(secret, userid.encode(), hashlib.sha256).hexdigest())

    readings = scores.where(F.col("type").isin(*VITAL_TYPES) & F.col("value").isNotNull() & F.col("userid").isNotNull()).select(
        "userid", F.unix_micros("kafka_ts").alias("us"), "type", "value"
    )
    patients = materialize(readings.groupBy("userid").agg(F.min("us").alias("first_us")).withColumn("subject", subject("userid")))
    shown = readings.join(broadcast_if_small(patients), "userid").select("subject", (F.col("us") - F.col("first_us")).alias("elapsed_us"), "type", "value")
    return shown.orderBy(F.xxhash64(*shown.columns))


def vitals_research_export(spark: SparkSession, tables: str, secret: bytes | None = None) -> DataFrame:
    """All vital signs with patients and dates made unrecognisable but each patient's course kept.

    Exports with the same ``secret`` give a patient the same subject.  Without
    one a new secret is drawn and forgotten, so the export can't be linked to others.
    """
    return research_rows_from(vital_risk_scores(spark, tables), secret or secrets.token_bytes(32))
