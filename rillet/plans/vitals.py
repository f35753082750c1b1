"""Patient vital-sign readings: decoding, risk scores, stroke-risk alarms and
summaries.

Input: the measurement topic (``vital_msgs``), JSON payloads like
``{"userid": "1234", "type": "HR", "value": 72}``.  Readings are ordered by
(kafka_ts, topic_partition, kafka_offset); kafka_ts is the arrival time used as
event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import decimal_text_to_double, with_parsed
from rillet.functions.render import double_text, null_text
from rillet.functions.risk import risk_score
from rillet.functions.time import utc_date, window_start_ts
from rillet.operators.intervals import merge_overlapping
from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.operators.patterns import Step, sequence_matches
from rillet.session import ensure_utc, materialize
from rillet.sources.tables import RECORD_KEY, distinct_records, read_table

READING_SCHEMA = "userid string, type string, value string"
ORDER = ["kafka_ts", "topic_partition", "kafka_offset"]
VITAL_TYPES = ["HR", "SBP", "TEMP"]


def decode_readings(msgs: DataFrame) -> DataFrame:
    """Decode vital messages, one row per record, with its decode status.

    Columns: the record key, ``kafka_ts``, ``payload``, ``is_object``,
    ``userid``, ``type`` (both as sent), ``value_text`` and ``value`` (a JSON
    number or numeric string as a double, else null).
    """
    parsed = with_parsed(msgs.select(*RECORD_KEY, "kafka_ts", "payload"), "payload", READING_SCHEMA)
    decoded = parsed.withColumn("is_object", F.col("_p").isNotNull()).select(
        *RECORD_KEY,
        "kafka_ts",
        "payload",
        "is_object",
        F.when(F.col("is_object"), F.col("_p.userid")).alias("userid"),
        F.when(F.col("is_object"), F.col("_p.type")).alias("type"),
        F.when(F.col("is_object"), F.col("_p.value")).alias("value_text"),
    )
    # Risk scores test the value many times.  Behind a generator, as the parse is,
    # it is converted once and not again in every test of a pushed-down filter.
    return decoded.withColumn("value", F.explode(F.array(decimal_text_to_double(F.col("value_text")))))


def risk_scores_from(msgs: DataFrame, once: bool = True) -> DataFrame:
    """Every record whose payload is a JSON object, with its reading and risk.

    With ``once`` false, copies of a record are not yet dropped.
    """
    d = decode_readings(msgs).where("is_object").select(*RECORD_KEY, "kafka_ts", "userid", "type", "value")
    if once:
        d = distinct_records(d)
    return d.withColumn("risk", risk_score(F.col("type"), F.col("value")))


def failure_reason():
    """The first reason a decoded record cannot become a reading (null if it can)."""
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("userid").isNull(), "no_userid")
        .when(F.col("type").isNull(), "no_type")
        .when(F.col("value_text").isNull(), "no_value")
        .when(F.col("value").isNull(), "bad_value")
    )


def failed_records(msgs: DataFrame) -> DataFrame:
    """Records that cannot become a reading, with reason, payload and time
    (copies not yet dropped)."""
    d = decode_readings(msgs)
    return d.select(*RECORD_KEY, "kafka_ts", failure_reason().alias("reason"), "payload").where(F.col("reason").isNotNull())


def decode_failures_from(msgs: DataFrame) -> DataFrame:
    """Records that cannot become a reading, each once with the first failing reason."""
    return distinct_records(failed_records(msgs).drop("kafka_ts"))


def report_lines_from(scores: DataFrame) -> DataFrame:
    """Report line per reading with a value; unknown types give ``''``."""
    body = F.concat(F.lit("Event : User "), null_text(F.col("userid")), F.lit(" , Value : "), double_text(F.col("value")))
    line = (
        F.when(F.col("type") == "HR", F.concat(F.lit("HR   "), body))
        .when(F.col("type") == "SBP", F.concat(F.lit("BP   "), body))
        .when(F.col("type") == "TEMP", F.concat(F.lit("TEMP "), body))
        .otherwise(F.lit(""))
    )
    return scores.where(F.col("value").isNotNull()).select(*RECORD_KEY, line.alias("report_line"))


# The stroke-risk pattern: a heart reading with risk >= 1, then a blood
# pressure reading with risk >= 2, then a heart reading with risk >= 3.
def stroke_steps() -> list[Step]:
    return [
        Step("first", (F.col("type") == "HR") & (F.col("risk") >= 1)),
        Step("second", (F.col("type") == "SBP") & (F.col("risk") >= 2)),
        Step("third", (F.col("type") == "HR") & (F.col("risk") >= 3)),
    ]


def pattern_candidates(scores: DataFrame) -> DataFrame:
    """Readings that can serve some step of the stroke pattern."""
    return scores.where(_any_step())


def stroke_alarm_matches(scores: DataFrame, within_seconds: float = 10.0) -> DataFrame:
    """Every stroke-risk triple per patient within the bound, with the three
    readings' keys, times and risks."""
    return sequence_matches(
        scores.where(F.col("risk").isNotNull() & F.col("userid").isNotNull()),
        key="userid",
        time_col="kafka_ts",
        order=ORDER,
        steps=stroke_steps(),
        within_seconds=within_seconds,
        carry=["risk"],
    )


def alarms_from(scores: DataFrame, within_seconds: float = 10.0) -> DataFrame:
    """Stroke-risk alarms: one row per matching triple, with severity (the sum
    of the three risks) and the alarm line."""
    return alarm_rows(stroke_alarm_matches(scores, within_seconds))


def alarm_rows(m: DataFrame) -> DataFrame:
    """Alarms from matching triples of readings."""
    severity = (F.col("first_risk") + F.col("second_risk") + F.col("third_risk")).cast("int")
    return m.select(
        "userid",
        F.col("first_topic_partition").alias("first_partition"),
        F.col("first_kafka_offset").alias("first_offset"),
        F.col("second_topic_partition").alias("second_partition"),
        F.col("second_kafka_offset").alias("second_offset"),
        F.col("third_topic_partition").alias("third_partition"),
        F.col("third_kafka_offset").alias("third_offset"),
        severity.alias("severity"),
        F.concat(
            F.lit("Stroke Risk Alert : { Patient : "), F.col("userid"), F.lit(", Severity : "), severity.cast("string"), F.lit(" }")
        ).alias("alarm_line"),
        F.col("first_kafka_ts").alias("first_ts"),
        F.col("third_kafka_ts").alias("third_ts"),
    )


ALARM_COLUMNS = [
    "userid", "first_partition", "first_offset", "second_partition", "second_offset",
    "third_partition", "third_offset", "severity", "alarm_line",
]


def temperature_context_from(scores: DataFrame, alarms: DataFrame, target_rows: int = 1 << 20) -> DataFrame:
    """Each alarm with the patient's latest temperature reading at or before
    its third reading (null when there is none).

    Alarms and temperature readings are put in one per-patient order and a
    running "latest temperature" is carried along it with an exact bucketed
    prefix maximum, so a patient with a huge history is not one task.  Copies
    of a temperature record don't change that maximum, so ``scores`` may hold some.
    """
    temps = scores.where((F.col("type") == "TEMP") & F.col("value").isNotNull()).select(
        "userid",
        F.col("kafka_ts").alias("_ts"),
        F.col("topic_partition").alias("_p"),
        F.col("kafka_offset").alias("_o"),
        F.lit(0).alias("_kind"),
        F.struct(
            F.col("kafka_ts").alias("ts"), F.col("topic_partition").alias("p"), F.col("kafka_offset").alias("o"),
            F.col("value").alias("value"), F.col("risk").alias("risk"),
        ).alias("_temp"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("first_partition", "int"), ("first_offset", "bigint"), ("second_partition", "int"),
            ("second_offset", "bigint"), ("third_partition", "int"), ("third_offset", "bigint")]],
    )
    marks = alarms.select(
        "userid",
        F.col("third_ts").alias("_ts"),
        F.col("third_partition").alias("_p"),
        F.col("third_offset").alias("_o"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(temps.schema["_temp"].dataType).alias("_temp"),
        "first_partition", "first_offset", "second_partition", "second_offset", "third_partition", "third_offset",
    )
    both = materialize(temps.unionByName(marks).withColumn("_us", F.unix_micros("_ts")))
    buckets = plan_buckets(both, "_us", target_rows)
    carried = prefix_aggregate(both, ["userid"], ["_us", "_p", "_o", "_kind"], buckets,
                               {"_latest": ("max", F.col("_temp"))}, inclusive=True)
    return carried.where(F.col("_kind") == 1).select(
        "first_partition", "first_offset", "second_partition", "second_offset", "third_partition", "third_offset",
        "userid",
        (F.col("_latest.value") + F.lit(0.0)).alias("temp_value"),  # a reading of -0.0 is given as 0.0
        F.col("_latest.risk").alias("temp_risk"),
    )


def _scores(spark: SparkSession, tables: str, once: bool = True) -> DataFrame:
    ensure_utc(spark)
    return risk_scores_from(read_table(spark, tables, "vital_msgs"), once)


def vital_risk_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every decodable vital reading with its risk score."""
    return _scores(spark, tables).select(*RECORD_KEY, "kafka_ts", "userid", "type", "value", "risk")


def vital_decode_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of vital messages that cannot become a reading."""
    return decode_failures_from(read_table(spark, tables, "vital_msgs"))


def vital_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Report line of each reading with a value."""
    return report_lines_from(_scores(spark, tables))


def _candidates(spark: SparkSession, tables: str, keep_temperatures: bool = False) -> DataFrame:
    """Decoded readings a pattern job needs, computed once and checkpointed:
    the pattern's three steps read them in separate branches.  With
    ``keep_temperatures``, copies of a record are not yet dropped."""
    if keep_temperatures:
        temps = (F.col("type") == "TEMP") & F.col("value").isNotNull()
        return materialize(_scores(spark, tables, once=False).where(temps | _any_step()))
    return materialize(pattern_candidates(_scores(spark, tables)))


def _any_step():
    cond = None
    for step in stroke_steps():
        cond = step.condition if cond is None else cond | step.condition
    return cond


def vitals_stroke_alarms(spark: SparkSession, tables: str, within_seconds: float = 10.0) -> DataFrame:
    """Stroke-risk alarms: heart, blood pressure, heart within ten seconds."""
    return alarms_from(_candidates(spark, tables), within_seconds).select(*ALARM_COLUMNS)


def alarm_temperature_context(spark: SparkSession, tables: str) -> DataFrame:
    """Each stroke-risk alarm with the latest temperature before it."""
    needed = _candidates(spark, tables, keep_temperatures=True)
    # Only the pattern counts records: the many temperatures needn't be shuffled to find copies.
    steps = materialize(distinct_records(pattern_candidates(needed)))
    return temperature_context_from(needed, alarms_from(steps))


def patient_daily_alarm_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Alarms and highest severity per patient per UTC day of the first reading."""
    alarms = alarms_from(_candidates(spark, tables))
    return alarms.groupBy("userid", utc_date(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("alarm_count"), F.max("severity").alias("max_severity")
    )


def alarm_episodes_from(alarms: DataFrame, target_rows: int = 1 << 20) -> DataFrame:
    """Alarms of a patient that overlap in time, merged into one episode each.

    An alarm lasts from its first to its third reading, both included.  Many
    alarms of one emergency share readings; a ward wants to be paged once.
    """
    spans = alarms.where(F.col("userid").isNotNull()).select(
        "userid", F.unix_micros("first_ts").alias("start"), F.unix_micros("third_ts").alias("end"), "severity"
    )
    merged = merge_overlapping(
        spans, "userid", "start", "end", {"alarm_count": F.lit(1)}, {"max_severity": F.col("severity")}, target_rows
    )
    return merged.select(
        "userid", F.timestamp_micros("start").alias("episode_start"), F.timestamp_micros("end").alias("episode_end"),
        "alarm_count", "max_severity",
    )


def stroke_alarm_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's overlapping stroke-risk alarms as episodes, with their number and highest severity."""
    return alarm_episodes_from(alarms_from(_candidates(spark, tables)))


def _vital_readings(spark: SparkSession, tables: str) -> DataFrame:
    return _scores(spark, tables).where(F.col("type").isin(*VITAL_TYPES) & F.col("value").isNotNull())


def patient_hourly_vitals_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per patient, reading type and hour: count, min, max, mean value and highest risk."""
    r = _vital_readings(spark, tables)
    return r.groupBy("userid", "type", window_start_ts(F.col("kafka_ts"), 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max("risk").alias("max_risk"),
    )


def patient_latest_vitals(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's latest reading per type (latest by arrival order)."""
    r = _vital_readings(spark, tables)
    latest = r.groupBy("userid", "type").agg(
        F.max(F.struct(*[F.col(c) for c in ORDER], F.col("value"), F.col("risk"))).alias("_l")
    )
    return latest.select("userid", "type", F.col("_l.kafka_ts").alias("kafka_ts"), F.col("_l.value").alias("value"),
                         F.col("_l.risk").alias("risk"))


def vital_risk_level_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and distinct patients per hour, reading type and risk level."""
    r = _scores(spark, tables, once=False).where(F.col("type").isin(*VITAL_TYPES) & F.col("risk").isNotNull())
    # Hour and risk stand for the exact time and value, so dropping copies shuffles neither.
    window = window_start_ts(F.col("kafka_ts"), 3600).alias("window_start")
    r = distinct_records(r.select(*RECORD_KEY, window, "type", "risk", "userid"))
    return r.groupBy("window_start", "type", "risk").agg(
        F.count(F.lit(1)).alias("reading_count"), F.countDistinct("userid").alias("patient_count")
    )


def approx_distinct_patients_per_hour(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per hour (HyperLogLog++, ~1% error)."""
    r = _scores(spark, tables).where(F.col("userid").isNotNull())
    return r.groupBy(window_start_ts(F.col("kafka_ts"), 3600).alias("window_start")).agg(
        F.approx_count_distinct("userid", rsd).alias("patients")
    )


def approx_vital_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per reading type and UTC day."""
    r = _vital_readings(spark, tables)
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return r.groupBy("type", utc_date(F.col("kafka_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"), q.alias("_q")
    ).select("type", "day", "reading_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def missed_rounds_from(scores: DataFrame, gap_seconds: float = 60.0, target_rows: int = 1 << 20) -> DataFrame:
    """Per patient and reading type, each gap between consecutive readings
    (in arrival order) longer than ``gap_seconds``: the reading before the
    gap, the one after it, and the gap length.  Long gaps point at missed
    measurement rounds or a device that stopped sending.

    The next reading of the same patient and type comes from the bucketed
    next-row operator, so a patient with a huge history is not one task.
    """
    from rillet.operators.ordered import next_within_key

    r = materialize(scores.where(F.col("type").isin(*VITAL_TYPES) & F.col("value").isNotNull() & F.col("userid").isNotNull())
                    .select("userid", "type", "kafka_ts", "topic_partition", "kafka_offset")
                    .withColumn("_us", F.unix_micros("kafka_ts")))
    buckets = plan_buckets(r, "_us", target_rows)
    nxt = next_within_key(r, ["userid", "type"], ["_us", "topic_partition", "kafka_offset"], buckets, "kafka_ts", "next_ts")
    gap = (F.unix_micros("next_ts") - F.col("_us")) / F.lit(1_000_000.0)
    return nxt.where(gap > F.lit(gap_seconds)).select(
        "userid", "type", F.col("kafka_ts").alias("last_ts"), "next_ts", gap.alias("gap_seconds")
    )


def vital_missed_rounds(spark: SparkSession, tables: str, gap_seconds: float = 60.0) -> DataFrame:
    """Gaps longer than a round interval between a patient's readings of one type."""
    return missed_rounds_from(_scores(spark, tables), gap_seconds)
