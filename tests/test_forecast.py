"""The alarm forecast sees no future, can be stored, and ranks alarms above quiet minutes."""

from __future__ import annotations

import bisect

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rillet.plans import forecast, vitals
from rillet.sources.tables import read_table

from .conftest import data_dir


def test_scores_ignore_later_readings_and_survive_storage(spark, odd, tmp_path):
    path = str(tmp_path / "model")
    whole = forecast.stroke_alarm_forecast(spark, odd, model_path=path).collect()
    scores = vitals.risk_scores_from(read_table(spark, odd, "vital_msgs"))
    end = sorted(r.minute_start for r in whole)[len(whole) // 2]
    early = forecast.patient_minutes(scores.where(F.col("kafka_ts") < F.lit(end)))
    again = forecast.forecast(early, PipelineModel.load(path)).collect()
    before = {(r.userid, r.minute_start): r.score for r in whole if r.minute_start < end}
    assert before and before == {(r.userid, r.minute_start): r.score for r in again if (r.userid, r.minute_start) in before}
    assert all(0 <= r.score <= 1 for r in whole)


def test_alarms_follow_where_the_readings_say_so(spark, odd):
    rows = forecast.stroke_alarm_forecast(spark, odd).collect()
    scores = vitals.risk_scores_from(read_table(spark, odd, "vital_msgs"))
    third = {(r.userid, int(r.third_ts.timestamp()) // 60) for r in vitals.alarms_from(scores).select("userid", "third_ts").collect()}
    kept = scores.where("type in ('HR', 'SBP', 'TEMP') and value is not null and userid is not null").select("userid", "kafka_ts").collect()
    cut = int(forecast.CUT.timestamp()) // 60
    minutes = {(r.userid, m) for r in kept if (m := int(r.kafka_ts.timestamp()) // 60) >= cut}
    assert {(r.userid, int(r.minute_start.timestamp()) // 60, r.alarm_next) for r in rows} == {(u, m, (u, m + 1) in third) for u, m in minutes}
    assert len(rows) == len(minutes)


def test_alarms_rank_above_quiet_minutes(spark):
    rows = forecast.stroke_alarm_forecast(spark, str(data_dir() / "sf0.1")).collect()
    quiet = sorted(r.score for r in rows if not r.alarm_next)
    alarmed = [r.score for r in rows if r.alarm_next]
    above = sum(bisect.bisect_left(quiet, s) + bisect.bisect_right(quiet, s) for s in alarmed) / 2
    assert len(alarmed) >= 20 and above >= 0.8 * len(alarmed) * len(quiet)


def test_nothing_to_learn_from(spark, odd):
    none = vitals.risk_scores_from(read_table(spark, odd, "vital_msgs").where("false"))
    minutes = forecast.patient_minutes(none)
    assert forecast.train(minutes, forecast.CUT) is None
    assert forecast.forecast(minutes, None).count() == 0
