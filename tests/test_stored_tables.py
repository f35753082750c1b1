"""Stored tables kept by micro-batch writers end up equal to the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.plans import text, vitals
from rillet.streaming.entrypoints import latest_version, upsert_latest, write_list_store


def test_latest_vitals_upsert_ignores_older_late_rows(spark, odd, tmp_path):
    scores = vitals.vital_risk_scores(spark, odd).where(
        F.col("type").isin("HR", "SBP", "TEMP") & F.col("value").isNotNull()
    ).select("userid", "type", "kafka_ts", "topic_partition", "kafka_offset", "value", "risk")
    # batches arrive out of time order: the newest readings come first
    parts = [scores.where(F.pmod(F.col("kafka_offset"), F.lit(3)) == i) for i in (2, 0, 1)]
    path = str(tmp_path / "latest")
    for epoch, part in enumerate(parts):
        upsert_latest(part, path, epoch, ["userid", "type"], ["kafka_ts", "topic_partition", "kafka_offset"])
    upsert_latest(parts[2], path, 2, ["userid", "type"], ["kafka_ts", "topic_partition", "kafka_offset"])
    got = sorted(tuple(r) for r in latest_version(spark, path).select("userid", "type", "kafka_ts", "value", "risk").collect())
    want = sorted(tuple(r) for r in vitals.patient_latest_vitals(spark, odd).collect())
    assert got == want


def test_list_store_rewrite_does_not_duplicate(spark, odd, tmp_path):
    rows = text.words_to_list_store(spark, odd)
    path = str(tmp_path / "lists")
    write_list_store(rows, path)
    write_list_store(rows, path)
    stored = spark.read.parquet(path)
    assert stored.count() == rows.count()
    assert stored.select("list_index").distinct().count() == rows.count()
