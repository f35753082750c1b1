"""Streaming forms equal the batch jobs on replayed tables, and resume from
their checkpoints after a stop."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import numbers, protocol, vitals
from rillet.sources.streams import replay_folder
from rillet.sources.tables import table_path
from rillet.streaming import jobs


def split_table(src: str, dest: str, order: str, parts: int, upto: int | None = None) -> None:
    """Write a table sorted by ``order`` as ``parts`` files, one per micro-batch."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    os.makedirs(dest, exist_ok=True)
    for i in range(parts if upto is None else upto):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # a file stream reads in order of time


def run_to_end(df, tmp, name):
    q = jobs.start_query(df, str(tmp / f"ckpt-{name}"), sink="memory", name=name, available_now=True)
    q.awaitTermination(300)
    return q


def collect(spark, name, cols):
    return sorted(tuple(r) for r in spark.sql(f"SELECT {', '.join(cols)} FROM {name}").collect())


def test_pair_averages_stream_equals_batch(spark, odd, tmp_path):
    src = tmp_path / "numbers"
    split_table(table_path(odd, "number_events"), str(src), "seq", 5)
    schema = spark.read.parquet(table_path(odd, "number_events")).schema
    stream = replay_folder(spark, str(src), schema)
    run_to_end(jobs.pair_averages(stream), tmp_path, "pairs_stream")
    cols = ["pair_key", "pair_index", "last_seq", "average"]
    assert collect(spark, "pairs_stream", cols) == sorted(tuple(r) for r in numbers.keyed_pair_averages(spark, odd).select(*cols).collect())


def test_pair_averages_resume_after_stop(spark, odd, tmp_path):
    src = tmp_path / "numbers"
    split_table(table_path(odd, "number_events"), str(src), "seq", 6, upto=3)
    schema = spark.read.parquet(table_path(odd, "number_events")).schema
    out = tmp_path / "out"
    ckpt = str(tmp_path / "ckpt")

    def run():
        q = jobs.start_query(jobs.pair_averages(replay_folder(spark, str(src), schema)), ckpt, sink="parquet",
                             path=str(out), available_now=True)
        q.awaitTermination(300)

    run()
    split_table(table_path(odd, "number_events"), str(src), "seq", 6)
    run()
    cols = ["pair_key", "pair_index", "last_seq", "average"]
    got = sorted(tuple(r) for r in spark.read.parquet(str(out)).select(*cols).collect())
    assert got == sorted(tuple(r) for r in numbers.keyed_pair_averages(spark, odd).select(*cols).collect())


def test_segments_stream_equals_batch(spark, odd, tmp_path):
    src = tmp_path / "numbers"
    split_table(table_path(odd, "number_events"), str(src), "seq", 4)
    schema = spark.read.parquet(table_path(odd, "number_events")).schema
    run_to_end(jobs.segments(replay_folder(spark, str(src), schema)), tmp_path, "segs_stream")
    cols = ["pair_key", "closing_seq", "segment_text", "value_count"]
    want = sorted(tuple(r) for r in numbers.keyed_delimited_segments(spark, odd).select(*cols).collect())
    assert collect(spark, "segs_stream", cols) == want


def test_protocol_alerts_stream_equals_batch(spark, odd, tmp_path):
    src = tmp_path / "events"
    split_table(table_path(odd, "protocol_events"), str(src), "event_seq", 4)
    schema = spark.read.parquet(table_path(odd, "protocol_events")).schema
    run_to_end(jobs.protocol_alerts(replay_folder(spark, str(src), schema)), tmp_path, "alerts_stream")
    cols = ["event_seq", "source_address", "state", "event_type", "alert_line"]
    want = sorted(tuple(r) for r in protocol.protocol_state_machine_alerts(spark, odd).select(*cols).collect())
    assert collect(spark, "alerts_stream", cols) == want


def test_stroke_alarms_stream_equals_batch(spark, odd, tmp_path):
    src = tmp_path / "vitals"
    split_table(table_path(odd, "vital_msgs"), str(src), "kafka_ts", 4)
    schema = spark.read.parquet(table_path(odd, "vital_msgs")).schema
    stream = replay_folder(spark, str(src), schema)
    run_to_end(jobs.stroke_alarm_lines(stream, 10.0, lateness="7 days"), tmp_path, "alarms_stream")
    cols = ["userid", "first_partition", "first_offset", "second_partition", "second_offset", "third_partition",
            "third_offset", "severity", "alarm_line"]
    want = sorted(tuple(r) for r in vitals.vitals_stroke_alarms(spark, odd).select(*cols).collect())
    assert want
    assert collect(spark, "alarms_stream", cols) == want


def resume_equals_batch(spark, odd, tmp_path, table, order, build, cols, want):
    """Run a stream over the first half of a replayed table, stop, add the
    rest, resume from the checkpoint, and compare everything written."""
    src = tmp_path / "src"
    split_table(table_path(odd, table), str(src), order, 6, upto=3)
    schema = spark.read.parquet(table_path(odd, table)).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        q = jobs.start_query(build(replay_folder(spark, str(src), schema)), ckpt, sink="parquet", path=out, available_now=True)
        q.awaitTermination(300)

    run()
    split_table(table_path(odd, table), str(src), order, 6)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    assert got == sorted(want)


def test_segments_resume_with_open_buffers(spark, odd, tmp_path):
    cols = ["pair_key", "closing_seq", "segment_text", "value_count"]
    want = [tuple(r) for r in numbers.keyed_delimited_segments(spark, odd).select(*cols).collect()]
    resume_equals_batch(spark, odd, tmp_path, "number_events", "seq", jobs.segments, cols, want)


def test_protocol_resumes_with_machine_states(spark, odd, tmp_path):
    cols = ["event_seq", "source_address", "state", "event_type", "alert_line"]
    want = [tuple(r) for r in protocol.protocol_state_machine_alerts(spark, odd).select(*cols).collect()]
    resume_equals_batch(spark, odd, tmp_path, "protocol_events", "event_seq", jobs.protocol_alerts, cols, want)


def test_stroke_alarms_resume_with_partial_matches(spark, odd, tmp_path):
    cols = ["userid", "first_partition", "first_offset", "second_partition", "second_offset", "third_partition",
            "third_offset", "severity"]
    want = [tuple(r) for r in vitals.vitals_stroke_alarms(spark, odd).select(*cols).collect()]
    resume_equals_batch(spark, odd, tmp_path, "vital_msgs", "kafka_ts",
                        lambda s: jobs.stroke_alarm_lines(s, 10.0, lateness="7 days"), cols, want)


def test_vitals_alarm_job_writes_lines_and_quarantine(spark, odd, tmp_path):
    src = tmp_path / "src"
    split_table(table_path(odd, "vital_msgs"), str(src), "kafka_ts", 3)
    schema = spark.read.parquet(table_path(odd, "vital_msgs")).schema
    out, bad = str(tmp_path / "alarms"), str(tmp_path / "bad")
    queries = jobs.start_vitals_alarms(replay_folder(spark, str(src), schema), 10.0, out, bad, str(tmp_path / "ck"),
                                       available_now=True)
    for q in queries:
        q.awaitTermination(300)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    want = sorted(r["alarm_line"] for r in vitals.vitals_stroke_alarms(spark, odd).collect())
    assert lines == want
    got_bad = {(r["topic_partition"], r["kafka_offset"]) for r in spark.read.parquet(bad).collect()}
    want_bad = {(r["topic_partition"], r["kafka_offset"]) for r in vitals.vital_decode_failures(spark, odd).collect()}
    assert got_bad == want_bad
