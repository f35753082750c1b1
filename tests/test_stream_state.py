"""State of streaming jobs: many small batches, totals, unfinished work and list pushes."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from rillet.plans import numbers, unfinished, vitals
from rillet.sinks.lists import push_batch, read_list, stored_heads
from rillet.sources.streams import replay_folder
from rillet.sources.tables import read_table, table_path
from rillet.streaming import jobs
from rillet.streaming.entrypoints import push_words
from rillet.streaming.keyed_state import unfinished_work
from rillet.streaming.totals import RunTotals

from .test_streaming import split_table


@pytest.fixture
def one_partition(spark):
    """Many small batches go faster with little state to open."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def totals(spark):
    listener = RunTotals.start(spark)
    yield listener
    spark.streams.removeListener(listener)


def replay(spark, tables, name, order, folder, parts):
    split_table(table_path(tables, name), str(folder), order, parts)
    return replay_folder(spark, str(folder), read_table(spark, tables, name).schema)


def test_alarms_over_sixty_batches_equal_the_batch_job(spark, odd, tmp_path, totals, one_partition):
    stream = replay(spark, odd, "vital_msgs", "kafka_ts", tmp_path / "in", 60)
    alarms = jobs.stroke_alarm_lines(stream, 10.0, lateness="1 minute")
    query = jobs.start_query(alarms, str(tmp_path / "ck"), name="many_batches", available_now=True)
    query.awaitTermination(600)
    want = vitals.vitals_stroke_alarms(spark, odd)
    assert sorted(map(tuple, spark.table("many_batches").select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert totals.of(query)["batches"] >= 60
    held = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
    assert held[-1] < max(held)  # Spark has cleared what can't match any more


def test_counts_hold_after_more_batches_than_spark_remembers(spark, odd, tmp_path, totals):
    stream = replay(spark, odd, "text_lines", "line_no", tmp_path / "in", 120)
    query = jobs.start_counted_lines(stream, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True)
    query.awaitTermination(600)
    lines = read_table(spark, odd, "text_lines").count()
    assert len(query.recentProgress) < 120 <= totals.of(query)["batches"]
    assert totals.of(query)["rows.rows"] == lines == spark.read.text(str(tmp_path / "out")).count()


def test_stopped_jobs_tell_what_is_unfinished(spark, odd, tmp_path):
    values = replay(spark, odd, "number_events", "seq", tmp_path / "numbers", 3)
    events = replay(spark, odd, "protocol_events", "event_seq", tmp_path / "events", 3)
    streams = {
        "keyed_pair_averages": jobs.pair_averages(values), "keyed_delimited_segments": jobs.segments(values),
        "protocol_state_machine_alerts": jobs.protocol_alerts(events),
    }
    got = []
    for name, stream in streams.items():
        jobs.start_query(stream, str(tmp_path / name), name=f"stopped_{name}", available_now=True).awaitTermination(300)
        got += [(name, *row) for row in unfinished_work(spark, str(tmp_path / name)).collect()]
    want = [tuple(r) for r in unfinished.stopped_job_state(spark, odd).collect()]
    assert {name for name, *_ in want} == set(streams)
    assert sorted(got) == sorted(want)


def test_expiring_state_keeps_pairs_whole(spark, odd, tmp_path):
    stream = replay(spark, odd, "number_events", "seq", tmp_path / "numbers", 3)
    want = numbers.keyed_pair_averages(spark, odd).select("pair_key", "pair_index", "last_seq", "average").collect()
    query = jobs.start_query(jobs.pair_averages(stream, forget_after=3600), str(tmp_path / "ck"), name="expiring")
    until = time.monotonic() + 90
    while spark.table("expiring").count() < len(want) and time.monotonic() < until:
        time.sleep(0.5)
    query.stop()
    assert sorted(map(tuple, spark.table("expiring").collect())) == sorted(map(tuple, want))


def test_a_repeated_push_leaves_the_list_unchanged(spark, tmp_path):
    path = str(tmp_path / "list")

    def batch(words):
        return spark.createDataFrame(list(enumerate(words)), "n long, value string")

    def elements():
        return [r.value for r in read_list(spark, path).orderBy("index").collect()]

    assert elements() == []
    push_batch(batch(["a", "b", "a"]), ["n"], path, 0, target_rows=2)
    push_batch(batch([]), ["n"], path, 1)
    push_batch(batch(["c", None]), ["n"], path, 2)
    assert elements() == [None, "c", "a", "b", "a"]
    push_batch(batch(["c", None]), ["n"], path, 2)
    push_batch(batch(["a", "b", "a"]), ["n"], path, 0)
    assert elements() == [None, "c", "a", "b", "a"]
    # elements of a push that failed before its commit don't count
    batch(["lost"]).select(F.lit(5).cast("long").alias("position"), "value").write.parquet(f"{path}/elements/batch=3")
    assert elements() == [None, "c", "a", "b", "a"]
    push_batch(batch(["d"]), ["n"], path, 3)
    assert elements() == ["d", None, "c", "a", "b", "a"]
    assert [r.head for r in stored_heads(spark, path).orderBy("batch").collect()] == [3, 3, 5, 6]


def test_pushed_words_are_the_list_of_the_batch_job(spark, odd, tmp_path):
    from rillet.plans.text import words_to_list_store

    stream = replay(spark, odd, "text_lines", "line_no", tmp_path / "in", 3)
    writer = stream.writeStream.foreachBatch(push_words(str(tmp_path / "list"))).option("checkpointLocation", str(tmp_path / "ck"))
    writer.trigger(availableNow=True).start().awaitTermination(300)
    want = [(r.list_index, r.word) for r in words_to_list_store(spark, odd).collect()]
    assert sorted(map(tuple, read_list(spark, str(tmp_path / "list")).collect())) == sorted(want)
