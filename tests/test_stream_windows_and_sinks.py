"""Watermarked stream windows, micro-batch writers and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.plans import logs, text
from rillet.sinks.kafka import SOURCE_ID_HEADER, producer_options, stable_id, to_messages
from rillet.sinks.search import index_documents
from rillet.sources.streams import kafka_options, replay_folder, topic_records
from rillet.streaming import jobs
from rillet.streaming.totals import RunTotals

from .folder_index import FolderIndex


def write_parts(folder, batches, schema):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # a file stream reads in order of time


def test_event_time_stream_drops_the_late_line(spark, tmp_path):
    schema = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
    start = 1709600001000
    lines = [f"42,{start + ms}" for ms in (500, 2500, 13000, 14900, 17000)]
    batches = [[{"line_no": i, "line": s}] for i, s in enumerate(lines)]
    # Spark advances the watermark between micro-batches and applies it one
    # batch later, so one more batch passes before the late line arrives
    batches.append([{"line_no": 5, "line": f"43,{start + 17000}"}])
    batches.append([{"line_no": 6, "line": f"42,{start + 1000}"}])
    # a far-future line closes every window still open at the end of input
    batches.append([{"line_no": 7, "line": "99,1800000000000"}])
    write_parts(str(tmp_path / "in"), batches, schema)
    stream = replay_folder(spark, str(tmp_path / "in"), spark.createDataFrame([], "line_no long, line string").schema)
    q = jobs.start_query(jobs.event_time_windows(stream), str(tmp_path / "ck"), name="etw", available_now=True)
    q.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.sql(
        "SELECT key, row_count, first_ms, last_ms, window_start_ms FROM etw WHERE key = '42'").collect())
    assert got == [
        ("42", 1, start + 17000, start + 17000, start + 15000),
        ("42", 2, start + 500, start + 2500, start),
        ("42", 2, start + 13000, start + 14900, start + 12000),
    ]


def test_word_count_stream_equals_batch(spark, odd, tmp_path):
    t = pq.read_table(f"{odd}/text_lines.parquet").sort_by("arrived_at")
    n = t.num_rows
    folder = tmp_path / "in"
    os.makedirs(folder)
    for i in range(3):
        pq.write_table(t.slice(n * i // 3, n * (i + 1) // 3 - n * i // 3), str(folder / f"part-{i}.parquet"))
    sentinel_time = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.Table.from_pylist([{"line_no": -1, "arrived_at": sentinel_time, "line": "sentinel"}], schema=t.schema),
                   str(folder / "part-9.parquet"))
    q = jobs.start_query(jobs.word_counts(replay_folder(spark, str(folder), spark.read.parquet(f"{odd}/text_lines.parquet").schema)),
                         str(tmp_path / "ck"), name="wc", available_now=True)
    q.awaitTermination(300)
    got = sorted(tuple(r) for r in spark.sql("SELECT window_start, word, word_count FROM wc").collect())
    want = sorted(tuple(r) for r in text.windowed_word_count(spark, odd).select("window_start", "word", "word_count").collect())
    assert got == want


def test_log_index_batch_writer_is_idempotent(spark, odd, tmp_path):
    index = FolderIndex(str(tmp_path / "index"))
    quarantined = []

    def to_index(df, epoch):
        index_documents(df, "doc_id", ["IP", "info"], lambda: FolderIndex(str(tmp_path / "index")), str(epoch), bulk_size=100)

    run = jobs.log_index_batch_writer(to_index, lambda df, epoch: quarantined.append(df.count()))
    batch = spark.read.parquet(f"{odd}/log_lines.parquet")
    run(batch, 0)
    run(batch, 0)
    docs = index.read()
    want = {f"{r['topic_partition']}-{r['kafka_offset']}": {"IP": r["ip"], "info": r["info"]}
            for r in logs.log_line_indexing(spark, odd).collect()}
    assert docs == want
    assert quarantined[0] > 0


def test_enrich_batch_writer_keeps_previous_mapping(spark, odd):
    snaps = spark.read.parquet(f"{odd}/area_snapshots.parquet")
    reads = iter([snaps, snaps.limit(0)])
    cache = jobs.MappingCache(lambda: next(reads), refresh_seconds=0)
    published, quarantined = [], []
    run = jobs.enrich_batch_writer(cache, lambda df, e: published.append(df.count()), lambda df, e: quarantined.append(df.count()))
    batch = spark.read.parquet(f"{odd}/envelope_msgs.parquet")
    run(batch, 0)
    run(batch, 1)
    assert published[0] == published[1] > 0
    assert quarantined[0] == quarantined[1] > 0


def test_kafka_record_shapes(spark):
    opts = kafka_options("broker:9092", "allData", "earliest")
    assert opts["subscribe"] == "allData" and opts["startingOffsets"] == "earliest"
    assert producer_options("b:1", "t")["topic"] == "t"
    raw = spark.createDataFrame([(b"k", b"hello", "logs", 3, 42, dt.datetime(2024, 1, 1))],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    rec = topic_records(raw, "line").first()
    assert (rec["topic_partition"], rec["kafka_offset"], rec["line"]) == (3, 42, "hello")
    msgs = to_messages(topic_records(raw, "line"), F.col("line"), stable_id(F.col("topic_partition"), F.col("kafka_offset")))
    m = msgs.first()
    assert m["key"] is None and m["value"] == "hello"
    assert m["headers"][0]["key"] == SOURCE_ID_HEADER and bytes(m["headers"][0]["value"]) == b"3:42"


def test_counted_passthrough_reports_every_row(spark, odd):
    df, obs = text.counted(spark.read.parquet(f"{odd}/text_lines.parquet").repartition(5))
    assert df.count() == spark.read.parquet(f"{odd}/text_lines.parquet").count()
    assert obs.get["rows"] == df.count()


def test_write_counted_lines(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    n = text.write_counted_lines(lines, str(tmp_path / "out"))
    assert n == lines.count() == spark.read.text(str(tmp_path / "out")).count()


def test_app_events_router_and_indexer(spark, odd, tmp_path):
    from rillet.plans import app_events
    from rillet.streaming.entrypoints import app_docs_indexer, app_events_router

    ok_counts, bad_counts = [], []
    indexer = app_docs_indexer(lambda: FolderIndex(str(tmp_path / "idx")), bulk_size=50)

    def ok_writer(df, epoch):
        ok_counts.append(df.count())
        indexer(df, epoch)

    run = app_events_router(ok_writer, lambda df, epoch: bad_counts.append(df.count()))
    run(spark.read.parquet(f"{odd}/app_event_msgs.parquet"), 0)
    decoded = app_events.decode_app_events(spark, odd)
    assert ok_counts == [decoded.where("status = 'ok'").count()]
    assert bad_counts == [decoded.where("status <> 'ok'").count()]
    docs = FolderIndex(str(tmp_path / "idx")).read()
    assert len(docs) == app_events.app_events_search_docs(spark, odd).count()


def test_late_rows_are_counted(spark, tmp_path):
    schema = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
    start = 1709600001000
    batches = [[{"line_no": i, "line": line}] for i, line in enumerate([f"a,{start + 13000}", f"b,{start + 13000}", f"a,{start}"])]
    write_parts(str(tmp_path / "in"), batches, schema)
    totals = RunTotals.start(spark)
    stream = replay_folder(spark, str(tmp_path / "in"), spark.createDataFrame([], "line_no long, line string").schema)
    q = jobs.start_query(jobs.event_time_windows(stream), str(tmp_path / "ck"), name="late", available_now=True)
    q.awaitTermination(300)
    assert totals.of(q)["late"] == 1
    spark.streams.removeListener(totals)
