"""Ready-to-start streaming jobs: each takes connection settings, paths and a
checkpoint folder, wires a source, the job and its sinks, and returns the
started queries.  All resume from their checkpoints after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import app_events, logs, vitals
from rillet.plans.text import words_from
from rillet.sinks import jdbc as jdbc_sink
from rillet.sinks import kafka as kafka_sink
from rillet.sinks.files import write_batch_table
from rillet.sinks.lists import push_batch
from rillet.sinks.search import batch_indexer
from rillet.sources.streams import read_topic
from rillet.sources.tables import RECORD_KEY
from rillet.streaming import jobs


def run_vitals_alarms(spark: SparkSession, bootstrap: str, topic: str, within_seconds: float, out_path: str,
                      quarantine_path: str, checkpoint: str, lateness: str = "7 days"):
    """Stroke-risk alarms from a measurement topic to a text folder, every second.

    Readings may arrive up to ``lateness`` late; a longer one keeps more state."""
    msgs = read_topic(spark, bootstrap, topic, "payload", key_name="msg_key")
    return jobs.start_vitals_alarms(msgs, within_seconds, out_path, quarantine_path, checkpoint, trigger_seconds=1.0, lateness=lateness)


def run_clean_enrich(spark: SparkSession, bootstrap: str, source_topic: str, target_topic: str,
                     load_mapping: Callable[[], DataFrame], quarantine_path: str, checkpoint: str,
                     refresh_seconds: float = 60.0):
    """Envelopes enriched from the mapping in force and published one message
    per item, with a stable id of partition, offset and position; the mapping
    is loaded before the first batch and re-read every ``refresh_seconds``."""
    cache = jobs.MappingCache(load_mapping, refresh_seconds)
    cache.get()

    def publish(items: DataFrame, epoch_id: int) -> None:
        rid = kafka_sink.stable_id(F.col("topic_partition"), F.col("kafka_offset"), F.col("pos"))
        kafka_sink.publish(kafka_sink.to_messages(items, F.col("item_json"), rid), bootstrap, target_topic)

    def quarantine(bad: DataFrame, epoch_id: int) -> None:
        write_batch_table(bad, quarantine_path, epoch_id)

    msgs = read_topic(spark, bootstrap, source_topic)
    return (
        msgs.writeStream.foreachBatch(jobs.enrich_batch_writer(cache, publish, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="60 seconds")
        .start()
    )


def publish_area_corrections(corrections: DataFrame, bootstrap: str, target_topic: str) -> None:
    """Publish corrected items under the stable ids of the items that they replace."""
    rid = kafka_sink.stable_id(F.col("topic_partition"), F.col("kafka_offset"), F.col("pos"))
    kafka_sink.publish(kafka_sink.to_messages(corrections, F.col("item_json"), rid), bootstrap, target_topic)


def run_log_indexing(spark: SparkSession, bootstrap: str, topic: str, client_factory: Callable[[], object], quarantine_path: str,
                     checkpoint: str, delimiter: str = ","):
    """Log lines echoed to the console and indexed as {IP, info} documents
    under ids derived from partition and offset; malformed lines quarantined.

    ``client_factory`` makes the search client of a task (see :mod:`rillet.sinks.search`)."""
    lines = read_topic(spark, bootstrap, topic, "line")
    echo = lines.select("line").writeStream.format("console").option("truncate", "false") \
        .option("checkpointLocation", f"{checkpoint}/echo").start()
    index = batch_indexer("doc_id", ["IP", "info"], client_factory)
    quarantine = quarantine_writer(quarantine_path)
    docs = lines.writeStream.foreachBatch(jobs.log_index_batch_writer(index, quarantine, delimiter)) \
        .option("checkpointLocation", f"{checkpoint}/index").start()
    return echo, docs


def run_topic_copy(spark: SparkSession, bootstrap: str, source_topic: str, target_topic: str, checkpoint: str,
                   starting_offsets: str = "latest"):
    """Every message of a topic copied unchanged to another, keyless, with a
    stable source id header; checkpoints every 10 s.

    The checkpoint holds the offsets read, so each record is read once.
    """
    lines = read_topic(spark, bootstrap, source_topic, "line", starting_offsets)
    msgs = kafka_sink.to_messages(lines.where(F.col("line").isNotNull()), F.col("line"), kafka_sink.stable_id(F.col("topic_partition"), F.col("kafka_offset")))
    return kafka_sink.publish_stream(msgs, bootstrap, target_topic, checkpoint, trigger_seconds=10.0)


def upsert_latest(batch: DataFrame, table_path: str, epoch_id: int, keys: list[str], order: list[str]) -> None:
    """Merge a batch into a stored table keeping, per key, the row greatest in
    ``order``.  Each version is written to its own folder and the newest
    complete version is the table; a retried batch rewrites its own version."""
    spark = batch.sparkSession
    current = latest_version(spark, table_path, before=epoch_id)
    merged = batch if current is None else batch.unionByName(current)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in merged.columns if c not in keys + order]))
    out = merged.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*").select(*merged.columns)
    out.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={epoch_id:012d}")


def latest_version(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a table written by :func:`upsert_latest`."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name.split("=", 1)[1])
            if before is None or v < before:
                versions.append(v)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={max(versions):012d}")


def run_latest_vitals(spark: SparkSession, bootstrap: str, topic: str, table_path: str, checkpoint: str):
    """Each patient's latest reading per type, merged into a stored table per batch."""
    scores = jobs.stream_scores(read_topic(spark, bootstrap, topic, key_name="msg_key"))
    readings = scores.where(F.col("type").isin(*vitals.VITAL_TYPES) & F.col("value").isNotNull()).select(
        "userid", "type", "kafka_ts", "topic_partition", "kafka_offset", "value", "risk")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch, table_path, epoch_id, ["userid", "type"], ["kafka_ts", "topic_partition", "kafka_offset"])

    return readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def apply_mapping_snapshots(snapshots: DataFrame, table_path: str, epoch_id: int) -> None:
    """Replace the stored country -> area table with the newest snapshot in
    ``snapshots``, as a new version; an empty batch leaves the table as it is."""
    from rillet.plans.envelopes import current_mapping_from

    if snapshots.limit(1).count() == 0:
        return
    current_mapping_from(snapshots).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={epoch_id:012d}")


def quarantine_writer(table_path: str):
    """A ``foreachBatch`` function storing quarantined records per batch."""
    return lambda bad, epoch_id: write_batch_table(bad, table_path, epoch_id)


def app_events_jdbc_writer(url: str, properties: dict[str, str], query_name: str = "app_events"):
    """A ``foreachBatch`` function appending ok app events to ``data_type`` once per batch."""
    append = jdbc_sink.batch_appender(url, "data_type", properties, query_name)

    def run(batch: DataFrame, epoch_id: int) -> None:
        append(app_events.table_rows_from(app_events.ok_events(batch)), epoch_id)

    return run


def tracking_jdbc_writer(url: str, properties: dict[str, str], query_name: str = "tracking"):
    """A ``foreachBatch`` function inserting tracking rows in JDBC batches of 200, once per batch."""
    props = {**properties, "batchsize": "200"}
    append = jdbc_sink.batch_appender(url, "tracking", props, query_name)
    return lambda batch, epoch_id: append(logs.tracking_rows_from(batch), epoch_id)


def write_list_store(rows: DataFrame, path: str) -> None:
    """Store list elements (``list_key``, ``list_index``, ``word``) by index.

    Positions are computed from the whole input, so rewriting replaces the
    same elements: a retried write never pushes a word twice.  Range
    partitioning by (list, index) spreads one long list over several files
    written in parallel, each in index order.
    """
    parts = rows.sparkSession.sparkContext.defaultParallelism
    rows.repartitionByRange(parts, "list_key", "list_index").sortWithinPartitions("list_key", "list_index") \
        .write.mode("overwrite").partitionBy("list_key").parquet(path)


def alert_counts_jdbc_writer(url: str, properties: dict[str, str], query_name: str = "alert_counts"):
    """A ``foreachBatch`` function inserting alert-count rows into ``alert``
    once per batch (parallel batched inserts, not one statement per row)."""
    from rillet.plans.protocol import alert_count_rows_from

    append = jdbc_sink.batch_appender(url, "alert", properties, query_name)
    return lambda alerts, epoch_id: append(alert_count_rows_from(alerts), epoch_id)


def push_words(list_path: str):
    """A ``foreachBatch`` function pushing each word of a batch of text lines onto a stored list, newest first."""

    def run(lines: DataFrame, epoch_id: int) -> None:
        words = words_from(lines).select("line_no", "pos", F.col("word").alias("value"))
        push_batch(words, ["line_no", "pos"], list_path, epoch_id)

    return run


def run_protocol_alerts(spark: SparkSession, events: DataFrame, checkpoint: str, seconds: float = 2.0, **options):
    """Print alert lines of a stream of protocol events, checkpointed every two seconds.

    ``options`` go to :func:`rillet.streaming.jobs.start_query`.
    """
    lines = jobs.protocol_alerts(events).select("alert_line")
    return jobs.start_query(lines, checkpoint, **({"sink": "console", "trigger_seconds": seconds} | options))


def run_event_time_windows(spark: SparkSession, lines: DataFrame, checkpoint: str, window: str = "3 seconds", delay: str = "10 seconds", **options):
    """Print the report line of each keyed window once the watermark has passed it."""
    reports = jobs.event_time_windows(lines, window, delay).select("report_line")
    return jobs.start_query(reports, checkpoint, **({"sink": "console"} | options))


def app_events_router(ok_writer: Callable[[DataFrame, int], None], quarantine: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function decoding app events: ``ok`` rows go to
    ``ok_writer``, malformed and incomplete ones to ``quarantine``."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        decoded = app_events.decode_app_events_from(batch).persist()
        try:
            ok_writer(decoded.where(F.col("status") == "ok"), epoch_id)
            quarantine(decoded.where(F.col("status") != "ok").select(*RECORD_KEY, "status"), epoch_id)
        finally:
            decoded.unpersist()

    return run


def app_docs_indexer(client_factory, bulk_size: int = 1000):
    """A ``foreachBatch`` function indexing app event documents under ids
    derived from partition and offset only."""
    index = batch_indexer("doc_id", ["appId", "projectId", "timestamp", "value"], client_factory, bulk_size)

    def run(ok_events: DataFrame, epoch_id: int) -> None:
        docs = app_events.search_docs_from(ok_events)
        index(docs.withColumn("doc_id", F.concat_ws("-", F.col("topic_partition").cast("string"),
                                                    F.col("kafka_offset").cast("string"))), epoch_id)

    return run


def write_placed(df: DataFrame, path: str) -> None:
    """Write a frame placed with ``place_in_partitions``: output partition n
    becomes file part-0000n, so the placement survives on disk."""
    df.write.mode("overwrite").parquet(path)
