"""Streaming jobs: each takes a streaming DataFrame (from Kafka or a replayed
folder), a checkpoint folder and a sink, and starts a query.

All jobs decode with the same column expressions as the batch jobs.  Record
copies are dropped by their key (see :func:`each_once`), and every query resumes from its checkpoint after a stop.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.render import utc_millis_text
from rillet.functions.risk import risk_score
from rillet.plans import envelopes, logs, vitals
from rillet.plans.text import words_from
from rillet.plans.timed_lines import parse_timed
from rillet.sources.tables import RECORD_KEY
from rillet.streaming.keyed_state import stream_automaton, stream_group_means, stream_segments
from rillet.streaming.sequences import stream_sequence_matches


def _trigger(writer, seconds: float | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{seconds} seconds") if seconds else writer


def each_once(records: DataFrame, keys: list[str], time: str, lateness: str | None = None) -> DataFrame:
    """A stream without repeated records.

    By default every key is remembered, so that no record is lost however late
    it is.  With ``lateness`` keys older than that are forgotten, which bounds
    the state, and records that arrive later still are dropped.
    """
    if lateness is None:
        return records.dropDuplicates(keys)
    return records.withWatermark(time, lateness).dropDuplicatesWithinWatermark(keys)


def stream_scores(msgs: DataFrame, lateness: str | None = None) -> DataFrame:
    """Scored readings of a vital topic stream, each record once."""
    d = vitals.decode_readings(msgs).where("is_object").select(*RECORD_KEY, "kafka_ts", "userid", "type", "value")
    d = each_once(d, RECORD_KEY, "kafka_ts", lateness)
    return d.withColumn("risk", risk_score(F.col("type"), F.col("value")))


def stroke_alarm_lines(msgs: DataFrame, within_seconds: float = 10.0, lateness: str = "7 days") -> DataFrame:
    """Alarm rows and lines from a vital topic stream (arrival time as event time).

    Readings may come ``lateness`` late and still match; those that come later
    are dropped, and counted by :class:`rillet.streaming.totals.RunTotals`.
    """
    scores = vitals.decode_readings(msgs).select(*RECORD_KEY, "kafka_ts", "userid", "type", risk_score(F.col("type"), F.col("value")).alias("risk"))
    matches = stream_sequence_matches(
        scores.withWatermark("kafka_ts", lateness), "userid", "kafka_ts", vitals.ORDER, vitals.stroke_steps(), within_seconds, ["risk"]
    )
    return vitals.alarm_rows(matches).select(*vitals.ALARM_COLUMNS)


def start_vitals_alarms(msgs: DataFrame, within_seconds: float, out_path: str, quarantine_path: str, checkpoint: str,
                        trigger_seconds: float = 1.0, available_now: bool = False, lateness: str = "7 days"):
    """Alarm lines to a text folder, undecodable records to their own table;
    checkpointed every ``trigger_seconds`` (partial matches live in state)."""
    alarms = stroke_alarm_lines(msgs, within_seconds, lateness)
    q1 = _trigger(alarms.select(F.col("alarm_line").alias("value")).writeStream.format("text")
                  .option("path", out_path).option("checkpointLocation", f"{checkpoint}/alarms"),
                  trigger_seconds, available_now).start()
    bad = _vital_failures_stream(msgs, lateness)
    q2 = _trigger(bad.writeStream.format("parquet").option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint}/quarantine"), trigger_seconds, available_now).start()
    return q1, q2


def _vital_failures_stream(msgs: DataFrame, lateness: str | None = None) -> DataFrame:
    bad = each_once(vitals.failed_records(msgs), RECORD_KEY, "kafka_ts", lateness)
    return bad.drop("kafka_ts")


def event_time_windows(lines: DataFrame, window: str = "3 seconds", delay: str = "10 seconds") -> DataFrame:
    """Keyed event-time window summaries of ``key,epoch_ms`` lines under a
    watermark; append mode emits each window once, when the watermark passes
    its end, and drops lines that arrive for windows already emitted.

    Spark computes the watermark from the batches before the current one and
    applies a new value from the batch after, so a line is dropped one
    micro-batch later than the per-line rule of the batch job; with one line
    per batch the two agree from the second batch after the watermark moves.
    """
    parsed = parse_timed(lines.dropDuplicates(["line_no"])).withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", delay)
    agg = parsed.groupBy("key", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    out = agg.select(
        "key",
        F.unix_millis("w.start").alias("window_start_ms"),
        F.unix_millis("w.end").alias("window_end_ms"),
        "row_count", "first_ms", "last_ms",
    )
    line = F.concat(
        F.lit("("), F.col("key"), F.lit("),"), F.col("row_count").cast("string"), F.lit(","),
        F.concat_ws(",", *[utc_millis_text(F.col(c)) for c in ("first_ms", "last_ms", "window_start_ms", "window_end_ms")]),
    )
    return out.withColumn("report_line", line)


def word_counts(lines: DataFrame, window: str = "2 seconds", delay: str = "0 seconds") -> DataFrame:
    """Word counts per window of arrival time, emitted once per window."""
    w = words_from(lines.select("arrived_at", "line")).withWatermark("arrived_at", delay)
    agg = w.groupBy(F.window("arrived_at", window).alias("w"), "word").agg(F.count(F.lit(1)).alias("word_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "word_count")


def pair_averages(numbers: DataFrame, group_size: int = 2, forget_after: float | None = None) -> DataFrame:
    """Streaming per-key truncated means of consecutive values."""
    v = numbers.where(F.col("value").isNotNull())
    return stream_group_means(v, "pair_key", "seq", "value", group_size, forget_after).withColumnRenamed("group_index", "pair_index")


def segments(numbers: DataFrame, delimiter: int = 1, keyed: bool = True, forget_after: float | None = None) -> DataFrame:
    """Streaming delimited segments, per pair_key or over the whole stream."""
    key = F.col("pair_key") if keyed else F.lit(0).cast("long")
    v = numbers.where(F.col("value").isNotNull()).withColumn("pair_key", key)
    out = stream_segments(v, "pair_key", "seq", "value", delimiter, forget_after)
    return out if keyed else out.drop("pair_key")


def protocol_alerts(events: DataFrame, forget_after: float | None = None) -> DataFrame:
    """Streaming protocol alerts; each address's state is kept across batches."""
    from rillet.plans.protocol import alerts_from

    known = events.where(F.col("event_type").isNotNull())
    return alerts_from(stream_automaton(known, "source_address", "event_seq", "event_type", forget_after=forget_after)).drop("emitted_at")


def start_query(df: DataFrame, checkpoint: str, sink: str = "memory", name: str | None = None, mode: str = "append",
                trigger_seconds: float | None = None, available_now: bool = False, path: str | None = None):
    """Start ``df`` on a built-in sink with a checkpoint."""
    w = df.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if path:
        w = w.option("path", path)
    return _trigger(w, trigger_seconds, available_now).start()


class MappingCache:
    """The dimension snapshot a micro-batch job joins against.

    ``load`` returns the newest snapshot rows; it is called when the cached
    copy is older than ``refresh_seconds``.  A failed or empty read keeps the
    previous snapshot in force; the old cached copy is released on swap.
    """

    def __init__(self, load: Callable[[], DataFrame], refresh_seconds: float = 60.0):
        self.load = load
        self.refresh_seconds = refresh_seconds
        self.current: DataFrame | None = None
        self.loaded_at = 0.0

    def get(self) -> DataFrame:
        if self.current is None or time.monotonic() - self.loaded_at >= self.refresh_seconds:
            try:
                fresh = self.load()
                fresh = fresh.cache()
                if fresh.limit(1).count():
                    if self.current is not None:
                        self.current.unpersist()
                    self.current = fresh
                else:
                    fresh.unpersist()
            except Exception:
                if self.current is None:
                    raise
            self.loaded_at = time.monotonic()
        return self.current


def enrich_batch_writer(mapping: MappingCache, publish: Callable[[DataFrame, int], None],
                        quarantine: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function: decode a batch of envelopes, enrich each
    item from the snapshot in force, publish the items and quarantine the
    undecodable records."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        snaps = mapping.get()
        decoded = envelopes.decode_envelopes(batch.select(*RECORD_KEY, "kafka_ts", "payload"))
        quarantine(decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "payload"), epoch_id)
        items = envelopes.enriched_items(batch.select(*RECORD_KEY, "kafka_ts", "payload"), snaps)
        publish(items.select(*RECORD_KEY, "pos", "country_code", "area", "item_json"), epoch_id)

    return run


def log_index_batch_writer(index: Callable[[DataFrame, int], None], quarantine: Callable[[DataFrame, int], None],
                           delimiter: str = ","):
    """A ``foreachBatch`` function indexing log documents (ids from partition
    and offset) and quarantining malformed lines."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        parsed = logs.parse_lines(batch, delimiter)
        quarantine(parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "line"), epoch_id)
        docs = parsed.where(F.col("reason").isNull()).select(
            F.concat_ws("-", F.col("topic_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("doc_id"),
            F.col("ip").alias("IP"), "info",
        )
        index(docs, epoch_id)

    return run


def start_counted_lines(lines: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                        trigger_seconds: float | None = None):
    """Write every line to a text folder while counting rows in every task;
    each micro-batch reports its count as the observed metric ``rows``, which
    :class:`rillet.streaming.totals.RunTotals` adds up as ``rows.rows``."""
    counted_lines = lines.select("line").observe("rows", F.count(F.lit(1)).alias("rows"))
    w = counted_lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()
