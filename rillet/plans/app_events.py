"""Application events: decoding, windowed aggregates, command counts, arrival
delay, and the rows written to the relational table and the search index.

Input: the app event topic (``app_event_msgs``), JSON payloads with ``AppId``,
``ProjId``, ``ReceivedTimeStamp`` (epoch ms) and a free-form ``value``.
Windows are on ``received_ms``, epoch-aligned and half-open.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import variant_integer, variant_json_text, with_parsed
from rillet.functions.time import window_start_ms, window_start_ts
from rillet.session import ensure_utc
from rillet.sources.tables import RECORD_KEY, distinct_records, read_table

APP_EVENT_SCHEMA = "AppId variant, ProjId variant, ReceivedTimeStamp variant, value variant"


def decoded_rows(msgs: DataFrame) -> DataFrame:
    """Each row's typed ids, received_ms, value as JSON text, the
    command code (``value.content.cmdcode`` when a string), status.

    ``status`` is ``malformed`` (payload not a JSON object), ``incomplete``
    (no integer app_id or received_ms) or ``ok``.  Field names are
    case-sensitive.
    """
    d = with_parsed(msgs.select(*RECORD_KEY, "kafka_ts", "payload"), "payload", APP_EVENT_SCHEMA).drop("payload")
    d = d.withColumn("_obj", F.col("_p").isNotNull())
    obj = F.col("_obj")
    code = F.try_variant_get(F.col("_p.value"), "$.content.cmdcode", "variant")
    d = d.select(
        *RECORD_KEY,
        "kafka_ts",
        F.when(obj, variant_integer(F.col("_p.AppId"))).alias("app_id"),
        F.when(obj, variant_integer(F.col("_p.ProjId"))).alias("proj_id"),
        F.when(obj, variant_integer(F.col("_p.ReceivedTimeStamp"))).alias("received_ms"),
        F.when(obj, variant_json_text(F.col("_p.value"))).alias("value_json"),
        F.when(obj & (F.schema_of_variant(code) == "STRING"), F.try_variant_get(code, "$", "string")).alias("cmdcode"),
        obj.alias("_obj"),
    )
    status = (
        F.when(~F.col("_obj"), "malformed")
        .when(F.col("app_id").isNull() | F.col("received_ms").isNull(), "incomplete")
        .otherwise("ok")
    )
    return d.withColumn("status", status).drop("_obj")


def decode_app_events_from(msgs: DataFrame) -> DataFrame:
    """The decoded rows, each record once."""
    return distinct_records(decoded_rows(msgs))


def ok_events(msgs: DataFrame) -> DataFrame:
    """Decoded events with status ``ok``: the input of every other app job."""
    return decode_app_events_from(msgs).where(F.col("status") == "ok")


def _events(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables, "app_event_msgs")


def decode_app_events(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded app events with their status, one row per record."""
    return decode_app_events_from(_events(spark, tables)).select(
        *RECORD_KEY, "app_id", "proj_id", "received_ms", "value_json", "status"
    )


def json_nodes(text: str) -> set[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of all nodes of a JSON text, at any depth."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found, open_ = set(), [("$", json.loads(text))]
    while open_:
        path, value = open_.pop()
        found.add((path, kinds.get(type(value), "number")))
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def value_nodes(values: pd.Series) -> pd.Series:
    """:func:`json_nodes` of each text."""
    return values.map(lambda text: [{"path": p, "json_type": t} for p, t in json_nodes(text)])


def value_fields_from(events: DataFrame) -> DataFrame:
    """Every field path of the free-form values with the JSON types that it holds.

    ``$`` is the value itself, ``.name`` a field and ``[]`` any element of an
    array.  A record counts once for a path and type, however many such nodes
    it has.  Grouping by application first keeps the distinct count to one row
    for each application, path and type.
    """
    nodes_of = F.pandas_udf(value_nodes, "array<struct<path:string,json_type:string>>")
    nodes = events.where(F.col("value_json").isNotNull()).select("app_id", "received_ms", F.explode(nodes_of("value_json")).alias("node"))
    by_app = nodes.groupBy("node.path", "node.json_type", "app_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_ms").alias("first_ms"), F.max("received_ms").alias("last_ms")
    )
    return by_app.groupBy("path", "json_type").agg(
        F.sum("n").alias("record_count"), F.count("app_id").alias("app_count"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
    )


def app_value_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the free-form value of app events: paths, types, how often and since when."""
    return value_fields_from(ok_events(_events(spark, tables)))


def _windowed(events: DataFrame, size_ms: int) -> DataFrame:
    return events.withColumn("window_start_ms", window_start_ms(F.col("received_ms"), size_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def app_events_window_sum(spark: SparkSession, tables: str, size_ms: int = 60_000) -> DataFrame:
    """Sum of AppId per one-minute window over all events."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    return w.groupBy("window_start_ms", "window_end_ms").agg(F.sum("app_id").cast("long").alias("app_id_sum"))


def app_events_window_fold(spark: SparkSession, tables: str, size_ms: int = 30_000, seed: int = 100) -> DataFrame:
    """``seed`` plus the sum of AppId per thirty-second window (seed once per window)."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    return w.groupBy("window_start_ms", "window_end_ms").agg((F.lit(seed) + F.sum("app_id")).cast("long").alias("folded"))


def _exact_mean(col: str):
    """Mean truncated toward zero, exact: the sum runs in 38-digit decimals."""
    return F.expr(f"sum(cast({col} as decimal(38,0))) div count({col})").cast("long")


def app_events_window_mean(spark: SparkSession, tables: str, size_ms: int = 5_000) -> DataFrame:
    """Truncated integer mean of ReceivedTimeStamp per five-second window."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    return w.groupBy("window_start_ms", "window_end_ms").agg(_exact_mean("received_ms").alias("mean_ms"))


def app_events_window_mean_by_app(spark: SparkSession, tables: str, size_ms: int = 5_000) -> DataFrame:
    """Per app, truncated integer mean of ReceivedTimeStamp per window, as text too."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    out = w.groupBy("app_id", "window_start_ms").agg(_exact_mean("received_ms").alias("mean_ms"))
    return out.withColumn("mean_text", F.concat(F.lit("avg: "), F.col("mean_ms").cast("string")))


def app_events_window_count_by_app(spark: SparkSession, tables: str, size_ms: int = 10_000) -> DataFrame:
    """Events per app per ten-second window, with the window bounds."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    return w.groupBy("app_id", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("event_count"))


def app_events_window_min_by_app(spark: SparkSession, tables: str, size_ms: int = 10_000) -> DataFrame:
    """Per app and window, the event with the least project id (nulls last,
    ties to the least record key)."""
    w = _windowed(ok_events(_events(spark, tables)), size_ms)
    best = F.min(F.struct(
        F.col("proj_id").isNull().alias("no_proj"), F.col("proj_id").alias("proj_id"),
        F.col("topic_partition").alias("topic_partition"), F.col("kafka_offset").alias("kafka_offset"),
        F.col("received_ms").alias("received_ms"),
    )).alias("_b")
    out = w.groupBy("app_id", "window_start_ms").agg(best)
    return out.select("app_id", "window_start_ms", "_b.proj_id", "_b.received_ms", "_b.topic_partition", "_b.kafka_offset")


def app_command_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events per app, command code (value.content.cmdcode) and hour."""
    ev = ok_events(_events(spark, tables))
    return ev.groupBy("app_id", "cmdcode", window_start_ms(F.col("received_ms"), 3_600_000).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def app_event_arrival_delay(spark: SparkSession, tables: str, late_ms: int = 60_000) -> DataFrame:
    """Per app and arrival hour: events, greatest delay and late events."""
    ev = ok_events(_events(spark, tables)).withColumn("_delay", F.unix_millis("kafka_ts") - F.col("received_ms"))
    return ev.groupBy("app_id", window_start_ts(F.col("kafka_ts"), 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("_delay").alias("max_delay_ms"),
        F.count(F.when(F.col("_delay") > late_ms, 1)).alias("late_count"),
    )


def table_rows_from(events: DataFrame) -> DataFrame:
    """Rows of the ``data_type`` table: ids, timestamp and value as JSON text."""
    return events.select(
        F.col("app_id").alias("appid"), F.col("proj_id").alias("projectid"),
        F.col("received_ms").alias("timestamp"), F.col("value_json").alias("value"),
    )


def app_events_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The rows the relational sink appends for a run over the topic."""
    return table_rows_from(ok_events(_events(spark, tables)))


def search_docs_from(events: DataFrame) -> DataFrame:
    """Search documents with four string fields, keyed by record."""
    ready = events.where(F.col("proj_id").isNotNull() & F.col("value_json").isNotNull())
    return ready.select(
        *RECORD_KEY,
        F.col("app_id").cast("string").alias("appId"),
        F.col("proj_id").cast("string").alias("projectId"),
        F.col("received_ms").cast("string").alias("timestamp"),
        F.col("value_json").alias("value"),
    )


def app_events_search_docs(spark: SparkSession, tables: str) -> DataFrame:
    """The documents the search sink indexes, one per record."""
    return search_docs_from(ok_events(_events(spark, tables)))
