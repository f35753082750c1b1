"""Protocol events: a state machine per source address, its alerts, final
states and transition statistics, and event report lines.

Input: ``protocol_events`` (``event_seq`` is the arrival order,
``source_address`` an IPv4 address in a signed int, ``event_type`` a letter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import dotted_quad, null_text
from rillet.functions.time import window_start_ts
from rillet.operators.ordered import next_within_key, plan_buckets, prefix_aggregate
from rillet.operators.state_machine import PROTOCOL_AUTOMATON, Automaton, run_automaton
from rillet.session import ensure_utc, materialize
from rillet.sources.tables import read_table


def machine_steps(events: DataFrame, automaton: Automaton = PROTOCOL_AUTOMATON, target_rows: int = 1 << 20) -> DataFrame:
    """Every applied event (once per event_seq, null types skipped) with the
    state it met, whether it was legal and the state after it."""
    once = materialize(events.distinct().where(F.col("event_type").isNotNull()))
    buckets = plan_buckets(once, "event_seq", target_rows)
    return run_automaton(once, ["source_address"], "event_seq", "event_type", buckets, automaton)


def alerts_from(steps: DataFrame) -> DataFrame:
    """One alert per illegal event."""
    addr = dotted_quad(F.col("source_address"))
    return steps.where(~F.col("legal")).select(
        "event_seq", "source_address", addr.alias("address_text"), "state", "event_type",
        F.concat(F.lit("ALERT "), addr, F.lit(" : "), F.col("state"), F.lit(" -> "), F.col("event_type")).alias("alert_line"),
        "emitted_at",
    )


def _steps(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return machine_steps(read_table(spark, tables, "protocol_events"))


def protocol_state_machine_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts for every illegal transition, per source address."""
    return alerts_from(_steps(spark, tables)).drop("emitted_at")


def protocol_final_states(spark: SparkSession, tables: str) -> DataFrame:
    """Per address: state after all its events, events applied, alerts, last seq."""
    s = _steps(spark, tables)
    return s.groupBy("source_address").agg(
        F.max_by("next_state", "event_seq").alias("final_state"),
        F.count(F.lit(1)).alias("event_count"),
        F.count(F.when(~F.col("legal"), 1)).alias("alert_count"),
        F.max("event_seq").alias("last_seq"),
    )


def protocol_transition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each state met each event type, with legality and successor."""
    s = _steps(spark, tables)
    return s.groupBy("state", "event_type").agg(
        F.bool_or("legal").alias("legal"), F.max("next_state").alias("next_state"), F.count(F.lit(1)).alias("event_count")
    )


def protocol_alert_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per minute of emission, state and event type."""
    a = alerts_from(_steps(spark, tables))
    return a.groupBy(window_start_ts(F.col("emitted_at"), 60).alias("window_start"), "state", "event_type").agg(
        F.count(F.lit(1)).alias("alert_count")
    )


def protocol_event_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Report line per event with its address as a dotted quad."""
    ev = read_table(spark, tables, "protocol_events").select("event_seq", "source_address", "event_type").distinct()
    addr = dotted_quad(F.col("source_address"))
    return ev.select(
        "event_seq", addr.alias("address_text"),
        F.concat(F.lit("Event "), addr, F.lit(" : "), null_text(F.col("event_type"))).alias("event_line"),
    )


def runs_from(steps: DataFrame, automaton: Automaton = PROTOCOL_AUTOMATON, target_rows: int = 1 << 20) -> DataFrame:
    """Every run of each address, from the event that leaves the start state to the one that ends it.

    A run can span many order buckets and millions of illegal events.  Events
    are numbered by a running count of run starts, computed per bucket and
    chained, and then grouped by that number, so neither an address nor a run
    has to fit into one task.  Only legal events are collected for the path,
    which is part of the result.  A run still open has no end.
    """
    initial = automaton.initial
    in_run = steps.where((F.col("state") != initial) | F.col("legal")).select(
        "source_address", "event_seq", "event_type", "emitted_at", "legal",
        (F.col("state") == initial).alias("starts"), (F.col("legal") & (F.col("next_state") == initial)).alias("ends"),
    )
    in_run = materialize(in_run)
    buckets = plan_buckets(in_run, "event_seq", target_rows)
    numbered = prefix_aggregate(in_run, ["source_address"], ["event_seq"], buckets,
                                {"run": ("count", F.when(F.col("starts"), 1))}, inclusive=True)
    legal = F.collect_list(F.when(F.col("legal"), F.struct("event_seq", "event_type")))
    runs = numbered.groupBy("source_address", "run").agg(
        F.min("event_seq").alias("start_seq"),
        F.max(F.when(F.col("ends"), F.col("event_seq"))).alias("end_seq"),
        F.max(F.when(F.col("starts"), F.col("emitted_at"))).alias("started_at"),
        F.max(F.when(F.col("ends"), F.col("emitted_at"))).alias("ended_at"),
        F.array_join(F.sort_array(legal)["event_type"], "").alias("path"),
        F.count(F.when(~F.col("legal"), 1)).alias("alert_count"),
    )
    return runs.drop("run")


def protocol_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Each protocol run with its path, times and number of illegal events."""
    return runs_from(_steps(spark, tables))


def alert_count_rows_from(alerts: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Alert-count rows per minute: alerts that met the machine in its start
    state, in W or X, in Y, and in Z, their total, and the minute as text."""
    w = window_start_ts(F.col("emitted_at"), window_seconds)
    counts = alerts.groupBy(w.alias("window_start")).agg(
        F.count(F.when(F.col("state") == "Initial", 1)).alias("initial_alerts"),
        F.count(F.when(F.col("state").isin("W", "X"), 1)).alias("opening_alerts"),
        F.count(F.when(F.col("state") == "Y", 1)).alias("middle_alerts"),
        F.count(F.when(F.col("state") == "Z", 1)).alias("closing_alerts"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "initial_alerts", "opening_alerts", "middle_alerts", "closing_alerts", "total",
        F.date_format(F.col("window_start"), "yyyy-MM-dd HH:mm:ss").alias("time"),
    )


def alert_counts_to_table(spark: SparkSession, tables: str) -> DataFrame:
    """The alert-count rows the relational sink inserts into ``alert``."""
    return alert_count_rows_from(alerts_from(_steps(spark, tables)))


def idle_machines_from(steps: DataFrame) -> DataFrame:
    """Addresses whose machine is left outside its start state after their
    last event, with how long they have been idle when the data ends.

    The machine never expires such addresses, so they hold state forever;
    this lists them for a person to look at.  Idle time is measured against
    the latest event of any address.
    """
    last = steps.groupBy("source_address").agg(
        F.max_by("next_state", "event_seq").alias("final_state"),
        F.max("event_seq").alias("last_seq"),
        F.max_by("emitted_at", "event_seq").alias("last_emitted_at"),
    )
    end_us = steps.agg(F.max(F.unix_micros("emitted_at"))).first()[0]
    stuck = last.where(F.col("final_state") != "Initial")
    idle = (F.lit(end_us).cast("long") - F.unix_micros("last_emitted_at")) / F.lit(1_000_000.0)
    return stuck.select(
        "source_address", dotted_quad(F.col("source_address")).alias("address_text"), "final_state", "last_seq",
        "last_emitted_at", idle.alias("idle_seconds"),
    )


def protocol_idle_machines(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses stuck mid-protocol at the end of the data, with idle time."""
    return idle_machines_from(_steps(spark, tables))


def state_durations_from(steps: DataFrame, target_rows: int = 1 << 20) -> DataFrame:
    """Per address and state: how many stays and how many seconds in total
    the machine spent in the state, from the event that put it there to the
    address's next event.  A stay still open at the end is not counted."""
    slim = materialize(steps.select("source_address", "event_seq", "emitted_at", "next_state"))
    buckets = plan_buckets(slim, "event_seq", target_rows)
    with_next = next_within_key(slim, ["source_address"], ["event_seq"], buckets, "emitted_at", "_next_at")
    stays = with_next.where(F.col("_next_at").isNotNull()).withColumn(
        "_seconds", (F.unix_micros("_next_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000.0)
    )
    return stays.groupBy("source_address", F.col("next_state").alias("state")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("_seconds").alias("total_seconds")
    )


def protocol_state_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Time each address's machine spent in each state between events."""
    return state_durations_from(_steps(spark, tables))
