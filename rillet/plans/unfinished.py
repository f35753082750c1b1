"""What the stateful jobs hold unfinished once all stored input is read.

:func:`rillet.streaming.keyed_state.unfinished_work` reads the same from the
checkpoint of a stopped stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.protocol import machine_steps
from rillet.sources.tables import read_table


def _held(rows: DataFrame, job: str) -> DataFrame:
    return rows.select(F.lit(job).alias("job"), F.col("state_key").cast("long"), "held", "since_seq")


def stopped_job_state(spark: SparkSession, tables: str, delimiter: int = 1) -> DataFrame:
    """Values without a partner, open segments and machines outside their start state, by job and key."""
    numbers = read_table(spark, tables, "number_events").where("value is not null").select("pair_key", "seq", "value").distinct()
    latest = numbers.groupBy("pair_key").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("seq", "value")).alias("last"))
    single = latest.where("n % 2 = 1").select(
        F.col("pair_key").alias("state_key"), F.col("last.value").cast("string").alias("held"), F.col("last.seq").alias("since_seq")
    )
    closed = numbers.where(F.col("value") == delimiter).groupBy("pair_key").agg(F.max("seq").alias("closed"))
    tail = numbers.join(closed, "pair_key", "left").where("closed is null or seq > closed")
    text = F.concat(F.array_join(F.sort_array(F.collect_list(F.struct("seq", F.col("value").cast("string").alias("value"))))["value"], " "), F.lit(" "))
    segments = tail.groupBy(F.col("pair_key").alias("state_key")).agg(text.alias("held"), F.min("seq").alias("since_seq"))
    steps = machine_steps(read_table(spark, tables, "protocol_events"))
    left = F.when((F.col("state") == "Initial") & (F.col("next_state") != "Initial"), F.col("event_seq"))
    machines = steps.groupBy(F.col("source_address").alias("state_key")).agg(
        F.max_by("next_state", "event_seq").alias("held"), F.max(left).alias("since_seq")
    ).where("held != 'Initial'")
    return _held(single, "keyed_pair_averages").unionByName(_held(segments, "keyed_delimited_segments")).unionByName(
        _held(machines, "protocol_state_machine_alerts"))
