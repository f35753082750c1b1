"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from rillet.plans import  names, numbers, vitals
from rillet.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_ships_people_as_broadcast(spark, sf001):
    plan = plan_text(names.name_age_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_pattern_joins_are_bucketed_equi_joins(spark, sf001):
    plan = plan_text(vitals.vitals_stroke_alarms(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_first_steps_of_a_pattern_are_sent_to_one_bucket_only(spark, sf001):
    plan = plan_text(vitals.alarms_from(vitals.risk_scores_from(read_table(spark, sf001, "vital_msgs"))))
    doubled = [line for line in plan.split("\n") if "Generate explode" in line and "__bucket" in line]
    assert len(doubled) == 2 and all("first_" not in line for line in doubled)


def test_each_value_is_converted_once_however_many_tests_read_it(spark, sf001):
    scores = vitals.risk_scores_from(read_table(spark, sf001, "vital_msgs"))
    for df in (vitals.pattern_candidates(scores), vitals.vital_risk_level_counts(spark, sf001)):
        assert plan_text(df).count("RLIKE(") == 1


def test_risk_counts_shuffle_neither_values_nor_exact_times(spark, sf001):
    shuffles = [line for line in plan_text(vitals.vital_risk_level_counts(spark, sf001)).split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and all("value#" not in line and "kafka_ts#" not in line for line in shuffles)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(vitals.vital_risk_scores(spark, sf001))
    assert "msg_key" not in plan
    df = numbers.even_number_window_sums(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in line]
    assert scans and all("source_name" not in line and "pair_key" not in line for line in scans)


def test_automaton_passes_entry_states_without_a_join(spark):
    """Groups must stay whole in front of the Python replay: entry states are
    unioned in as marker rows, because a repartition above a join can be
    folded into the join's shuffle and then read locally by adaptive
    execution, which splits groups."""
    from pyspark.sql import functions as F

    from rillet.operators.ordered import plan_buckets
    from rillet.operators.state_machine import run_automaton

    df = spark.range(5000).select(F.col("id").alias("seq"), (F.col("id") % 7).cast("int").alias("k"),
                                  F.lit("a").alias("ev"))
    out = run_automaton(df, ["k"], "seq", "ev", plan_buckets(df, "seq", 100))
    plan = plan_text(out)
    assert "Join" not in plan
    assert "MapInPandas" in plan
