"""Property tests: random event sequences, cut into tiny order buckets,
against brute-force models."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.ordered import plan_buckets
from rillet.operators.sequences import delimited_segments, group_means
from rillet.operators.state_machine import PROTOCOL_AUTOMATON, run_automaton

from .test_sequences import brute_machine

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(list("abcdefgA"))), min_size=1, max_size=60)
values = st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=60)


@SETTINGS
@given(events, st.integers(1, 8))
def test_automaton_matches_model(spark, evs, target):
    rows = [(i * 2, k, t) for i, (k, t) in enumerate(evs)]
    df = spark.createDataFrame(rows, "event_seq long, source_address int, event_type string")
    got = run_automaton(df, ["source_address"], "event_seq", "event_type", plan_buckets(df, "event_seq", target), PROTOCOL_AUTOMATON)
    assert {r["event_seq"]: (r["state"], r["legal"], r["next_state"]) for r in got.collect()} == brute_machine(rows)


@SETTINGS
@given(values, st.integers(1, 8), st.integers(2, 3))
def test_group_means_match_model(spark, vals, target, n):
    rows = [(k, i, v) for i, (k, v) in enumerate(vals)]
    df = spark.createDataFrame(rows, "k long, seq long, value long")
    got = {(r["k"], r["group_index"]): (r["last_seq"], r["average"])
           for r in group_means(df, ["k"], "seq", "value", plan_buckets(df, "seq", target), n).collect()}
    want, per_key = {}, {}
    for k, i, v in rows:
        per_key.setdefault(k, []).append((i, v))
    for k, items in per_key.items():
        for g in range(len(items) // n):
            chunk = items[g * n:(g + 1) * n]
            total = sum(v for _, v in chunk)
            q = abs(total) // n
            want[(k, g)] = (chunk[-1][0], q if total >= 0 else -q)
    assert got == want


@SETTINGS
@given(values, st.integers(1, 8))
def test_segments_match_model(spark, vals, target):
    rows = [(k, i, v) for i, (k, v) in enumerate(vals)]
    df = spark.createDataFrame(rows, "k long, seq long, value long")
    got = sorted(tuple(r) for r in delimited_segments(df, ["k"], "seq", "value", F.col("value") == 1,
                                                      plan_buckets(df, "seq", target)).collect())
    want, buf = [], {}
    for k, i, v in rows:
        if v == 1:
            if buf.get(k):
                want.append((k, i, "".join(f"{x} " for x in buf[k]), len(buf[k])))
            buf[k] = []
        else:
            buf.setdefault(k, []).append(v)
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=60), st.integers(1, 8))
def test_next_row_and_running_max_match_model(spark, vals, target):
    from rillet.operators.ordered import next_within_key, prefix_aggregate

    rows = [(k, i * 3, v) for i, (k, v) in enumerate(vals)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    b = plan_buckets(df, "o", target)
    nxt = {r["o"]: r["n"] for r in next_within_key(df, ["k"], ["o"], b, "v", "n").collect()}
    run = {r["o"]: r["m"] for r in prefix_aggregate(df, ["k"], ["o"], b, {"m": ("max", F.col("v"))}, inclusive=True).collect()}
    want_next, want_max, last, best = {}, {}, {}, {}
    for k, o, v in rows:
        if k in last:
            want_next[last[k]] = v
        want_next[o] = None
        last[k] = o
        best[k] = max(best.get(k, v), v)
        want_max[o] = best[k]
    assert nxt == want_next
    assert run == want_max
