"""Order-dependent operators against brute-force models.

Bucket targets are tiny here so that every key's history is cut into many
order buckets, which exercises the path that keeps hot keys off one task.
"""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.operators.ordered import OrderBuckets, plan_buckets, prefix_aggregate
from rillet.operators.sequences import delimited_segments, group_means
from rillet.operators.state_machine import PROTOCOL_AUTOMATON, run_automaton
from rillet.plans import protocol, timed_lines
from rillet.sources.tables import table_path

LEGAL = {("Initial", "a"): "W", ("Initial", "c"): "X", ("W", "b"): "Y", ("X", "b"): "Y",
         ("X", "d"): "Z", ("Y", "e"): "Z", ("Z", "g"): "Initial"}


def brute_machine(events):
    """events: (seq, key, type) -> {seq: (state, legal, next)}"""
    state = {}
    out = {}
    for seq, key, typ in sorted(events):
        s = state.get(key, "Initial")
        nxt = LEGAL.get((s, typ))
        out[seq] = (s, nxt is not None, nxt or s)
        state[key] = nxt or s
    return out


def machine_rows(spark, rows, target_rows):
    df = spark.createDataFrame(rows, "event_seq long, source_address int, event_type string")
    buckets = plan_buckets(df, "event_seq", target_rows)
    got = run_automaton(df, ["source_address"], "event_seq", "event_type", buckets, PROTOCOL_AUTOMATON)
    return {r["event_seq"]: (r["state"], r["legal"], r["next_state"]) for r in got.collect()}


@pytest.mark.parametrize(
    "letters, alerts",
    [
        ("abeg", []),
        ("cbeg", []),
        ("cdg", []),
        ("afbeg", [(1, "W", "f")]),
        ("aaa", [(1, "W", "a"), (2, "W", "a")]),
        ("cdgg", [(3, "Initial", "g")]),
    ],
)
def test_protocol_walks(spark, letters, alerts):
    rows = [(i, 7, c) for i, c in enumerate(letters)]
    got = machine_rows(spark, rows, target_rows=2)
    found = [(seq, s, letters[seq]) for seq, (s, legal, _) in sorted(got.items()) if not legal]
    assert found == alerts


def test_machine_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    letters = list("abcdefgABh")
    rows = []
    for seq in range(3000):
        key = 1 if rng.random() < 0.4 else rng.randrange(2, 30)
        rows.append((seq * 3 + rng.randrange(3), key, rng.choice(letters)))
    want = brute_machine([(s, k, t) for s, k, t in rows])
    for target in (5, 64, 10_000):
        assert machine_rows(spark, rows, target) == want


def test_protocol_jobs_match_brute_force_on_dirty_tables(spark, odd):
    t = pq.read_table(table_path(odd, "protocol_events")).to_pylist()
    once = {}
    for r in t:
        once.setdefault(r["event_seq"], r)
    events = [(r["event_seq"], r["source_address"], r["event_type"]) for r in once.values() if r["event_type"] is not None]
    want = brute_machine(events)
    got_alerts = {r["event_seq"]: (r["state"], r["event_type"]) for r in protocol.protocol_state_machine_alerts(spark, odd).collect()}
    want_alerts = {s: (st, typ) for (s, _, typ) in events for st, legal, _ in [want[s]] if not legal}
    assert got_alerts == want_alerts

    finals = {r["source_address"]: r for r in protocol.protocol_final_states(spark, odd).collect()}
    by_key = {}
    for s, k, _ in sorted(events):
        by_key.setdefault(k, []).append(s)
    assert set(finals) == set(by_key)
    for k, seqs in by_key.items():
        f = finals[k]
        assert f["final_state"] == want[seqs[-1]][2]
        assert f["event_count"] == len(seqs)
        assert f["alert_count"] == sum(1 for s in seqs if not want[s][1])
        assert f["last_seq"] == seqs[-1]

    counts = {}
    for s, _, typ in events:
        st, legal, nxt = want[s]
        c = counts.setdefault((st, typ), [legal, nxt, 0])
        c[2] += 1
    got = {(r["state"], r["event_type"]): [r["legal"], r["next_state"], r["event_count"]]
           for r in protocol.protocol_transition_counts(spark, odd).collect()}
    assert got == counts


def test_pairs_from_the_keyed_state_example(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2])], "k long, seq long, value long")
    out = group_means(df, ["k"], "seq", "value", OrderBuckets("seq", 0, 1), 2).orderBy("group_index").collect()
    assert [(r["k"], r["average"]) for r in out] == [(1, 4), (1, 5)]


def test_pairs_truncate_toward_zero_without_overflow(spark):
    big = 9_000_000_000_000_000_000
    df = spark.createDataFrame([(1, 0, big), (1, 1, big), (2, 2, -3), (2, 3, -4)], "k long, seq long, value long")
    out = {r["k"]: r["average"] for r in group_means(df, ["k"], "seq", "value", OrderBuckets("seq", 0, 1), 2).collect()}
    assert out == {1: big, 2: -3}


def test_segments_from_the_operator_state_example(spark):
    values = [1, 2, 3, 4, 5, 1, 3, 4, 5, 6, 7, 1, 4, 5, 3, 9, 9, 2, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value long")
    out = delimited_segments(df, [], "seq", "value", F.col("value") == 1, OrderBuckets("seq", 0, 3)).orderBy("closing_seq")
    assert [(r["segment_text"], r["value_count"]) for r in out.collect()] == [
        ("2 3 4 5 ", 4), ("3 4 5 6 7 ", 5), ("4 5 3 9 9 2 ", 6)
    ]


def test_segments_drop_open_tail_and_empty_segments(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([7, 1, 1, 8])], "seq long, value long")
    out = delimited_segments(df, [], "seq", "value", F.col("value") == 1, OrderBuckets("seq", 0, 1))
    assert [(r["closing_seq"], r["segment_text"]) for r in out.collect()] == [(1, "7 ")]


def test_segments_with_many_buckets_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 4) if rng.random() < 0.8 else 1, rng.randrange(3)) for i in range(2000)]
    df = spark.createDataFrame([(s, v, k) for s, v, k in rows], "seq long, value long, k long")
    want = []
    buf = {}
    for s, v, k in rows:
        if v == 1:
            if buf.get(k):
                want.append((k, s, "".join(f"{x} " for x in buf[k]), len(buf[k])))
            buf[k] = []
        else:
            buf.setdefault(k, []).append(v)
    got = delimited_segments(df, ["k"], "seq", "value", F.col("value") == 1, plan_buckets(df, "seq", 7))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_prefix_aggregate_matches_running_window(spark):
    rng = random.Random(11)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(100)) for i in range(1500)]
    df = spark.createDataFrame(rows, "k long, o long, x long")
    out = prefix_aggregate(df, ["k"], ["o"], plan_buckets(df, "o", 9),
                           {"s": ("sum", F.col("x")), "m": ("max", F.col("x")), "c": ("count", F.lit(1))})
    got = {r["o"]: (r["s"], r["m"], r["c"]) for r in out.collect()}
    seen = {}
    for k, o, x in rows:
        prev = seen.get(k, [])
        assert got[o] == (sum(prev), max(prev) if prev else None, len(prev))
        seen.setdefault(k, []).append(x)


def test_a_line_behind_the_watermark_is_late(spark):
    start = 1709600001000
    lines = [f"42,{start + ms}" for ms in (500, 2500, 13000, 14900, 17000, 1000)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    marked = timed_lines.with_watermark(timed_lines.parse_timed(df), 3000, 10_000, target_rows=2)
    windows = timed_lines.window_summaries(marked).orderBy("window_start_ms").collect()
    assert [(r.row_count, r.first_ms - start, r.last_ms - start, r.window_start_ms - start) for r in windows] == [
        (2, 500, 2500, 0), (2, 13000, 14900, 12000), (1, 17000, 17000, 15000)
    ]
    assert [r.line_no for r in marked.where("late").collect()] == [5]
    assert windows[0].report_line == "(42),2,2024-03-05 00:53:21,500,2024-03-05 00:53:23,500,2024-03-05 00:53:21,000,2024-03-05 00:53:24,000"


def test_hot_key_is_cut_into_bounded_buckets(spark):
    # one key holds a third of the rows
    rows = [(0 if i % 3 == 0 else 1 + i % 97, i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "k long, o long")
    target = 500
    buckets = plan_buckets(df, "o", target)
    sizes = df.groupBy("k", buckets.bucket().alias("b")).count()
    assert sizes.agg(F.max("count")).first()[0] <= target
    assert sizes.where("k = 0").count() >= 10_000 // target


def test_idle_machines_match_final_states(spark, odd):
    finals = {r["source_address"]: r for r in protocol.protocol_final_states(spark, odd).collect()}
    idle = {r["source_address"]: r for r in protocol.protocol_idle_machines(spark, odd).collect()}
    assert set(idle) == {a for a, r in finals.items() if r["final_state"] != "Initial"}
    for a, r in idle.items():
        assert r["final_state"] == finals[a]["final_state"] and r["last_seq"] == finals[a]["last_seq"]
        assert r["idle_seconds"] >= 0


def test_next_within_key_matches_lead(spark):
    from rillet.operators.ordered import next_within_key

    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i * 2, rng.randrange(1000)) for i in range(1200)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    got = {r["o"]: r["nxt"] for r in next_within_key(df, ["k"], ["o"], plan_buckets(df, "o", 13), "v", "nxt").collect()}
    last = {}
    want = {}
    for k, o, v in rows:
        if k in last:
            want[last[k]] = v
        last[k] = o
        want[o] = None
    assert got == {o: want[o] for o in want}


def test_state_durations_match_model(spark, odd):
    import pyarrow.parquet as pq_

    t = pq_.read_table(table_path(odd, "protocol_events")).to_pylist()
    once = {}
    for r in t:
        once.setdefault(r["event_seq"], r)
    events = sorted((r["event_seq"], r["source_address"], r["event_type"], r["emitted_at"]) for r in once.values()
                    if r["event_type"] is not None)
    machine = brute_machine([(s, k, e) for s, k, e, _ in events])
    want, prev = {}, {}
    for s, k, e, at in events:
        if k in prev:
            ps, pat = prev[k]
            key = (k, machine[ps][2])
            n, tot = want.get(key, (0, 0.0))
            want[key] = (n + 1, tot + (at - pat).total_seconds())
        prev[k] = (s, at)
    got = {(r["source_address"], r["state"]): (r["stays"], r["total_seconds"])
           for r in protocol.protocol_state_durations(spark, odd).collect()}
    assert set(got) == set(want)
    for key, (n, tot) in want.items():
        assert got[key][0] == n and abs(got[key][1] - tot) < 1e-3


def test_machine_across_small_arrow_batches(spark):
    """Groups that span Arrow batch boundaries carry their state across them."""
    rng = random.Random(17)
    rows = [(seq * 2, 1 if rng.random() < 0.5 else rng.randrange(2, 6), rng.choice(list("abcdefgX"))) for seq in range(800)]
    want = brute_machine(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for target in (3, 50, 10_000):
            assert machine_rows(spark, rows, target) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
