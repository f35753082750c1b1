"""Protocol runs, alarm episodes, value fields and area corrections against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.intervals import merge_overlapping
from rillet.operators.state_machine import PROTOCOL_AUTOMATON
from rillet.plans import app_events, protocol, vitals
from rillet.sources.tables import read_table


def replayed_runs(events):
    """Runs of each address, event by event."""
    state, open_runs, runs = {}, {}, []
    for seq, address, kind, at in sorted(set(events)):
        if kind is None:
            continue
        now = state.get(address, "Initial")
        target = PROTOCOL_AUTOMATON.transitions.get((now, kind))
        if now == "Initial" and target:
            open_runs[address] = [address, seq, None, at, None, "", 0]
            runs.append(open_runs[address])
        if target:
            open_runs[address][5] += kind
            state[address] = target
        elif now != "Initial":
            open_runs[address][6] += 1
        if target == "Terminal":
            open_runs[address][2], open_runs[address][4] = seq, at
            state[address] = "Initial"
    return sorted(map(tuple, runs), key=str)


@pytest.mark.parametrize("target_rows", [1 << 20, 40])
def test_runs_over_many_buckets_equal_a_replay(spark, target_rows):
    rng, at = random.Random(5), dt.datetime(2024, 1, 1)
    events = [(i, 1 if i % 3 else rng.randrange(2, 9), rng.choice("abcdeg" + "ffA") if i % 7 else None, at + dt.timedelta(seconds=rng.randrange(99)))
              for i in range(1200)]
    events += events[:50]
    # one run that stays open over most of the input
    events += [(2000, 99, "a", at)] + [(2001 + i, 99, "f", at) for i in range(900)] + [(2950, 99, "b", at)]
    table = spark.createDataFrame(events, "event_seq long, source_address int, event_type string, emitted_at timestamp")
    got = protocol.runs_from(protocol.machine_steps(table, target_rows=target_rows), target_rows=target_rows)
    assert sorted(map(tuple, got.collect()), key=str) == replayed_runs(events)


def test_stored_runs_equal_a_replay(spark, odd):
    events = [tuple(r) for r in read_table(spark, odd, "protocol_events").select("event_seq", "source_address", "event_type", "emitted_at").collect()]
    assert sorted(map(tuple, protocol.protocol_runs(spark, odd).collect()), key=str) == replayed_runs(events)


def merged_spans(spans):
    out = []
    for key, start, end, weight in sorted(spans):
        if out and out[-1][0] == key and start <= out[-1][2]:
            last = out[-1]
            out[-1] = (key, last[1], max(last[2], end), last[3] + 1, max(last[4], weight))
        else:
            out.append((key, start, end, 1, weight))
    return out


@pytest.mark.parametrize("target_rows", [1 << 20, 15])
def test_overlapping_intervals_merge_across_buckets(spark, target_rows):
    rng = random.Random(2)
    spans = [("hot" if i % 2 else rng.choice("abc"), s := rng.randrange(4000), s + rng.choice([0, 1, 7, 300 if i % 40 == 0 else 3]), rng.randrange(9))
             for i in range(600)]
    spans += [("touch", 0, 5, 1), ("touch", 5, 6, 2), ("touch", 7, 9, 3), ("touch", 7, 7, 3)]
    rows = spark.createDataFrame(spans, "k string, s long, e long, w int")
    got = merge_overlapping(rows, "k", "s", "e", {"n": F.lit(1)}, {"most": F.col("w")}, target_rows)
    assert sorted(map(tuple, got.collect())) == merged_spans(spans)


def test_every_alarm_is_in_one_episode(spark, odd):
    alarms = vitals.alarms_from(vitals.risk_scores_from(read_table(spark, odd, "vital_msgs")))
    spans = [tuple(r) for r in alarms.select("userid", "first_ts", "third_ts", "severity").collect()]
    assert sorted(map(tuple, vitals.stroke_alarm_episodes(spark, odd).collect())) == merged_spans(spans)


def vital_records(spark, payloads):
    """One record a second for each payload; the first two come twice."""
    records = [(i % 2, i, dt.datetime(2024, 1, 1, 8) + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(records + records[:2], "topic_partition int, kafka_offset long, kafka_ts timestamp, payload string")


def test_odd_readings_keep_their_rows_and_risks(spark):
    # readings made up for this test, some of them damaged on purpose
    payloads = ['{"userid":"a","type":"HR","value":"120"}', '{"userid":null,"type":"HR","value":135}', '{"userid":"a","type":"SBP","value":"NaN"}',
                '{"userid":"a","type":"SBP"}', '{"type":"TEMP","value":38.1}', '{"userid":"a","value":1}', "{}", None, "", "[1]", '{"userid":']
    scores = vitals.risk_scores_from(vital_records(spark, payloads))
    got = [(r.kafka_offset, r.userid, r.type, r.value, r.risk) for r in scores.orderBy("kafka_offset").collect()]
    assert got == [(0, "a", "HR", 120.0, 2), (1, None, "HR", 135.0, 3), (2, "a", "SBP", None, None), (3, "a", "SBP", None, None),
                   (4, None, "TEMP", 38.1, 1), (5, "a", None, 1.0, 0), (6, None, None, None, None)]
    assert [r.kafka_offset for r in vitals.pattern_candidates(scores).orderBy("kafka_offset").collect()] == [0, 1]


def test_temperatures_of_alarms_with_copies_and_odd_values(spark, tmp_path):
    # readings made up for this test
    def reading(user, kind, value):
        return json.dumps({"userid": user, "type": kind, "value": value})

    payloads = [reading("a", "TEMP", "-0.0"), reading("a", "HR", 95), reading("b", "HR", 95), reading("a", "SBP", 95), reading("b", "SBP", 95),
                reading("a", "TEMP", None), reading(None, "TEMP", 40), reading("a", "HR", 140), reading("b", "HR", 140),
                reading("a", "TEMP", 39.5), reading("b", "TEMP", 39.5), reading("a", "HR", 141)]
    vital_records(spark, payloads).write.parquet(f"{tmp_path}/vital_msgs.parquet")
    got = vitals.alarm_temperature_context(spark, str(tmp_path)).select("userid", "first_offset", "second_offset", "third_offset", "temp_value", "temp_risk")
    assert sorted(map(repr, map(tuple, got.collect()))) == [
        "('a', 1, 3, 7, 0.0, 3)", "('b', 2, 4, 8, None, None)"]


def test_risk_levels_count_records_once_and_known_patients(spark, tmp_path):
    # readings made up for this test; equal readings of one patient are records of their own
    payloads = ['{"userid":"a","type":"HR","value":95}', '{"type":"HR","value":"96"}', '{"userid":"a","type":"HR","value":95}', '{"userid":"b","type":"HR","value":99}',
                '{"userid":"","type":"TEMP","value":37}', '{"userid":"a","type":"hr","value":95}', '{"userid":"a","value":95}', '{"userid":"a","type":"SBP","value":null}', None]
    vital_records(spark, payloads).write.parquet(f"{tmp_path}/vital_msgs.parquet")
    eight = dt.datetime(2024, 1, 1, 8)
    got = vitals.vital_risk_level_counts(spark, str(tmp_path)).where(F.col("window_start") == F.lit(eight)).drop("window_start")
    assert sorted(map(tuple, got.collect())) == [("HR", 1, 4, 2), ("TEMP", 0, 1, 1)]


def plain_nodes(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from plain_nodes(inner, f"{path}.{name}")
    for inner in value if isinstance(value, list) else ():
        yield from plain_nodes(inner, f"{path}[]")


def test_value_fields_at_any_depth(spark):
    deep = {"leaf": 1}
    for i in range(50):
        deep = [deep, "x"] if i % 2 else {"In": deep, "in": None}
    values = [deep, {"a": [1, 2, "3", {"b": True}]}, {"a": []}, {}, "{\"a\":1}", 7, None, {"a.b": 1.5, "": {}}]
    records = [(0, i, dt.datetime(2024, 1, 1), json.dumps({"AppId": i % 3, "ReceivedTimeStamp": 100 - i, "value": v})) for i, v in enumerate(values)]
    table = spark.createDataFrame(records + records[:2], "topic_partition int, kafka_offset long, kafka_ts timestamp, payload string")
    want = {}
    for i, v in enumerate(values):
        for node in set(plain_nodes(v)) if v is not None else ():
            want.setdefault(node, []).append((i % 3, 100 - i))
    got = {(r.path, r.json_type): tuple(r)[2:] for r in app_events.value_fields_from(app_events.ok_events(table)).collect()}
    assert got == {n: (len(x), len({a for a, _ in x}), min(t for _, t in x), max(t for _, t in x)) for n, x in want.items()}
