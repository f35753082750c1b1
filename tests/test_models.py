"""Jobs whose results plain SQL states awkwardly, against Python models over
the dirty tables, plus the approximate jobs against exact answers."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from rillet.plans import logs, names, text, vitals
from rillet.sources.tables import table_path

from .conftest import normalize


def rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def once(records, keys=("topic_partition", "kafka_offset")):
    out = {}
    for r in records:
        out.setdefault(tuple(r[k] for k in keys), r)
    return list(out.values())


def java_split(s, sep):
    if s == "":
        return [""]
    parts = re.split(re.escape(sep), s) if len(sep) else [s]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def envelope_model(folder, records=None):
    snaps = rows(folder, "area_snapshots")
    inv = defaultdict(dict)
    read_at = {}
    for r in snaps:
        read_at[r["snapshot_id"]] = r["read_at"]
        for c in java_split(r["countries"], ","):
            prev = inv[r["snapshot_id"]].get(c)
            inv[r["snapshot_id"]][c] = max(prev, r["area"]) if prev else r["area"]
    versions = sorted((t, sid) for sid, t in read_at.items())
    times = [t for t, _ in versions]
    out = {}
    for r in once(rows(folder, "envelope_msgs")):
        try:
            p = json.loads(r["payload"]) if r["payload"] else None
        except ValueError:
            p = None
        if not isinstance(p, dict):
            continue
        data = p.get("data")
        if isinstance(data, str):
            try:
                data = json.loads(data)
            except ValueError:
                data = None
        if not isinstance(data, list):
            continue
        i = bisect.bisect_right(times, r["kafka_ts"]) - 1
        sid = versions[max(i, 0)][1]
        cc, dtv = text_of(p.get("countryCode")), text_of(p.get("dt"))
        area = inv[sid].get(cc) if cc is not None else None
        if records is not None:
            records[(r["topic_partition"], r["kafka_offset"])] = (cc, area, len(data))
        for pos, item in enumerate(data):
            if isinstance(item, dict):
                patched = {k: v for k, v in item.items() if k not in ("area", "dt")}
                if area is not None:
                    patched["area"] = area
                if dtv is not None:
                    patched["dt"] = dtv
            else:
                patched = item
            out[(r["topic_partition"], r["kafka_offset"], pos)] = (cc, area, json.dumps(patched, sort_keys=True))
    return out


def test_alarm_temperature_context_matches_model(spark, odd):
    scores = {(r["topic_partition"], r["kafka_offset"]): r for r in vitals.vital_risk_scores(spark, odd).collect()}
    temps = defaultdict(list)
    for r in scores.values():
        if r["type"] == "TEMP" and r["value"] is not None:
            temps[r["userid"]].append(((r["kafka_ts"], r["topic_partition"], r["kafka_offset"]), r["value"], r["risk"]))
    for v in temps.values():
        v.sort()
    got = vitals.alarm_temperature_context(spark, odd).collect()
    assert got
    for a in got:
        third = scores[(a["third_partition"], a["third_offset"])]
        key = (third["kafka_ts"], third["topic_partition"], third["kafka_offset"])
        before = [t for t in temps.get(a["userid"], []) if t[0] <= key]
        want = (before[-1][1], before[-1][2]) if before else (None, None)
        assert (a["temp_value"], a["temp_risk"]) == want


def test_words_to_list_store_matches_model(spark, odd):
    lines = sorted(rows(odd, "text_lines"), key=lambda r: r["line_no"])
    pushed = [w for r in lines for w in java_split(r["line"], " ")]
    want = {i: w for i, w in enumerate(reversed(pushed))}
    from rillet.operators import ordered
    got = {r["list_index"]: r["word"] for r in text.list_store_rows_from(
        spark.read.parquet(table_path(odd, "text_lines")), target_rows=50).collect()}
    assert got == want
    assert {r["list_index"]: r["word"] for r in text.words_to_list_store(spark, odd).collect()} == want


def test_regex_tokens_match_java_split(spark, odd):
    def java_regex_split(s):
        parts = re.split(r"[^A-Za-z0-9_]+", s)
        if len(parts) == 1:
            return parts
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    want = {(r["line_no"], i): t for r in rows(odd, "text_lines") for i, t in enumerate(java_regex_split(r["line"]))}
    got = {(r["line_no"], r["pos"]): r["token"] for r in text.regex_word_tokens(spark, odd).collect()}
    assert got == want


def test_side_data_attached_to_every_request(spark, odd):
    side = sorted(rows(odd, "side_lines"), key=lambda r: r["line_no"])
    reqs = rows(odd, "name_requests")
    s = {r["request_id"]: r for r in names.attach_side_set(spark, odd).collect()}
    f = {r["request_id"]: r for r in names.attach_side_file(spark, odd).collect()}
    nums = [r["line_no"] for r in side]
    lines = [r["line"] for r in side]
    assert set(s) == set(f) == {r["request_id"] for r in reqs}
    for r in reqs:
        name = r["name"] if r["name"] is not None else "null"
        assert s[r["request_id"]]["side_set"] == nums
        assert s[r["request_id"]]["line"] == name + ": [" + ", ".join(map(str, nums)) + "]"
        assert f[r["request_id"]]["side_text"] == lines
        assert f[r["request_id"]]["line"] == name + "[" + ", ".join(lines) + "]"


def test_approximate_patients_within_tolerance(spark, sf001):
    exact = defaultdict(set)
    for r in vitals.vital_risk_scores(spark, sf001).where("userid is not null").collect():
        exact[r["kafka_ts"].replace(minute=0, second=0, microsecond=0)].add(r["userid"])
    got = {r["window_start"]: r["patients"] for r in vitals.approx_distinct_patients_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_approximate_quantiles_within_rank_tolerance(spark, odd):
    groups = defaultdict(list)
    for r in vitals.vital_risk_scores(spark, odd).collect():
        if r["type"] in ("HR", "SBP", "TEMP") and r["value"] is not None:
            groups[(r["type"], r["kafka_ts"].date())].append(r["value"])
    got = {(r["type"], r["day"]): r for r in vitals.approx_vital_quantiles(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["reading_count"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[k][col]
            lo = bisect.bisect_left(vals, v)
            hi = bisect.bisect_right(vals, v) - 1
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_log_line_parsing_cases(spark):
    # made-up log lines covering each delimiter case
    cases = ["10.20.30.40\ttest", "192.168.1.1,test,more", "192.168.1.1,", "192.168.1.1，test", "  ,info  ", "", None]
    df = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), c) for i, c in enumerate(cases)],
                               "topic_partition int, kafka_offset long, kafka_ts timestamp, line string")
    got = {r["kafka_offset"]: (r["ip"], r["info"], r["reason"]) for r in logs.parse_lines(df).collect()}
    assert got[0] == (None, None, "missing_info")
    assert got[1] == ("192.168.1.1", "test", None)
    assert got[2] == (None, None, "missing_info")
    assert got[3] == (None, None, "missing_info")
    assert got[4] == ("", "info", None)
    assert got[5] == (None, None, "empty")
    assert got[6] == (None, None, "null_line")
    tab = {r["kafka_offset"]: (r["ip"], r["info"]) for r in logs.parse_lines(df, "\t").collect()}
    assert tab[0] == ("10.20.30.40", "test")


def test_daily_alarm_counts_follow_the_alarms(spark, odd):
    scores = {(r["topic_partition"], r["kafka_offset"]): r["kafka_ts"] for r in vitals.vital_risk_scores(spark, odd).collect()}
    want = defaultdict(lambda: [0, 0])
    for a in vitals.vitals_stroke_alarms(spark, odd).collect():
        day = scores[(a["first_partition"], a["first_offset"])].date()
        w = want[(a["userid"], day)]
        w[0] += 1
        w[1] = max(w[1], a["severity"])
    got = {(r["userid"], r["day"]): [r["alarm_count"], r["max_severity"]] for r in vitals.patient_daily_alarm_counts(spark, odd).collect()}
    assert got == dict(want)


def test_alert_window_counts_follow_the_alerts(spark, odd):
    from rillet.plans import protocol

    emitted = {}
    for r in rows(odd, "protocol_events"):
        emitted[r["event_seq"]] = r["emitted_at"]
    want = Counter()
    for a in protocol.protocol_state_machine_alerts(spark, odd).collect():
        t = emitted[a["event_seq"]].replace(second=0, microsecond=0, tzinfo=None)
        want[(t, a["state"], a["event_type"])] += 1
    got = {(r["window_start"], r["state"], r["event_type"]): r["alert_count"]
           for r in protocol.protocol_alert_window_counts(spark, odd).collect()}
    assert got == dict(want)


def test_table_rows_are_the_ok_events(spark, odd):
    from rillet.plans import app_events

    ok = [r for r in app_events.decode_app_events(spark, odd).collect() if r["status"] == "ok"]
    got = sorted(((r["appid"], r["projectid"], r["timestamp"], normalize(r["value"], "value"))
                  for r in app_events.app_events_to_table(spark, odd).collect()), key=str)
    want = sorted(((r["app_id"], r["proj_id"], r["received_ms"], normalize(r["value_json"], "value")) for r in ok), key=str)
    assert got == want


def test_alert_count_rows_add_up(spark, odd):
    from rillet.plans import protocol

    rows_ = protocol.alert_counts_to_table(spark, odd).collect()
    assert rows_
    for r in rows_:
        assert r["initial_alerts"] + r["opening_alerts"] + r["middle_alerts"] + r["closing_alerts"] == r["total"]
    assert sum(r["total"] for r in rows_) == protocol.protocol_state_machine_alerts(spark, odd).count()


def test_missed_rounds_match_model(spark, odd):
    readings = defaultdict(list)
    for r in vitals.vital_risk_scores(spark, odd).collect():
        if r["type"] in ("HR", "SBP", "TEMP") and r["value"] is not None and r["userid"] is not None:
            readings[(r["userid"], r["type"])].append((r["kafka_ts"], r["topic_partition"], r["kafka_offset"]))
    want = set()
    for (u, t), xs in readings.items():
        xs.sort()
        for a, b in zip(xs, xs[1:]):
            g = (b[0] - a[0]).total_seconds()
            if g > 60:
                want.add((u, t, a[0], b[0]))
    got = {(r["userid"], r["type"], r["last_ts"], r["next_ts"]) for r in vitals.vital_missed_rounds(spark, odd).collect()}
    assert want and got == want
