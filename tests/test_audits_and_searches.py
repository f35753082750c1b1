"""Delivery audits, run accounts, warning periods, alert notifications, research rows, log search and
name suggestions against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.plans import delivery, early_warning, log_search, names, research, site_alerts, timed_lines, vitals
from rillet.sources.tables import read_table

AT = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("target_rows", [1 << 20, 30])
def test_delivery_counts_gaps_repeats_and_steps_back(spark, target_rows):
    rng = random.Random(1)
    records = {("t", p, o): AT + dt.timedelta(seconds=o + rng.choice([0, 0, 0, -40])) for p in (0, 1) for o in range(5, 400) if rng.random() < 0.9}
    rows = [(*k, at) for k, at in records.items()]
    rows += rng.sample(rows, 40)
    want = []
    for part in (0, 1):
        own = sorted((o, at) for (_, p, o), at in records.items() if p == part)
        back = sum(at < max((b for _, b in own[:i]), default=at) for i, (_, at) in enumerate(own))
        n, first, last = len(own), own[0][0], own[-1][0]
        want.append(("t", part, first, last, n, sum(r[1] == part for r in rows) - n, last - first + 1 - n, back))
    table = spark.createDataFrame(rows, "topic string, topic_partition int, kafka_offset long, kafka_ts timestamp").repartition(5)
    assert rows_of(delivery.delivery_from(table, target_rows)) == sorted(want, key=str)


@pytest.mark.parametrize("target_rows", [1 << 20, 25])
def test_warning_periods_equal_a_replay(spark, target_rows):
    rng = random.Random(2)
    rows = [(0, i, AT + dt.timedelta(seconds=i // 3), "hot" if i % 3 else rng.choice("ab"), rng.choice(["HR", "SBP", "TEMP", "BP"]), 1.0, rng.randrange(4))
            for i in range(600)]
    latest, open_periods, want = defaultdict(dict), {}, []
    for part, offset, at, who, kind, _, risk in rows:
        if kind == "BP":
            continue
        latest[who][kind] = risk
        score = sum(latest[who].values())
        if score >= 5 and who not in open_periods:
            open_periods[who] = [who, part, offset, at, None, 0, 0]
            want.append(open_periods[who])
        if score >= 5:
            open_periods[who][5] = max(open_periods[who][5], score)
            open_periods[who][6] += 1
        elif who in open_periods:
            open_periods.pop(who)[4] = at
    schema = "topic_partition int, kafka_offset long, kafka_ts timestamp, userid string, type string, value double, risk int"
    table = spark.createDataFrame(rows, schema).repartition(6)
    assert rows_of(early_warning.warning_periods_from(table, target_rows=target_rows)) == sorted(map(tuple, want), key=str)


def sent_alerts(rows, wait):
    """Sent alerts and how many each holds back, alert by alert."""
    last, sent = {}, {}
    for at, seq, site, category in sorted({(at, seq, site, category) for seq, site, category, at in rows if category in site_alerts.CATEGORIES}):
        before = last.get((site, category))
        if before is None or at - before[0] >= wait:
            last[site, category] = (at, seq)
            sent[seq] = [seq, site, category, at, 0]
        else:
            sent[before[1]][4] += 1
    return sorted(map(tuple, sent.values()), key=str)


@pytest.mark.parametrize("target_rows", [1 << 20, 40, 3])
def test_notifications_over_many_buckets_equal_a_replay(spark, target_rows):
    rng = random.Random(3)
    rows = [(i, 12 if i % 3 else rng.randrange(4), rng.choice(["fire", "fire", "crowd", "Fire", None]), AT + dt.timedelta(seconds=rng.randrange(9000)))
            for i in range(500)]
    rows += rows[:20] + [(900, 12, "fire", AT + dt.timedelta(days=3)), (901, 12, "fire", AT + dt.timedelta(days=3))]
    table = spark.createDataFrame(rows, "alert_seq long, site_id long, category string, raised_at timestamp")
    assert rows_of(site_alerts.notifications_from(table, target_rows=target_rows)) == sent_alerts(rows, dt.timedelta(minutes=5))


def test_research_rows_hide_patients_but_keep_their_course(spark):
    rows = [(0, i, AT + dt.timedelta(seconds=i), who, kind, 70.0, 0) for i, (who, kind) in enumerate(
        [("108", "HR"), (" 108 ", "HR"), ("108", "TEMP"), ("108", "TEMP"), ("108", "bp"), (None, "HR"), ("ü", "SBP")])]
    table = spark.createDataFrame(rows, "topic_partition int, kafka_offset long, kafka_ts timestamp, userid string, type string, value double, risk int")
    secret = b"made up for this test"
    got = research.research_rows_from(table, secret)
    subject = {who: hmac.new(secret, who.encode(), hashlib.sha256).hexdigest() for who in ("108", " 108 ", "ü")}
    want = [(subject["108"], 0, "HR", 70.0), (subject["108"], 2_000_000, "TEMP", 70.0), (subject["108"], 3_000_000, "TEMP", 70.0),
            (subject[" 108 "], 0, "HR", 70.0), (subject["ü"], 0, "SBP", 70.0)]
    assert got.columns == ["subject", "elapsed_us", "type", "value"] and rows_of(got) == sorted(want, key=str)
    plan = got._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()


def test_search_ranks_like_a_plain_count(spark, odd):
    from rillet.plans.logs import documents_from

    msgs = read_table(spark, odd, "log_lines")
    docs = documents_from(msgs).collect()
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = {(d.topic_partition, d.kafka_offset): re.findall("[^\x00-\x20]+", d.info.translate(low)) for d in docs}
    common = [w for w, _ in sorted(((w, sum(w in x for x in split.values())) for w in {w for x in split.values() for w in x}), key=lambda p: (-p[1], p[0]))]
    texts = [" ".join(common[:2]).upper(), f"{common[3]} {common[3]} {common[-1]}", "no-such-word"]
    mean = sum(map(len, split.values())) / len(docs)
    want = []
    for text in texts:
        found = []
        for d in docs:
            own, score = split[d.topic_partition, d.kafka_offset], 0.0
            for w in sorted(set(text.translate(low).split())):
                n, f = sum(w in x for x in split.values()), own.count(w)
                score += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean)
            if score:
                found.append((-round(score, 6), -d.kafka_ts.timestamp(), d.topic_partition, d.kafka_offset, d.ip, d.info))
        want += [(text, i + 1, *row[2:], -row[0]) for i, row in enumerate(sorted(found)[:10])]
    got = {(r.search_text, r.position): tuple(r) for r in log_search.search(msgs, texts).collect()}
    assert len(want) > 10 and got == {row[:2]: (*row[:-1], pytest.approx(row[-1], abs=2e-6)) for row in want}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_suggestions_equal_a_comparison_of_all_names(spark):
    rng = random.Random(6)
    known = {"".join(rng.choice("abÉ𝒳") for _ in range(rng.randrange(7))) for _ in range(60)} | {"Maelis", "maelis ", "Ann"}
    asked = ["".join(rng.choice("abÉ𝒳Bc ") for _ in range(rng.randrange(9))) for _ in range(150)] + ["", " ", "MAELIS", "Mealis", "Zebediah", None]
    plain = lambda s: "".join(c.lower() if c.isascii() else c for c in s.strip(" "))
    want = []
    for name in sorted({a for a in asked if a is not None} - known):
        best = min((edits(plain(name), plain(k)), edits(name, k), k) for k in known)
        want.append((name, asked.count(name), *((best[2], best[0]) if best[0] <= 2 else (None, None))))
    requests, people = spark.createDataFrame([(a,) for a in asked], "name string"), spark.createDataFrame([(k,) for k in known] * 2, "name string")
    assert rows_of(names.suggestions_from(requests, people)) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_corrected_windows_repair_the_published_ones(spark, folder, request):
    tables = request.getfixturevalue(folder)
    fixed = {(r["key"], r.window_start_ms): r for r in timed_lines.late_window_corrections(spark, tables).collect()}
    published = {(r["key"], r.window_start_ms): r for r in timed_lines.keyed_event_time_windows(spark, tables).collect()}
    every = timed_lines.parse_timed(read_table(spark, tables, "timed_lines").distinct()).withColumn("late", F.lit(False))
    bounds = F.col("ts_ms") - F.pmod("ts_ms", F.lit(3000))
    whole = timed_lines.window_summaries(every.withColumn("window_start_ms", bounds).withColumn("window_end_ms", bounds + 3000)).collect()
    merged = published | fixed
    assert fixed and {k: (r.row_count, r.first_ms, r.last_ms, r.report_line) for k, r in merged.items()} == {
        (r["key"], r.window_start_ms): (r.row_count, r.first_ms, r.last_ms, r.report_line) for r in whole}
    for key, r in fixed.items():
        assert r.published_count == (published[key].row_count if key in published else 0) == r.row_count - r.late_count


def test_accounts_add_up_and_agree_with_the_jobs(spark, odd):
    got = {r.job: r for r in delivery.stream_run_accounts(spark, odd).collect()}
    for job, table in delivery.JOB_INPUTS.items():
        rows, key = read_table(spark, odd, table), ["line_no"] if table == "timed_lines" else ["topic_partition", "kafka_offset"]
        r = got[job]
        assert r.rows_read == rows.count() == r.repeated_rows + r.failed_records + r.late_records + r.used_records
        assert r.repeated_rows == r.rows_read - rows.select(*key).distinct().count()
    assert got["vitals_stroke_alarms"].failed_records == vitals.vital_decode_failures(spark, odd).count() > 0
    assert got["keyed_event_time_windows"].late_records == timed_lines.late_row_audit(spark, odd).count() > 0


def test_accounts_of_a_stopped_and_restarted_stream(spark, odd, tmp_path):
    rows = read_table(spark, odd, "vital_msgs")
    for part in (0, 1):
        rows.where(F.pmod(F.xxhash64("kafka_ts", "kafka_offset", F.rand(1)), F.lit(2)) == part).write.parquet(str(tmp_path / f"in/{part}"))
        stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        entries = delivery.ledger("vitals_stroke_alarms", stream)
        run = entries.writeStream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
        run.awaitTermination()
    whole = rows_of(delivery.accounts_from(delivery.ledger("vitals_stroke_alarms", spark.read.parquet(str(tmp_path / "in/*")))))
    assert rows_of(delivery.accounts_from(spark.read.parquet(str(tmp_path / "out")))) == whole
