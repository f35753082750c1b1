"""Which site alerts to send, so that a burst of alike alerts gives one message.

An alert is sent if the last sent one of its site and category lies at least
the waiting time back.  Whether that holds depends on all alerts before, and
one busy site may raise a third of them, so the order of time is cut into
buckets.  Each bucket first tells, for whatever was sent before it, what it
sends last; chaining these short tables gives every bucket its true start, and
then all buckets are replayed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ordered import plan_buckets
from rillet.session import ensure_utc, materialize
from rillet.sources.tables import read_table

CATEGORIES = ["invade", "fire", "crowd", "retention"]
WAIT_SECONDS = 300.0
_KEY = ["site_id", "category"]
_LAST = "site_id long, category string, bucket long, last_us long, last_seq long"


def _by_key(rows: pd.DataFrame, columns: list[str]) -> Iterator[tuple[tuple[int, str], list[tuple]]]:
    """Each site's and category's rows of ``columns``, in their order."""
    ordered = rows.sort_values([*_KEY, *columns])
    for key, own in groupby(zip(*(ordered[c].tolist() for c in [*_KEY, *columns])), key=itemgetter(0, 1)):
        yield key, [row[2:] for row in own]


def last_sent(alerts: list[tuple[int, int]], wait: int, start: int) -> list[tuple[int, int, int]]:
    """What a bucket from time ``start`` on sends last, by when its first alert may be sent.

    ``alerts`` are (time, number) in order.  A row (until, time, number) holds
    for first times up to ``until`` and above that of the row before.  Later
    than the last row nothing is sent.
    """
    ends, following = [0] * len(alerts), len(alerts)
    for i in range(len(alerts) - 1, -1, -1):
        while following > i + 1 and alerts[following - 1][0] >= alerts[i][0] + wait:
            following -= 1
        ends[i] = ends[following] if following < len(alerts) else i
    rows: list[tuple[int, int, int]] = []
    for i, (time, _) in enumerate(alerts):
        if i and time == alerts[i - 1][0]:
            continue
        row = (time, *alerts[ends[i]])
        if rows and rows[-1][1:] == row[1:]:
            rows.pop()
        rows.append(row)
        if time >= start + wait:  # what was sent before the bucket allows no later first time
            break
    return rows


def notifications_from(alerts: DataFrame, wait_seconds: float = WAIT_SECONDS, target_rows: int = 1 << 20) -> DataFrame:
    """Each alert that is sent, with the number ``held_back`` after it."""
    wait = round(wait_seconds * 1_000_000)
    counting = materialize(alerts.where(F.col("category").isin(CATEGORIES)).select(
        "alert_seq", *_KEY, F.unix_micros("raised_at").alias("us")
    ).distinct())
    buckets = plan_buckets(counting, "us", target_rows)
    placed = counting.withColumn("bucket", buckets.bucket())

    def ends_of(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows.bucket.iloc[0])
        start = buckets.origin + bucket * buckets.width
        found = [(*key, bucket, *row) for key, own in _by_key(rows, ["us", "alert_seq"]) for row in last_sent(own, wait, start)]
        return pd.DataFrame(found, columns=[*_KEY, "bucket", "until", "last_us", "last_seq"])

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for key, own in _by_key(rows, ["bucket", "until", "last_us", "last_seq"]):
            last: tuple[int, int] | None = None
            for bucket, ways in groupby(own, key=itemgetter(0)):
                if last:
                    found.append((*key, bucket, *last))
                last = next((way[2:] for way in ways if last is None or way[1] >= last[0] + wait), last)
        return pd.DataFrame(found, columns=[*_KEY, "bucket", "last_us", "last_seq"])

    def replay(rows: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        sent_before = {(site, category): (us, seq) for site, category, us, seq in zip(*(before[c].tolist() for c in [*_KEY, "last_us", "last_seq"]))}
        found = []
        for key, own in _by_key(rows, ["us", "alert_seq"]):
            last, held = sent_before.get(key), 0
            for alert in own:
                if last is None or alert[0] >= last[0] + wait:
                    if last:
                        found.append((last[1], *key, last[0], held))
                    last, held = alert, 0
                else:
                    held += 1
            found.append((last[1], *key, last[0], held))
        return pd.DataFrame(found, columns=["alert_seq", *_KEY, "us", "held_back"])

    ends = materialize(placed.groupBy("bucket").applyInPandas(ends_of, _LAST.replace("last_us", "until long, last_us")))
    slots = -(-ends.count() // target_rows) or 1
    starts = ends.groupBy(F.pmod(F.xxhash64(*_KEY), F.lit(slots))).applyInPandas(chain, _LAST)
    parts = placed.groupBy("bucket").cogroup(starts.groupBy("bucket")).applyInPandas(
        replay, "alert_seq long, site_id long, category string, us long, held_back long"
    )
    return parts.groupBy("alert_seq", *_KEY, "us").agg(F.sum("held_back").alias("held_back")).select(
        "alert_seq", *_KEY, F.timestamp_micros("us").alias("raised_at"), "held_back"
    )


def site_alert_notifications(spark: SparkSession, tables: str, wait_seconds: float = WAIT_SECONDS) -> DataFrame:
    """Site alerts to send to the staff: one for each burst of alike alerts, with how many it stands for."""
    ensure_utc(spark)
    return notifications_from(read_table(spark, tables, "site_alerts"), wait_seconds)
