"""Ranked search in log documents: rare words count more, long texts less."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.plans.logs import parse_lines
from rillet.session import ensure_utc
from rillet.sources.tables import RECORD_KEY, distinct_records, read_table

SEARCH_TEXTS = ("login failed", "disk usage high", "upstream timeout")
WORD = "[^\\x00-\\x20]+"
FIRST = 10
SATURATION = 1.2  # how soon further occurrences of a word stop to count
LENGTH_WEIGHT = 0.75  # how much longer texts are marked down
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))


def search(msgs: DataFrame, texts: Sequence[str] = SEARCH_TEXTS, first: int = FIRST) -> DataFrame:
    """The ``first`` best documents for each search text, best first.

    One pass counts the documents, their words and those with each search
    word; a second one scores the documents that hold any.  Only record keys
    and counts cross the first pass's shuffle, only matches the second one's.
    """
    wanted = {text: sorted(set(re.findall(WORD, text.translate(_LOWER)))) for text in texts}
    words = sorted({word for own in wanted.values() for word in own})
    # behind the explode a text is split once, not again for every search word
    docs = parse_lines(msgs).where("reason is null").withColumn("words", F.explode(F.array(_words("info"))))
    times = [F.size("words") - F.size(F.array_remove("words", word)) for word in words]
    docs = docs.select(*RECORD_KEY, "kafka_ts", "ip", "info", F.size("words").alias("length"), *[t.alias(f"times_{i}") for i, t in enumerate(times)])
    counted = distinct_records(docs.select(*RECORD_KEY, "length", *[(F.col(f"times_{i}") > 0).alias(f"has_{i}") for i in range(len(words))]))
    n, total, *having = counted.agg(F.count(F.lit(1)), F.sum("length"), *[F.count_if(f"has_{i}") for i in range(len(words))]).first()
    mean = (total or 0) / n if total else 1.0

    def part(word: str) -> Column:
        i = words.index(word)
        rarity = F.log(F.lit(1 + (n - having[i] + 0.5) / (having[i] + 0.5)))
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
        return rarity * (SATURATION + 1) * F.col(f"times_{i}") / (F.col(f"times_{i}") + damping)

    def match(text: str, own: list[str]) -> Column:
        held = sum((F.col(f"times_{words.index(word)}") for word in own), F.lit(0)) > 0
        score = F.round(sum((part(word) for word in own), F.lit(0.0)), 6)
        return F.when(held, F.struct(F.lit(text).alias("search_text"), score.alias("score")))

    hits = docs.where(sum((F.col(f"times_{i}") for i in range(len(words))), F.lit(0)) > 0)
    hits = distinct_records(hits).withColumn("hit", F.explode(F.array_compact(F.array(*[match(t, own) for t, own in wanted.items()]))))
    best = Window.partitionBy("search_text").orderBy(F.desc("score"), F.desc("kafka_ts"), *RECORD_KEY)
    ranked = hits.select("hit.*", *RECORD_KEY, "kafka_ts", "ip", "info").withColumn("position", F.row_number().over(best))
    return ranked.where(F.col("position") <= first).select("search_text", "position", *RECORD_KEY, "ip", "info", "score")


def log_text_search(spark: SparkSession, tables: str, texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """The ten best log documents for each search text, best first."""
    ensure_utc(spark)
    return search(read_table(spark, tables, "log_lines"), texts)
