"""Free text lines: words per window and in total, regex tokens, a counted
pass-through, and the word list pushed newest first.

Input: ``text_lines`` (``line_no`` arrival order, ``arrived_at``, ``line``).
Words are split on the single space U+0020 with Java semantics: trailing
empty tokens dropped, leading and interior ones kept as ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import split_dropping_trailing, split_regex_dropping_trailing
from rillet.functions.time import window_end_ts, window_start_ts
from rillet.operators.ordered import plan_buckets, prefix_aggregate
from rillet.session import materialize
from rillet.sources.tables import read_table

# One or more characters outside ASCII letters, digits and underscore.
DEFAULT_TOKEN_SEPARATOR = r"[^A-Za-z0-9_]+"


def words_from(lines: DataFrame) -> DataFrame:
    """One row per word with its 0-based ``pos`` in the line."""
    return lines.select("*", F.posexplode(split_dropping_trailing(F.col("line"), " ")).alias("pos", "word"))


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def windowed_word_count(spark: SparkSession, tables: str, size_seconds: int = 2) -> DataFrame:
    """Word counts per two-second window of arrival time."""
    w = words_from(_lines(spark, tables).select("arrived_at", "line"))
    return w.groupBy(
        window_start_ts(F.col("arrived_at"), size_seconds).alias("window_start"),
        window_end_ts(F.col("arrived_at"), size_seconds).alias("window_end"),
        "word",
    ).agg(F.count(F.lit(1)).alias("word_count"))


def word_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    w = words_from(_lines(spark, tables).select("line"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def regex_word_tokens(spark: SparkSession, tables: str, separator: str = DEFAULT_TOKEN_SEPARATOR) -> DataFrame:
    """Tokens of each line split on a regular-expression separator."""
    lines = _lines(spark, tables).select("line_no", "line")
    return lines.select(
        "line_no", F.posexplode(split_regex_dropping_trailing(F.col("line"), separator)).alias("pos", "token")
    ).select("line_no", F.col("pos").cast("int"), "token")


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows across all tasks.

    The count is a 64-bit metric gathered from every task once the frame is
    consumed by an action; read it from the returned observation.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def counted_passthrough(spark: SparkSession, tables: str) -> DataFrame:
    """Every text line unchanged, counted as it passes."""
    df, _ = counted(_lines(spark, tables).select("line_no", "line"))
    return df


def write_counted_lines(df: DataFrame, path: str) -> int:
    """Write the ``line`` column as a text folder and return the row count."""
    out, obs = counted(df)
    out.select("line").write.mode("overwrite").text(path)
    return int(obs.get["rows"])


def list_store_rows_from(lines: DataFrame, list_key: str = "l_words", target_rows: int = 1 << 20) -> DataFrame:
    """The list a head-push of every word in (line_no, pos) order leaves.

    Index 0 is the last word pushed.  A word's index is the number of words
    pushed after it: the words later in its line plus all words of later
    lines, a suffix sum computed with the bucketed prefix scan on reversed
    line order, so no task holds the whole list.
    """
    per_line = lines.select("line_no", "line", F.size(split_dropping_trailing(F.col("line"), " ")).alias("_n"))
    rev = materialize(per_line.withColumn("_rev", -F.col("line_no")))
    buckets = plan_buckets(rev, "_rev", target_rows)
    later = prefix_aggregate(rev, [], ["_rev"], buckets, {"_after": ("sum", F.col("_n").cast("long"))})
    words = words_from(later.select("line_no", "line", "_n", "_after"))
    return words.select(
        F.lit(list_key).alias("list_key"),
        (F.col("_after") + F.col("_n") - 1 - F.col("pos")).cast("long").alias("list_index"),
        "word",
    )


def words_to_list_store(spark: SparkSession, tables: str) -> DataFrame:
    """The content of list ``l_words`` after pushing every word newest first."""
    return list_store_rows_from(_lines(spark, tables))
