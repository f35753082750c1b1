"""Removing passages that repeat across documents, by windows of up to three lines.

Every three consecutive lines with text on them are hashed, and every one or
two that hold over 50 words.  A window met before, in this document or one with
a smaller id, is a repeat; all lines that repeats cover are removed together,
whatever overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.columns import unused_prefix
from rillet.session import materialize
from rillet.sources.tables import table_path

WINDOW_LINES = 3
LONG_WORDS = 50  # windows of fewer lines count if they hold more words than this


def _windows(texts: DataFrame) -> DataFrame:
    """Each window's hash, document, place among the document's windows, and line numbers."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")
    ))
    said = texts.select("doc_id", "text_hash", F.filter(lines, lambda x: x["words"] > 0).alias("said"))

    def windows_of(count: int) -> Column:
        def window(at: Column) -> Column:
            taken = [F.get("said", at + i) for i in range(count)]
            return F.struct(at.alias("at"), F.xxhash64(*[x["hash"] for x in taken]).alias("hash"), F.array(*[x["line"] for x in taken]).alias("lines"))

        def counts(at: Column) -> Column:
            return F.lit(count == WINDOW_LINES) | (sum(F.get("said", at + i)["words"] for i in range(count)) > LONG_WORDS)

        starts = F.when(F.size("said") >= count, F.sequence(F.lit(0), F.size("said") - count)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, counts), window)

    windows = F.concat(*[windows_of(count) for count in range(1, WINDOW_LINES + 1)])
    return said.select("doc_id", "text_hash", F.explode(windows).alias("w")).select("doc_id", "text_hash", "w.*")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``text`` and add ``removed_lines``, their number of lines.

    The first occurrence, by ``doc_id`` (null first) and place, stays.  A
    repeat that overlaps the first occurrence itself stays too, so that three
    equal short lines aren't cut to one.  Lines are compared without surrounding
    spaces; blank lines are skipped over and never removed.  Null texts stay as
    they are.  Rows that agree in ``doc_id`` and text are cut alike.  Other
    columns stay, whatever their names; a column ``removed_lines`` is replaced.
    """
    own = unused_prefix(documents)
    text_hash, lines, cut, cut_id, cut_hash = (own + name for name in ("text_hash", "lines", "covered", "doc_id", "hash"))
    keyed = documents.withColumn(text_hash, F.xxhash64("text"))
    texts = keyed.select("doc_id", F.col(text_hash).alias("text_hash"), "text")
    place = F.struct("doc_id", "text_hash", "at")
    windows = materialize(_windows(texts))
    firsts = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last or (first is null) != (last is null)")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = windows.join(firsts, "hash").where(~(same_text & (F.col("at") < F.col("first.at") + F.size("lines"))))
    covered = later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
    covered = covered.toDF(cut_id, cut_hash, cut)
    marked = keyed.join(covered, keyed["doc_id"].eqNullSafe(covered[cut_id]) & (keyed[text_hash] == covered[cut_hash]), "left")
    marked = marked.withColumn(lines, F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "removed_lines"]
    return marked.select(*columns, F.coalesce(F.size(cut), F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with repeated passages cut out: ``doc_id``, ``text`` and ``removed_lines``."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    return remove_repeated_lines(documents.select("doc_id", "text"))
