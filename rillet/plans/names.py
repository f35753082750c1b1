"""Name lookups against the small ``people`` table and side data attached
to every request.

Inputs: ``name_requests`` (``request_id``, ``name``), ``people`` (``name``,
``age``; a name may repeat) and ``side_lines`` (a small side file).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import null_text
from rillet.operators.lookups import lookup
from rillet.sources.tables import read_table


def ages_by_name(people: DataFrame) -> DataFrame:
    """One row per exact name: the greatest non-null age (null if none)."""
    return people.groupBy("name").agg(F.max("age").alias("age"), F.lit(True).alias("_known"))


def lookup_ages(requests: DataFrame, people: DataFrame) -> DataFrame:
    """Every request with the age of its exact name (null on a miss); the
    people table is shipped to every task once, after a size check."""
    return lookup(requests, ages_by_name(people), "name")


def name_age_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each request as ``name,age`` (``null`` for a missing part)."""
    looked = lookup_ages(read_table(spark, tables, "name_requests"), read_table(spark, tables, "people"))
    return looked.select(
        "request_id", "name", "age",
        F.concat(null_text(F.col("name")), F.lit(","), null_text(F.col("age"))).alias("line"),
    )


def name_lookup_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Requested names that find no age, with request counts and whether the
    name is absent from people altogether."""
    looked = lookup_ages(read_table(spark, tables, "name_requests"), read_table(spark, tables, "people"))
    return looked.where(F.col("age").isNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("request_count"), F.max(F.col("_known").isNull()).alias("absent")
    )


def attach_side_set(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with the sorted side set of line numbers.

    The whole set is part of each result row, so it is broadcast as one row.
    """
    side = read_table(spark, tables, "side_lines").agg(F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("side_set"))
    return read_table(spark, tables, "name_requests").crossJoin(F.broadcast(side)).select(
        "request_id", "side_set",
        F.concat(null_text(F.col("name")), F.lit(": ["), F.array_join(F.col("side_set").cast("array<string>"), ", "), F.lit("]")).alias("line"),
    )


def attach_side_file(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with the side file's lines, in file order."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    side = read_table(spark, tables, "side_lines").agg(F.transform(ordered, lambda r: r["line"]).alias("side_text"))
    return read_table(spark, tables, "name_requests").crossJoin(F.broadcast(side)).select(
        "request_id", "side_text",
        F.concat(null_text(F.col("name")), F.lit("["), F.array_join("side_text", ", "), F.lit("]")).alias("line"),
    )


def _plain(name: str) -> Column:
    """A name without surrounding spaces, A-Z as a-z."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _piece(text: str, length: Column, pieces: int, number: int, shift: int = 0) -> Column:
    """Piece ``number`` of a name of ``length``, read from ``text`` moved by ``shift``; null outside it."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    inside = (start + shift >= 0) & (end + shift <= F.length(text)) & (length >= 0)
    found = F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when(inside, F.struct(length.cast("int").alias("length"), F.lit(number).alias("number"), found.alias("piece")))


def suggestions_from(requests: DataFrame, people: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each requested name that ``people`` lacks, its nearest known name within ``most_edits``.

    A known name is cut into one piece more than edits are allowed, so that
    one piece stays whole and moves by no more places than there are edits.
    Names that share such a piece are compared, not all names with all.
    """
    pieces, reach = most_edits + 1, range(-most_edits, most_edits + 1)
    known = people.select(F.col("name").alias("suggestion")).where("suggestion is not null").distinct()
    missing = requests.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("request_count")).join(
        known, F.col("name") == F.col("suggestion"), "left_anti"
    )
    known = known.withColumn("known", _plain("suggestion"))
    own = F.array(*[_piece("known", F.length("known"), pieces, i) for i in range(pieces)])
    asked = missing.select("name", _plain("name").alias("asked"))
    tried = F.array(*[_piece("asked", F.length("asked") + more, pieces, i, shift) for more in reach for i in range(pieces) for shift in reach])
    pairs = asked.select("name", "asked", F.explode(F.array_distinct(F.array_compact(tried))).alias("shared")).join(
        known.select("suggestion", "known", F.explode(own).alias("shared")), "shared"
    )
    near = pairs.withColumn("edits", F.levenshtein("asked", "known")).where(F.col("edits") <= most_edits)
    best = near.groupBy("name").agg(F.min(F.struct("edits", F.levenshtein("name", "suggestion").alias("as_written"), "suggestion")).alias("best"))
    return missing.join(best, "name", "left").select(
        "name", "request_count", F.col("best.suggestion").alias("suggestion"), F.col("best.edits").alias("edit_distance")
    )


def name_lookup_suggestions(spark: SparkSession, tables: str, most_edits: int = 2) -> DataFrame:
    """Requested names that people doesn't hold, each with the closest known name, to repair misspelt requests."""
    return suggestions_from(read_table(spark, tables, "name_requests"), read_table(spark, tables, "people"), most_edits)
