"""Literal rows and generated sequences as inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Literal rows with a ``seq`` column giving their position, since a
    DataFrame has no order of its own."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"seq long, {schema}")


def sequence(spark: SparkSession, n: int, copies: int = 1) -> DataFrame:
    """1..n; with ``copies`` parallel producers each emitting the whole
    sequence, every value appears ``copies`` times (``producer`` tells them apart)."""
    df = spark.range(1, n + 1).withColumnRenamed("id", "value")
    if copies > 1:
        df = df.withColumn("producer", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return df


def sequence_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """1, 2, 3, ... as a stream at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select((F.col("value") + 1).alias("value"), F.col("timestamp").alias("arrived_at"))


def read_side_file(spark: SparkSession, path: str) -> DataFrame:
    """A small side file as ``line_no`` (from 1, in file order) and ``line``.

    The file is read whole as one value and split on line breaks, so line
    order is the file's order whatever the task layout.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_no"), "line")
