"""Relational tables read in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """All rows of ``table``, read by ``partitions`` parallel range queries on ``column``.

    The bounds only decide how the range is cut: the first range also takes
    every row below ``lower`` and the rows whose column is null, the last
    every row above ``upper``, so the result is the whole table as a bag
    whatever the bounds and partition count.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=dict(properties or {}),
    )
