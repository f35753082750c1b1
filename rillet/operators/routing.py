"""Routing rows: named outputs, exact partition placement, replication and
merging differently shaped streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_outputs(df: DataFrame, outputs: list[tuple[str, Column]], name: str = "tags") -> DataFrame:
    """Add the array of output names whose condition holds (no nulls in it)."""
    return df.withColumn(name, F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in outputs])))


def select_outputs(df: DataFrame, names: list[str], tags: str = "tags") -> DataFrame:
    """Rows tagged with at least one of ``names``."""
    return df.where(F.arrays_overlap(F.col(tags), F.array(*[F.lit(n) for n in names])))


def place_in_partitions(df: DataFrame, partition_id: Column, num_partitions: int) -> DataFrame:
    """Put each row in the output partition its ``partition_id`` names."""
    return df.repartitionById(num_partitions, partition_id)


def replicate(df: DataFrame, copies: int, name: str = "replica") -> DataFrame:
    """One copy of every row per consumer ``0 .. copies-1``."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def connect(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """Merge two differently shaped inputs, each already mapped, tagging the side."""
    return left.withColumn(side, F.lit("left")).unionByName(right.withColumn(side, F.lit("right")), allowMissingColumns=True)
