"""A lookup hash (field -> value), read whole as one mapping snapshot.

The hash is one JSON object in a text file: ``{"north": "SE,FI", ...}``.  Jobs
that re-read a mapping periodically keep the one before when a read fails or
gives no rows (see :class:`rillet.streaming.jobs.MappingCache`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_mapping(spark: SparkSession, path: str, snapshot_id: int = 0) -> DataFrame:
    """The hash at ``path`` with the columns of the stored snapshots; no rows if it isn't a JSON object."""
    fields = F.explode(F.from_json("value", "map<string,string>")).alias("area", "countries")
    found = spark.read.text(path, wholetext=True).select(fields).where("countries is not null")
    return found.select(F.lit(snapshot_id).cast("long").alias("snapshot_id"), F.current_timestamp().alias("read_at"), "area", "countries")
