"""Splitting documents into shards of nearly equal bytes.

A sample in which a document's chance grows with its size gives splitters: they
cut the order of text hashes into many ranges of about equal bytes.  Ranges are
measured exactly, and those above their share are divided: between texts, and a
group of copies that outweighs a range by document.  Then they are measured
again and dealt to shards, the largest first, each to the shard with the fewest
bytes so far.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import materialize
from rillet.sources.tables import table_path

SHARDS = 24
RANGES_PER_SHARD = 64
RANGE_ROWS = 1_000_000  # at most about so many rows in a range
DRAWS_PER_RANGE = 16
ROW_BYTES = 8


def splitters(keys: list[int], ranges: int) -> np.ndarray:
    """Boundaries of about ``ranges`` ranges from sampled keys."""
    return np.unique(np.array(sorted(keys)[:: max(1, len(keys) // ranges)], np.int64))


def locate(rows: DataFrame, bounds: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Add each row's ``range`` and its ``part`` of those that the range is divided into."""

    @F.pandas_udf("range int, part int")
    def cell(key: pd.Series, spread: pd.Series) -> pd.DataFrame:
        found = np.searchsorted(bounds, key.to_numpy(), side="right")
        return pd.DataFrame({"range": found, "part": spread.to_numpy() % parts[found]})

    return rows.withColumn("cell", cell("key", "spread")).select(*rows.columns, "cell.*")


def divide(rows: DataFrame, bounds: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries by which no range exceeds ``share`` bytes, and into how many parts to divide each.

    Only a single key's range can exceed it; that one is divided into parts.
    """
    keys = locate(rows, bounds, np.ones(len(bounds) + 1, np.int64)).groupBy("range", "key").agg(
        F.greatest(F.sum("size") / F.lit(share), F.count("*") / F.lit(float(RANGE_ROWS))).alias("weight")
    )
    # Steps of half a share, each with the key that crosses its end, stay within one share.
    in_order = Window.partitionBy("range").orderBy("key")
    alone = F.col("weight") > 0.5
    light = F.when(alone, 0.0).otherwise(F.col("weight"))
    keys = keys.select(
        "range", "key", "weight", alone.alias("alone"), F.floor(2 * (F.sum(light).over(in_order) - light)).alias("step"),
        F.sum("weight").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    cuts = keys.where("total > 1").groupBy("range", "step", F.when(F.col("alone"), F.col("key"))).agg(
        F.min("key").alias("key"), F.max("alone").alias("alone"), F.ceil(F.max("weight")).alias("parts")
    ).select("key", "alone", "parts").toPandas()
    own = {int(k): int(n) for k, n, alone in zip(cuts.key, cuts.parts, cuts.alone) if alone}
    finer = sorted({*bounds.tolist(), *map(int, cuts.key), *(k + 1 for k in own if k < 2**63 - 1)})
    return np.array(finer, np.int64), np.array([1, *(own.get(k, 1) for k in finer)], np.int64)


def deal(cells: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(shard, first slot) of each cell of (bytes, rows)."""
    heap = [(0, shard, 0) for shard in range(shards)]
    out = [(0, 0)] * len(cells)
    for i in sorted(range(len(cells)), key=lambda i: (-cells[i][0], i)):
        size, shard, rows = heapq.heappop(heap)
        out[i] = (shard, rows)
        heapq.heappush(heap, (size + cells[i][0], shard, rows + cells[i][1]))
    return out


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each document a ``shard`` and a gapless ``slot`` in it.

    Returns ``doc_id``, ``size`` (bytes of the text and 8 more; a null text has
    none), ``text_crc32``, ``shard`` and ``slot``.  Repeated rows are documents
    of their own.  With fewer documents than shards some shards stay empty.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64("doc_id", F.lit("part")).alias("spread"),
    ))
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = max(shards * RANGES_PER_SHARD, (n or 0) // RANGE_ROWS)
    luck = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 52)) / float(1 << 52)
    sample = rows.where(luck * F.lit(float(total or 0)) < F.col("size") * F.lit(float(ranges * DRAWS_PER_RANGE))).select("key").toPandas()
    bounds, parts = divide(rows, splitters(sample.key.tolist(), ranges), float(total or 1) / ranges)
    placed = locate(rows, bounds, parts)
    cells = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("range", "part").collect()
    dealt = deal([(c.bytes, c.n) for c in cells], shards)
    table = spark.createDataFrame(
        [(c.range, c.part, shard, first) for c, (shard, first) in zip(cells, dealt)], "range int, part int, shard int, first long"
    )
    order = Window.partitionBy("range", "part").orderBy("key", "spread", "doc_id")
    numbered = placed.withColumn("_nth", F.row_number().over(order) - 1).join(F.broadcast(table), ["range", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("_nth")).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(table_path(tables, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
