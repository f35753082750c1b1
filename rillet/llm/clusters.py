"""Clusters around moving centroids, with most distances read from small cells.

A vector is stored twice: in full, and as the number of the cell in which each
of its components lies.  For every centroid a table gives the least and
greatest share that a cell adds to the distance.  Their sums are an interval
for the distance to each centroid.  Where one interval lies below all others
the cells settle the nearest centroid; only where intervals overlap is the full
vector unpacked and compared.

Sums of clusters are kept from round to round, so full vectors are also needed
only where one moves.  All numbers are integers and all results exact.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vectors import packed, products, unpacked, whole_vectors, widest
from rillet.session import ensure_checkpoint_dir, materialize
from rillet.sources.tables import table_path

CELL_BITS = 6
SAMPLE = 20_000  # rows, on average, that set the borders of cells


def cell_borders(sample: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First value of each cell by dimension, and one past the last: about as many sampled values in every cell."""
    inner = np.quantile(sample, np.arange(1, 1 << CELL_BITS) / (1 << CELL_BITS), axis=0, method="lower")
    return np.vstack([low, np.clip(inner, low, high), high + 1]).astype(np.int64)


def to_cells(vectors: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Each component's cell, ``CELL_BITS`` bits apiece."""
    cells = np.stack([np.searchsorted(borders[1:-1, i], vectors[:, i], side="right") for i in range(vectors.shape[1])], axis=1)
    bits = cells[:, :, None] >> np.arange(CELL_BITS)[::-1] & 1
    return np.packbits(bits.reshape(len(cells), -1).astype(np.uint8), axis=1)


def from_cells(stored: np.ndarray, dims: int) -> np.ndarray:
    bits = np.unpackbits(stored, axis=1, count=dims * CELL_BITS).reshape(len(stored), dims, CELL_BITS)
    return bits @ (1 << np.arange(CELL_BITS)[::-1])


def by_cells(cells: np.ndarray, borders: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid where the cells settle it, else -1.

    The square of the vector itself is the same for all centroids and left out.
    """
    ends = np.stack([borders[:-1], np.maximum(borders[1:] - 1, borders[:-1])])
    shares = centroids[:, None, None, :] * (centroids[:, None, None, :] - 2 * ends)
    least, most = shares.min(axis=1), shares.max(axis=1)
    low, high = (np.zeros((len(cells), len(centroids)), np.int64) for _ in range(2))
    for i in range(cells.shape[1]):
        low += least[:, cells[:, i], i].T
        high += most[:, cells[:, i], i].T
    best = high.argmin(axis=1)
    reach = (low <= high[np.arange(len(cells)), best][:, None]).sum(axis=1)
    return np.where(reach == 1, best, -1)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid."""
    wide = vectors.astype(np.int64)
    return (wide**2).sum(axis=1)[:, None] - 2 * products(vectors, centroids) + (centroids**2).sum(axis=1)


def cluster(
    rows: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, length: int = 64,
    id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` rounds of moving them.

    Vectors are rounded down to whole numbers after multiplication by
    ``scale``.  Centroids start as the vectors whose ``seed:id`` has the
    smallest SHA-256.  In each round every vector joins the nearest one (ties:
    the first), then each centroid moves to the mean of its vectors, rounded
    down; one without vectors stays.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sum over
    the cluster and over all) and ``centroid_sha256``.

    Rows whose vector is null, has not ``length`` components, or holds a null,
    non-finite or (after scaling) over 32 bits large one are left out.  Repeated
    rows and rows without an id are vectors of their own; the latter start no
    centroid.  With fewer than ``k`` vectors there are fewer centroids.
    """
    spark = rows.sparkSession
    kept = materialize(whole_vectors(rows.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector")), "vector", scale, length))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.where("vec_id is not null").withColumn("order", order).orderBy("order", "v").limit(k).collect()
    out = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return spark.createDataFrame([], out)
    centroids = np.stack([np.frombuffer(r.v, np.int32) for r in start]).astype(np.int64)
    share = F.lit(min(1.0, SAMPLE / kept.count()))
    sample = kept.where(F.pmod(F.xxhash64("vec_id", "v"), F.lit(1 << 30)) <= share * float(1 << 30)).select("v").toPandas()
    borders = cell_borders(np.stack([np.frombuffer(x, np.int32) for x in (*sample.v, start[0].v)]), *widest(kept))

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, packed(to_cells(unpacked(batch.column(1), np.int32), borders))], ["vec_id", "v", "cells"])

    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/cells-{uuid.uuid4().hex}"
    kept.mapInArrow(with_cells, "vec_id long, v binary, cells binary").write.parquet(path)
    stored = spark.read.parquet(path)

    def moved(before: np.ndarray | None, now: np.ndarray) -> DataFrame:
        """What each cluster gains and loses when centroids move from ``before`` to ``now``."""

        def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(now), np.int64), np.zeros(now.shape, np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                cells = from_cells(unpacked(batch.column(1), np.uint8), now.shape[1])
                near = by_cells(cells, borders, now)
                was = np.full(len(cells), -1) if before is None else by_cells(cells, borders, before)
                needed = np.flatnonzero((near != was) | (near < 0))
                full = unpacked(batch.column(0).take(pa.array(needed)), np.int32)
                for sign, at in ((1, now), (-1, before)):
                    if at is not None and len(full):
                        joined = distances(full, at).argmin(axis=1)
                        np.add.at(total, joined, sign * full.astype(np.int64))
                        count += sign * np.bincount(joined, minlength=len(now))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(now))), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        found = stored.select("v", "cells").mapInArrow(changes, "cluster long, n long, total array<long>")
        sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(now.shape[1])]
        return found.groupBy("cluster").agg(F.sum("n").alias("n"), *sums)

    counts, totals, before = [0] * len(centroids), [[0] * length for _ in centroids], None
    for _ in range(rounds):
        for row in moved(before, centroids).collect():
            counts[row.cluster] += row.n
            totals[row.cluster] = [t + int(x) for t, x in zip(totals[row.cluster], row[2:])]
        before = centroids
        centroids = np.array([[t // n for t in total] if n else old for total, n, old in zip(totals, counts, before.tolist())], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(unpacked(batch.column(1), np.int32), centroids) if len(batch) else np.zeros((0, 1), np.int64)
            near = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near.astype(np.int32)), pa.array(found[np.arange(len(found)), near])], ["vec_id", "cluster", "distance"])

    assigned = materialize(stored.select("vec_id", "v").mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(i, inertia[i], sum(inertia.values()), names[i]) for i in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all stored embeddings."""
    return cluster(spark.read.parquet(table_path(tables, "embeddings")))
