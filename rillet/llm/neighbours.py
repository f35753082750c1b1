"""Nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree gives every vector a string of bits: the sides of random planes on
which it lies.  A tree is the array of all strings in order, cut into blocks at
sampled strings.  A query starts in the blocks where its own string would
stand, the longest matching prefix.  In all trees at once it then ascends to
shorter prefixes, until the blocks that hold them have enough rows.  All rows
of these blocks are compared with it on the original vectors.

How many rows are enough is measured, not guessed: for a sample of queries the
true neighbours are found by comparison with all rows, and the fewest rows are
taken with which the forest finds ``recall`` of them.  In clustered data that
is a small share.  Vectors without any structure need most blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vectors import finite_vectors, list_column, matrix, packed, unpacked
from rillet.session import materialize
from rillet.sources.tables import table_path

TREES = 8
BITS = 48
BLOCK_ROWS = 1024
QUERY_ROWS = 4096  # compared with a block at once
MOST_BLOCKS = 1 << 13  # in a tree; beyond it blocks grow, and are compared in parts
SAMPLED_PER_BLOCK = 16
PROBES = 256  # queries whose true neighbours are found to measure recall
RECALL = 0.95
FOUND = "array<struct<less:double,id:long,codes:binary>>"


@dataclass(frozen=True)
class Forest:
    """Random planes, and where the blocks of each tree begin.

    Vectors get one more component that makes them all as long as ``longest``,
    so that the smallest angle to a query means the largest inner product.
    Block 0 of the tree after the last holds longer ones; every query reads it.
    """

    planes: np.ndarray
    longest: float
    starts: list[np.ndarray]
    rows: np.ndarray

    @property
    def width(self) -> int:
        return max(map(len, self.starts), default=0) + 1


def strings(vectors: np.ndarray, planes: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """One string of ``BITS`` bits for each vector and tree."""
    vectors = vectors.astype(np.float64)
    more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    sides = np.column_stack([vectors, more]) @ planes > 0
    return sides.reshape(len(vectors), -1, BITS) @ (1 << np.arange(BITS)[::-1])


def outlying(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)) > longest * (1 + 1e-6)


def blocks_of(vectors: np.ndarray, forest: Forest) -> np.ndarray:
    """The block of each row in each tree; -1 for those that only the last block holds."""
    codes = strings(vectors, forest.planes, forest.longest)
    found = np.stack([np.searchsorted(s, codes[:, t], side="right") + t * forest.width for t, s in enumerate(forest.starts)], axis=1)
    found[outlying(vectors, forest.longest)] = -1
    return found


def ascend(codes: np.ndarray, forest: Forest, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last block of each query in each tree, at the longest prefix with ``enough`` rows."""
    before = np.concatenate(([0], np.cumsum(forest.rows)))
    first, last = np.zeros_like(codes), np.zeros_like(codes)
    open_ = np.arange(len(codes))
    for dropped in range(BITS + 1):
        low = codes[open_] >> dropped << dropped
        high = low + (1 << dropped) - 1
        for t, s in enumerate(forest.starts):
            first[open_, t] = np.searchsorted(s, low[:, t], side="right") + t * forest.width
            last[open_, t] = np.searchsorted(s, high[:, t], side="right") + t * forest.width
        held = (before[last[open_] + 1] - before[first[open_]]).sum(axis=1)
        open_ = open_[held < enough]
        if not len(open_):
            break
    return first, last


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """(query, row, score) of the ``k`` best rows of each query, ties to smaller ids, never its own id.

    A matrix product picks them; their scores are then summed anew, in the same
    order for every row, so that equal vectors have equal scores.
    """
    queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        slack = 1e-12 * np.sqrt((queries**2).sum(axis=1) * (rows**2).sum(axis=1).max())
        least = np.partition(rough, len(ids) - k, axis=1)[:, -k] - slack
    else:
        least = np.full(len(queries), -np.inf)
    q, r = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
    score = (queries[q] * rows[r]).sum(axis=1)
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    nth = np.arange(len(q)) - np.searchsorted(q, q)
    return q[nth < k], r[nth < k], score[nth < k]


def merged(found: DataFrame, k: int, *keys: str | Column) -> DataFrame:
    """The ``k`` best of all lists in ``found`` by ``keys``; each tree may have found the same row."""
    lists = found.groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    return lists.withColumn("found", F.slice(F.array_distinct(F.slice("found", 1, k * TREES)), 1, k))


def found_column(score: np.ndarray, ids: np.ndarray, lengths: np.ndarray, codes: pa.Array | None = None) -> pa.Array:
    codes = pa.nulls(len(ids), pa.binary()) if codes is None else codes
    return list_column(pa.StructArray.from_arrays([pa.array(-score), pa.array(ids), codes], ["less", "id", "codes"]), lengths)


def true_neighbours(rows: DataFrame, ids: np.ndarray, probes: np.ndarray, k: int, planes: np.ndarray, longest: float) -> list:
    """For each of a few probes its ``k`` nearest of all rows, with their strings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = unpacked(batch.column(1), probes.dtype), batch.column(0).to_numpy()
            q, r, score = best(probes, ids, vectors, own, k)
            codes = packed(strings(vectors[r], planes, longest))
            held = np.bincount(q, minlength=len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), found_column(score, own[r], held, codes)], ["probe", "found"])

    found = rows.mapInArrow(compare, f"probe long, found {FOUND}").withColumn("part", F.spark_partition_id() % 64)
    return merged(merged(found, k, "probe", "part"), k, "probe").collect()


def rows_needed(forest: Forest, probes: np.ndarray, truth: list, k: int, recall: float) -> int:
    """The fewest rows to ascend to, with which the probes find ``recall`` of their neighbours."""
    codes = strings(probes, forest.planes, forest.longest, query=True)
    owner = np.array([t.probe for t in truth for _ in t.found], np.int64)
    near = np.frombuffer(b"".join(x.codes for t in truth for x in t.found), np.int64).reshape(-1, TREES)
    held = np.stack([np.searchsorted(s, near[:, t], side="right") + t * forest.width for t, s in enumerate(forest.starts)], axis=1)
    most = int(forest.rows.sum())
    enough = 2 * k * TREES
    while enough < most:
        first, last = ascend(codes, forest, enough)
        if np.mean(((held >= first[owner]) & (held <= last[owner])).any(axis=1)) >= recall:
            return enough
        enough = int(enough * 1.15) + 1
    return most


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, its own id left out.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``.  Rows and queries take no part if their id is
    null or their vector is null, all zeros, of another length than most, or
    holds a null or non-finite component.  Equal repeated rows count once; an
    id with several vectors can be found once for each.  Other columns are
    ignored.  All other rows are indexed; the sample that fits the blocks has
    at most ``MOST_BLOCKS * SAMPLED_PER_BLOCK`` rows on average, and that which
    measures recall ``PROBES`` queries.
    """
    spark = rows.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"

    def taking_part(table: DataFrame, length: int | None) -> DataFrame:
        table = table.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("v"))
        return finite_vectors(table, "v", length).where(F.exists("v", lambda x: x != 0))

    rows = taking_part(rows, None)
    kind = np.dtype("f4" if rows.schema["v"].dataType.elementType.typeName() == "float" else "f8")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1)).astype(kind)
            norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(vectors), pa.array(norms)], ["id", "v", "norm"])

    rows = materialize(rows.mapInArrow(pack, "id long, v binary, norm double"))
    n, longest, length = rows.agg(F.count("*"), F.percentile_approx("norm", 0.99, 1000), F.max(F.length("v")) / kind.itemsize).first()
    if not n:
        return spark.createDataFrame([], schema)
    length, rows = int(length), rows.select("id", "v")
    queries = materialize(taking_part(queries, length).distinct().mapInArrow(pack, "id long, v binary, norm double").select("id", "v"))
    planes = np.random.default_rng(11).normal(size=(length + 1, TREES * BITS))

    def drawn(table: DataFrame, share: float) -> DataFrame:
        return table.where(F.pmod(F.xxhash64("id", F.lit("drawn")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)

    blocks = int(min(MOST_BLOCKS, -(-n // BLOCK_ROWS)))
    sample = drawn(rows, min(1.0, blocks * SAMPLED_PER_BLOCK / n))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([packed(strings(unpacked(batch.column(1), kind), planes, longest))], ["codes"])

    codes = np.frombuffer(b"".join(r.codes for r in sample.mapInArrow(encode, "codes binary").collect()), np.int64).reshape(-1, TREES)
    step = max(1, len(codes) // blocks)
    starts = [np.unique(np.sort(codes[:, t])[step::step]) for t in range(TREES)]
    forest = Forest(planes, longest, starts, np.zeros(0, np.int64))
    size = forest.width * TREES + 1  # blocks of all trees and that of the longest vectors

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(blocks_of(unpacked(batch.column(1), kind), forest).ravel() % size, minlength=size)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["block", "n"])

    def tally(table: DataFrame) -> np.ndarray:
        counts = np.zeros(size, np.int64)
        for r in table.groupBy("block").agg(F.sum("n").alias("n")).collect():
            counts[r.block] = r.n
        return counts

    held = tally(rows.mapInArrow(place, "block long, n long"))
    held[-1] //= TREES
    forest = Forest(planes, longest, starts, held[:-1])
    probes = drawn(queries, min(1.0, PROBES / max(1, queries.count()))).toPandas()
    if not len(probes):
        probes = queries.limit(PROBES).toPandas()
    if not len(probes):
        return spark.createDataFrame([], schema)
    vectors = np.frombuffer(b"".join(probes.v), kind).reshape(len(probes), length)
    enough = rows_needed(forest, vectors, true_neighbours(rows, probes.id.to_numpy(), vectors, k, planes, longest), k, recall)

    def visits(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, block) for each block that a query reads."""
        first, last = ascend(strings(vectors, planes, longest, query=True), forest, enough)
        lengths = (last - first + 1).ravel()
        block = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first.ravel(), lengths)
        query = np.repeat(np.repeat(np.arange(len(vectors)), TREES), lengths)
        query, block = np.concatenate((query, np.arange(len(vectors)))), np.concatenate((block, np.full(len(vectors), size - 1)))
        return query[held[block] > 0], block[held[block] > 0]

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(visits(unpacked(batch.column(1), kind))[1], minlength=size)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["block", "n"])

    # A block is compared in cells of at most about BLOCK_ROWS rows and QUERY_ROWS queries.
    asked = tally(queries.mapInArrow(count_visits, "block long, n long"))
    row_parts, query_parts = -(-held // BLOCK_ROWS), -(-asked // QUERY_ROWS)
    first_cell = np.concatenate(([0], np.cumsum(row_parts * query_parts)))

    def spread(ids: np.ndarray) -> np.ndarray:
        return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)

    def to_cells(batch: pa.RecordBatch, item: np.ndarray, block: np.ndarray, query: bool) -> pa.RecordBatch:
        own, other = (query_parts, row_parts) if query else (row_parts, query_parts)
        part, copies = spread(batch.column(0).to_numpy())[item] % np.maximum(1, own[block]), other[block]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        item, block, part = (np.repeat(x, copies) for x in (item, block, part))
        row, column = (nth, part) if query else (part, nth)
        cell = first_cell[block] + row * query_parts[block] + column
        return pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(np.full(len(cell), query)), batch.column(0).take(pa.array(item)), batch.column(1).take(pa.array(item))],
            ["cell", "query", "id", "v"],
        )

    def send_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = blocks_of(unpacked(batch.column(1), kind), forest)
            found[found[:, 0] < 0, 0] = size - 1
            item, tree = np.nonzero(found >= 0)
            yield to_cells(batch, item, found[item, tree], query=False)

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_cells(batch, *visits(unpacked(batch.column(1), kind)), query=True)

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell.column("query").combine_chunks()
        sides = [cell.filter(mask).combine_chunks() for mask in (asks, pa.compute.invert(asks))]
        (query_ids, wanted), (ids, vectors) = ((x.column("id").to_numpy(), unpacked(x.column("v"), kind)) for x in sides)
        if not len(query_ids) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "cell": pa.array([], pa.int64()), "found": found_column(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64))})
        q, r, score = best(wanted, query_ids, vectors, ids, k)
        return pa.table({
            "query_id": pa.array(query_ids), "cell": cell.column("cell").combine_chunks().slice(0, 1).take(pa.array(np.zeros(len(query_ids), np.int64))),
            "found": found_column(score, ids[r], np.bincount(q, minlength=len(query_ids))),
        })

    sent = "cell long, query boolean, id long, v binary"
    cells = rows.mapInArrow(send_rows, sent).union(queries.mapInArrow(send_queries, sent))
    found = cells.groupBy("cell").applyInArrow(compare, f"query_id long, cell long, found {FOUND}")
    found = merged(merged(found, k, "query_id", (F.col("cell") % 64).alias("part")), k, "query_id")
    ranked = found.select("query_id", F.posexplode("found").alias("nth", "row"))
    return ranked.select("query_id", (F.col("nth") + 1).alias("rank"), F.col("row.id").alias("vec_id"), (-F.col("row.less")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of every stored embedding whose id is divisible by 20."""
    rows = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
