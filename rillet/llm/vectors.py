"""Columns of vectors as numpy matrices inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """Rows whose ``vector`` has ``length`` components, none of them null, NaN or infinite.

    Without ``length`` it is the most frequent one (the shorter one of a tie),
    as only vectors of equal length can be compared.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & good)
    if length is None:
        most = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
        length = most.length if most else 0
    return rows.where(F.size(vector) == length)


def matrix(column: pa.Array) -> np.ndarray:
    """One row per vector of a list column without nulls."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def packed(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row: far cheaper to shuffle than arrays of numbers."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """The matrix whose rows :func:`packed` has stored."""
    rows = np.frombuffer(b"".join(column.to_pylist()), kind)
    return rows.reshape(len(column), -1) if len(column) else rows.reshape(0, 1)


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """The list column whose lists of ``lengths`` lie one after another in ``values``."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` with those of ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def batches_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` rows; the last one can be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= rows:
            table = pa.Table.from_batches(held)
            full = len(table) - len(table) % rows
            yield from (table.slice(i, rows) for i in range(0, full, rows))
            held = table.slice(full).to_batches()
    if any(len(b) for b in held):
        yield pa.Table.from_batches(held)


def widest(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each dimension of the 32-bit integer vectors packed in column ``v``."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.stack([v.min(axis=0), v.max(axis=0)]) for v in (unpacked(b.column(0), np.int32) for b in batches) if len(v)]
        if seen:
            both = np.stack(seen)
            yield pa.RecordBatch.from_arrays([packed(both[:, 0].min(axis=0)[None]), packed(both[:, 1].max(axis=0)[None])], ["low", "high"])

    found = rows.select("v").mapInArrow(ends, "low binary, high binary").collect()
    low, high = ([np.frombuffer(r[i], np.int32) for r in found] for i in (0, 1))
    return np.min(low, axis=0).astype(np.int64), np.max(high, axis=0).astype(np.int64)


def whole_vectors(rows: DataFrame, vector: str, scale: int, length: int | None = None) -> DataFrame:
    """Rows with ``v``, their packed vectors times ``scale``, rounded down to 32-bit integers.

    Rows whose vector is not finite (see :func:`finite_vectors`) or doesn't fit
    are left out.
    """
    others = [c for c in rows.columns if c != vector]
    rows = finite_vectors(rows, vector, length).where(F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < float(2**31 - 1)))
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(matrix(batch.column(vector)).astype(np.float64) * scale).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), packed(vectors)], [*others, "v"])

    return rows.mapInArrow(whole, f"{kinds}, v binary")
