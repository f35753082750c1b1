"""Hard negatives: rows of another label that score almost as high as a positive.

Candidates lie on disk in the order of a Hilbert curve, so that near vectors
share a block.  Each block has a zone map, the least and greatest value of every
dimension.  With interval arithmetic it bounds the scores that an anchor can
have with any row of the block, and the anchor reads only blocks in which its
window of wanted scores can lie.

An anchor's positives come first.  The block with the highest bound gives a
score that they must reach, which rules out other blocks.  Then each positive
sets the window of its negatives.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.vectors import batches_of, list_column, packed, products, unpacked, whole_vectors, widest
from rillet.session import ensure_checkpoint_dir, materialize

BLOCK_ROWS = 1024
MOST_BLOCKS = 1 << 13  # all zone maps travel to every task; beyond it blocks grow
HILBERT_BITS = 2  # of each dimension
REQUESTS = 4096  # compared with a block at once
LEAST, MOST = -(1 << 62), 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int = HILBERT_BITS) -> np.ndarray:
    """Positions on the Hilbert curve, as bytes in comparable order, of points with ``bits`` bits in each dimension."""
    x = cells.astype(np.uint8).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(x.shape[1]):
            upper = x[:, i] >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & below).astype(np.uint8)
            x[:, 0] ^= swapped | np.where(upper, below, 0).astype(np.uint8)
            x[:, i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=1)
    flips = np.zeros(len(x), np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flips[:, None]
    planes = x[:, None, :] >> np.arange(bits)[::-1, None].astype(np.uint8) & 1
    return np.packbits(planes.reshape(len(x), -1), axis=1)


def chosen(wanted: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest wanted scores of each row, ties to smaller ids."""
    scores = np.where(wanted, scores, LEAST)
    least = np.partition(scores, len(ids) - k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), LEAST)
    r, c = np.nonzero(wanted & (scores >= least[:, None]))
    order = np.lexsort((ids[c], -scores[r, c], r))
    r, c = r[order], c[order]
    first = np.arange(len(r)) - np.searchsorted(r, r) < k
    return r[first], c[first]


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within ``low`` to ``high`` percent of its score.

    Vectors are rounded down to whole numbers after multiplication by
    ``scale``; a score is the inner product with the anchor.  An anchor's
    positives are its ``positives`` highest rows with the same label and
    another id.  Higher scores come first, ties by smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without a negative in
    its window has no rows.

    Rows and anchors take no part if their id or label is null, or their vector
    is null, of another length than most, holds a null or non-finite component
    or one that exceeds 32 bits after scaling.  Equal repeated rows count once,
    an id with several vectors or labels once for each.  Other columns are
    ignored.
    """
    spark = rows.sparkSession

    def taking_part(table: DataFrame, length: int | None) -> DataFrame:
        table = table.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
        return whole_vectors(table.where("id is not null and label is not null"), "vector", scale, length)

    rows = materialize(taking_part(rows, None))
    n, width = rows.agg(F.count("*"), F.max(F.length("v"))).first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n:
        return spark.createDataFrame([], out)
    anchors = materialize(taking_part(anchors, width // 4).distinct())
    block_rows = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))

    def on_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = unpacked(batch.column(2), np.int32).astype(np.float64)
            cells = np.clip((v - bottom) / np.maximum(1, top - bottom + 1) * (1 << HILBERT_BITS), 0, (1 << HILBERT_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, packed(hilbert_keys(cells))], ["id", "label", "v", "key"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_of(batches, block_rows):
            v = unpacked(part.column("v"), np.int32)
            sides = [packed(x) for x in (part.column("id").to_numpy()[None], part.column("label").to_numpy()[None], v.reshape(1, -1), v.min(axis=0)[None], v.max(axis=0)[None])]
            yield pa.RecordBatch.from_arrays(sides, ["ids", "labels", "vectors", "low", "high"])

    bottom, top = widest(rows)
    in_order = rows.mapInArrow(on_curve, "id long, label long, v binary, key binary")
    parts = max(1, -(-n // (64 * block_rows)))
    in_order = in_order.repartitionByRange(parts, "key", "id").distinct().sortWithinPartitions("key", "id")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/blocks-{uuid.uuid4().hex}"
    blocks = in_order.mapInArrow(to_blocks, "ids binary, labels binary, vectors binary, low binary, high binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    blocks = spark.read.parquet(path)
    zones = blocks.select("block", "low", "high").toPandas()
    lows, highs = (np.stack([np.frombuffer(x, np.int32) for x in side]) for side in (zones.low, zones.high))
    block_ids = zones.block.to_numpy()

    asked = "anchor_id long, positive_id long, positive_score long, label long, v binary, low long, high long"
    names = [x.split()[0] for x in asked.split(", ")]

    def search(requests: DataFrame, n_requests: int, same_label: bool, k: int, best_block: bool = False) -> DataFrame:
        """The ``k`` best rows within ``low`` and ``high`` of each request, from the blocks that can hold them."""
        groups = max(1, -(-n_requests // REQUESTS))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                v = unpacked(batch.column(4), np.int32).astype(np.int64)
                up, down = np.maximum(v, 0), np.minimum(v, 0)
                most = products(up, highs) + products(down, lows)
                least = products(up, lows) + products(down, highs)
                if best_block:
                    r, c = np.arange(len(v)), most.argmax(axis=1)
                else:
                    r, c = np.nonzero((most >= batch.column(5).to_numpy()[:, None]) & (least <= batch.column(6).to_numpy()[:, None]))
                taken = batch.take(pa.array(r))
                yield pa.RecordBatch.from_arrays([pa.array(block_ids[c]), *taken.columns], ["block", *names])

        def compare(requests: pa.Table, block: pa.Table) -> pa.Table:
            v, own, labels, lo, hi = (unpacked(requests.column("v"), np.int32), *(requests.column(x).to_numpy() for x in ("anchor_id", "label", "low", "high")))
            ids, theirs = (np.frombuffer(b"".join(block.column(x).to_pylist()), np.int64) for x in ("ids", "labels"))
            vectors = np.frombuffer(b"".join(block.column("vectors").to_pylist()), np.int32).reshape(len(ids), -1)
            if not len(v) or not len(ids):
                r = c = lengths = np.zeros(0, np.int64)
                scores = np.zeros((1, 1), np.int64)
                requests = requests.slice(0, 0)
            else:
                scores = products(v, vectors)
                wanted = (labels[:, None] == theirs) == same_label
                wanted &= (own[:, None] != ids) & (scores >= lo[:, None]) & (scores <= hi[:, None])
                r, c = chosen(wanted, scores, ids, k)
                lengths = np.bincount(r, minlength=len(v))
            entries = pa.StructArray.from_arrays([pa.array(-scores[r, c]), pa.array(ids[c])], ["less", "id"])
            return requests.select(names[:3]).append_column("found", list_column(entries, lengths))

        visits = requests.select(*names).mapInArrow(choose, f"block long, {asked}")
        visits = visits.withColumn("part", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(groups)))
        copies = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
        found = visits.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInArrow(
            compare, "anchor_id long, positive_id long, positive_score long, found array<struct<less:long,id:long>>"
        )
        lists = found.groupBy(*names[:3]).agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
        return lists.withColumn("found", F.slice("found", 1, k))

    n_anchors = anchors.count()
    anchors = anchors.withColumnRenamed("id", "anchor_id")
    no_positive = [F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score")]
    every = anchors.select("*", *no_positive, F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    first = search(every, n_anchors, True, positives, best_block=True)
    enough = F.when(F.size("found") == positives, -F.element_at("found", -1)["less"]).otherwise(F.lit(LEAST))
    within_reach = first.select("anchor_id", enough.alias("low"))
    near = search(anchors.join(within_reach, "anchor_id").select("*", *no_positive, F.lit(MOST).alias("high")), n_anchors, True, positives)
    pairs = near.select("anchor_id", F.explode("found").alias("p")).select(
        "anchor_id", F.col("p.id").alias("positive_id"), (-F.col("p.less")).alias("positive_score")
    )
    score = F.col("positive_score")
    windows = anchors.join(pairs, "anchor_id").select(
        "*", (-F.floor(-low * score / F.lit(100).cast("decimal(3,0)"))).cast("long").alias("low"), F.floor(high * score / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high")
    )
    found = search(materialize(windows.where("low <= high")), n_anchors * positives, False, negatives)
    ranked = found.select("anchor_id", "positive_id", "positive_score", F.posexplode("found").alias("nth", "row"))
    return ranked.select(
        "anchor_id", "positive_id", (F.col("nth") + 1).alias("rank"), F.col("row.id").alias("negative_id"), "positive_score",
        (-F.col("row.less")).alias("negative_score"),
    )
