"""Mixing sources to target weights by balanced sampling.

Every source gets a word budget.  A document's expected number of copies is
its source's budget over its source's size: the whole part is taken for sure,
the rest is the probability of one more copy.  The cube method settles these
probabilities: it moves three of them at a time in the one direction that
changes neither the expected words nor the expected documents, until one
reaches 0 or 1.  It runs on blocks of a source in parallel, again on what the
blocks leave open, and at last tries all ways to settle the last few.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.columns import unused_prefix
from rillet.session import materialize
from rillet.sources.tables import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 2000
LANDING_ROWS = 14
_SURE = 1e-9


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_copies: float) -> list[float]:
    """Split ``share`` of all sizes by weight; what exceeds ``most_copies`` of a source goes to the others."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    rest = share * sum(sizes)
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most_copies * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most_copies * sizes[i])
            rest -= targets[i]
        free -= full
    return targets


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, leave: int) -> np.ndarray:
    """Settle chances at 0 or 1, keeping sum(chance) and sum(chance * size), until ``leave`` or fewer are open."""
    chance = chance.copy()
    waiting = [int(i) for i in np.flatnonzero((chance > _SURE) & (chance < 1 - _SURE))][::-1]
    draws = iter(rng.random(2 * len(waiting) + 2).tolist())
    active: list[int] = []
    while len(active) + len(waiting) > max(2, leave):
        while len(active) < 3:
            active.append(waiting.pop())
        x = [float(size[i]) for i in active]
        move = (x[1] - x[2], x[2] - x[0], x[0] - x[1]) if len(set(x)) > 1 else (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / m if m > 0 else -chance[i] / m for i, m in zip(active, move) if m)
        down = min(chance[i] / m if m > 0 else (chance[i] - 1) / m for i, m in zip(active, move) if m)
        by = up if next(draws) * (up + down) < down else -down
        for i, m in zip(active, move):
            chance[i] = min(1.0, max(0.0, chance[i] + by * m))
        active = [i for i in active if _SURE < chance[i] < 1 - _SURE]
    return np.where(chance <= _SURE, 0.0, np.where(chance >= 1 - _SURE, 1.0, chance))


def land(size: np.ndarray, chance: np.ndarray, words: float) -> np.ndarray:
    """Settle the last open chances so that all taken words come nearest to ``words``."""
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    ways = (np.arange(1 << len(rest))[:, None] >> np.arange(len(rest))) & 1
    missing = words - (size * (chance == 1)).sum()
    off = np.abs(ways @ size[rest] - missing)
    few = np.abs(ways.sum(axis=1) - chance[rest].sum())
    chance = chance.copy()
    chance[rest] = ways[np.lexsort((few, off))[0]]
    return chance


def _settle(rows: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """One flight over each block; with ``blocks`` None a source is one block, and lands."""
    schema, last = rows.schema, blocks is None

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "draw", "doc_id", "text_hash"], ascending=False, kind="stable").reset_index(drop=True)
        # documents of all sizes come last, so that the ways to land reach any sum
        last_rows = np.unique(np.linspace(0, len(group) - 1, LANDING_ROWS).astype(int))
        group = pd.concat([group.drop(index=last_rows), group.loc[last_rows]], ignore_index=True)
        rng = np.random.default_rng(abs(int(group.draw.iloc[0])))
        size, chance = group.words.to_numpy(float), group.chance.to_numpy(float)
        out = flight(size, chance, rng, LANDING_ROWS)
        if last:
            out = land(size, out, (size * chance).sum())
        return group.assign(chance=out)

    if last:
        return rows.groupBy("source").applyInPandas(settle, schema)
    dealt = rows.join(F.broadcast(blocks), rows["source"].eqNullSafe(blocks["_source"])).drop("_source")
    block = F.pmod("draw", F.col("_blocks"))
    return dealt.withColumn("_block", block).groupBy("source", "_block").applyInPandas(
        lambda group: settle(group.drop(columns=["_block", "_blocks"])), schema
    )


def plan_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most_copies: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code point order, null last, take ``weights`` in turn.  Returns
    one row for each distinct ``doc_id``, text and ``source``: these (the text
    as ``text_hash``), ``rows``, how often it occurs, ``size`` in words,
    ``source_size``, ``target`` and ``copies``.  Repeated rows are taken or
    left together.  A null text has no words.  Reruns give the same mix.

    The driver holds one row per source.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    units = materialize(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", words.alias("size"))
        .groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("rows"))
    )
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.source_size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most_copies)
    table = spark.createDataFrame(
        [(r.source, r.source_size, t, t / r.source_size if r.source_size else 0.0, -(-r.n // BLOCK_ROWS)) for r, t in zip(totals, targets)],
        "_source string, source_size long, target double, rate double, _blocks long",
    )
    placed = units.join(F.broadcast(table), units["source"].eqNullSafe(table["_source"])).drop("_source")
    draw = F.xxhash64("doc_id", "text_hash", F.lit("mix"))
    rows = placed.withColumns({
        "words": F.col("size") * F.col("rows"), "draw": draw, "sure": F.floor("rate").cast("int"), "chance": F.col("rate") - F.floor("rate"),
    }).drop("rate", "_blocks")
    blocks = table.select("_source", "_blocks")
    settled = None
    while True:
        flown = materialize(_settle(rows, blocks))
        done = flown.where("chance in (0, 1)")
        rows = flown.where("chance not in (0, 1)")
        settled = done if settled is None else settled.union(done)
        most = rows.groupBy("source").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        if most <= BLOCK_ROWS:
            break
        blocks = rows.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    settled = settled.union(_settle(rows, None))
    return settled.select(
        "doc_id", "text_hash", "source", "rows", "size", "source_size", "target", (F.col("sure") + F.col("chance").cast("int")).alias("copies")
    )


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``plan_mix`` takes it, with all its columns."""
    own = unused_prefix(documents)
    plan = plan_mix(documents, **options).where("copies > 0").select(*[F.col(c).alias(own + c) for c in ("doc_id", "text_hash", "source", "copies")])
    same = documents["doc_id"].eqNullSafe(plan[own + "doc_id"]) & (F.xxhash64(documents["text"]) == plan[own + "text_hash"])
    taken = documents.join(plan, same & documents["source"].eqNullSafe(plan[own + "source"]))
    taken = taken.withColumn(own + "copy", F.explode(F.sequence(F.lit(1), own + "copies")))
    return taken.select(*documents.columns)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of all documents takes of each.

    Returns ``doc_id``, its ``size`` in words, ``source_size`` and ``target``
    of its source, and ``taken``, the words taken with repeats.
    """
    plan = plan_mix(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "source"))
    each = plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
