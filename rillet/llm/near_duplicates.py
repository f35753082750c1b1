"""Near-duplicate documents: MinHash with tensored bands, then exact checks.

Documents are sets of word shingles.  Two small collections of MinHash bands
are computed for each set; every pair of a band from the first and one from
the second is a table key.  ``BANDS`` squared tables thus cost twice ``BANDS``
bands of hashes.  Documents that share a key are candidates.

Copies with equal sets are one class and are compared once.  A key's documents
are first compared with one pivot, and links merge them into groups.  Groups
that still share a key are then searched for links in full: their rarest
shingles, distances to a pivot and parity bits rule out most pairs, never a
link.  So all documents that share a key and are alike end up in one group, and
no key lists all its pairs.  ``BANDS`` sets how surely two documents that are alike share a key.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import compact, connected_components
from rillet.llm.words import shingle_hashes, word_hashes
from rillet.session import materialize
from rillet.sources.tables import table_path

BANDS = 8  # in each of the two collections
BAND_HASHES = 3
PARITY_WORDS = 16  # of 64 bits each, for a first look
WIDE_PARITY_WORDS = 128  # for long texts, which fill the others
SLOTS = 1 << 16  # for counts of shingles
PERCENT = 80
SHINGLE_WORDS = 5
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, 2 * BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 4096


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; A-Z count as lower case."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode().lower()), width))


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band; ``BAND_HASHES`` minima each."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        block = np.multiply.outer(_FACTORS, shingles[at : at + _BLOCK])
        np.minimum(least, block.min(axis=1), out=least)
    return shingle_hashes_of_rows(least.reshape(2 * BANDS, BAND_HASHES))


def shingle_hashes_of_rows(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([shingle_hashes(row, len(row)) for row in rows])


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes that identify the set, and its bands."""

    @F.pandas_udf("n long, high long, low long, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, width)
                high, low = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
                rows.append((len(shingles), high, low, bands(shingles).view(np.int64) if len(shingles) else None))
            yield pd.DataFrame(rows, columns=["n", "high", "low", "bands"])

    signed = documents.select("doc_id", sign("text").alias("s"))
    return signed.select("doc_id", F.col("s.n").alias("n_shingles"), "s.high", "s.low", "s.bands")


def _table_keys(classes: DataFrame) -> DataFrame:
    """One row for each class and pair of bands."""
    first, second = F.slice("bands", 1, BANDS), F.slice("bands", BANDS + 1, BANDS)
    keys = F.flatten(F.transform(first, lambda x, i: F.transform(second, lambda y, j: F.xxhash64(x, y, i * BANDS + j))))
    return classes.select("node", F.explode(keys).alias("key"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``alike``, the exact similarity of the full sets, for each (a, b)."""

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> float:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both / (len(x) + len(y) - both)

        return pd.Series([one(x, y) for x, y in zip(left, right)], dtype=float)

    loaded = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return compact(loaded.select(*pairs.columns, similarity("set_a", "set_b").alias("alike")))


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes, those without a link included."""
    solved = connected_components(links)
    return compact(nodes.join(solved, "node", "left").select("node", F.coalesce("component", "node").alias("component")))


def _several_groups(placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` whose key holds more than one group."""
    span = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(span.where("low != high").select("key"), "key")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``node``: each set's rarest shingles, so many that sets which are alike share one.

    Two sets that overlap by ``percent`` have at most the rest of their
    shingles apart, so in any fixed order their first ones, one more than
    that rest, meet.  Rare ones come first, by counts in ``SLOTS`` hashed
    slots, so that a passage which many documents share brings none together.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for packed in batch["set"]:
                total += np.bincount((np.frombuffer(packed, np.uint64) % SLOTS).astype(np.int64), minlength=SLOTS)
        yield pd.DataFrame({"slot": np.flatnonzero(total), "n": total[total > 0]})

    seen = sets.select("set").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[seen["slot"].to_numpy(np.int64)] = seen["n"].to_numpy(np.int64)

    @F.pandas_udf("array<long>")
    def rarest(packed: pd.Series) -> pd.Series:
        def one(x: bytes) -> np.ndarray:
            x = np.frombuffer(x, np.uint64)
            apart = len(x) * (100 - percent) // 100
            return x[np.lexsort((x, counts[(x % SLOTS).astype(np.int64)]))[: apart + 1]].view(np.int64)

        return packed.map(one)

    return sets.select("node", F.explode(rarest("set")).alias("key"))


def _parities(sets: DataFrame, words: int) -> DataFrame:
    """``node``, ``n``, the size of its set, and ``bits``: for each slot, whether an odd number of shingles fall in it."""

    @F.pandas_udf("array<long>")
    def parity(packed: pd.Series) -> pd.Series:
        def one(x: bytes) -> np.ndarray:
            slots = np.frombuffer(x, np.uint64) % np.uint64(64 * words)
            return np.packbits(np.bincount(slots.astype(np.int64), minlength=64 * words) & 1).view(np.int64)

        return packed.map(one)

    return materialize(sets.select("node", (F.length("set") / 8).cast("long").alias("n"), parity("set").alias("bits")))


def _flipped() -> Column:
    """In how many of its bits a row's ``bits`` and ``other_bits`` differ."""
    flipped = F.zip_with("bits", "other_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(flipped, F.lit(0), lambda total, n: total + n)


def _within(distance: Column) -> Column:
    """Whether (``n``, ``bits``) and (``other_n``, ``other_bits``) may be so near, as one minus their similarity.

    A shingle that only one of two sets has flips one bit, so the sets differ
    by at least as many shingles as bits.
    """
    differ = _flipped()
    return 2 * differ <= (distance + 1e-9) * (F.col("n") + F.col("other_n") + differ)


def _links_between(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the ``groups`` of ``sets``, as many as it takes to join them.

    One minus the similarity is a metric, so a group lies within a radius of
    its pivot.  Groups meet where members share one of their rarest shingles,
    if the pivots' parity bits let the two be near enough.  The members of the
    smaller group are compared with the pivot of the larger one.  Where that
    leaves two groups apart, by links to third ones too, the members of both are
    compared: first the two with the nearest parity bits, then, where groups are
    still apart, all but those whose distances to the pivot or parity bits
    differ by more than a link allows.
    """
    reach = F.lit(1 - percent / 100)
    parities, wide = _parities(sets, PARITY_WORDS), _parities(sets, WIDE_PARITY_WORDS)
    heads = groups.groupBy("component").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("pivot"))
    around = groups.join(heads.where("size > 1"), "component").where("node != pivot")
    around = _compared(around.select("component", F.col("node").alias("a"), F.col("pivot").alias("b")), sets)
    radius = around.groupBy("component").agg((1 - F.min("alike")).alias("radius"))
    heads = heads.join(radius, "component", "left").fillna(0.0, ["radius"]).join(parities.toDF("pivot", "n", "bits"), "pivot")
    placed = _rarest_shingles(sets, percent).join(groups, "node").select("key", "component").distinct()
    met = materialize(_several_groups(placed).join(heads, "component").select("key", "component", "size", "pivot", "radius", "n", "bits"))
    other = met.toDF("key", "other", "other_size", "b", "other_radius", "other_n", "other_bits")
    smaller = F.struct("size", "component") < F.struct(F.col("other_size").alias("size"), F.col("other").alias("component"))
    meeting = met.join(other, "key").where(smaller & _within(reach + F.col("radius") + F.col("other_radius")))
    meeting = meeting.select("component", "other", "other_radius", "b").distinct().join(groups.toDF("a", "component"), "component")
    meeting = meeting.join(wide.toDF("a", "n", "bits"), "a").join(wide.toDF("b", "other_n", "other_bits"), "b")
    meeting = meeting.where(_within(reach + F.col("other_radius"))).select("component", "other", "a", "b")
    near = _compared(meeting, sets)
    links = near.where(F.col("alike") >= percent / 100)
    unsure = _apart(near, links).join(parities.toDF("a", "n", "bits"), "a").drop("b")
    members = around.select(F.col("component").alias("other"), F.col("a").alias("member"), F.col("alike").alias("to_pivot"))
    asked = members.join(parities.toDF("member", "other_n", "other_bits"), "member")
    near_enough = F.abs(F.col("alike") - F.col("to_pivot")) <= reach + 1e-9
    pairs = unsure.join(asked, "other").where(near_enough & _within(reach))
    pairs = compact(pairs.select("component", "other", "a", F.col("member").alias("b"), _flipped().alias("flipped")))
    # The members with the nearest bits settle most groups; only those still apart are searched in full.
    nearest = pairs.groupBy("component", "other").agg(F.min(F.struct("flipped", "a", "b")).alias("p")).select("component", "other", "p.a", "p.b")
    links = links.select("component", "other", "a", "b")
    links = links.union(_alike(nearest, sets, percent))
    links = links.union(_alike(_apart(pairs, links).select("component", "other", "a", "b"), sets, percent))
    return links.select("a", "b")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return _compared(pairs, sets).where(F.col("alike") >= percent / 100).drop("alike")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The ``pairs`` whose groups ``component`` and ``other`` no chain of ``links`` joins yet."""
    joined = connected_components(links.select(F.col("component").alias("a"), F.col("other").alias("b")))
    both = pairs.join(joined.toDF("component", "root"), "component", "left").join(joined.toDF("other", "other_root"), "other", "left")
    return both.where("root is null or other_root is null or root != other_root").select(*pairs.columns)


def _groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Link the nodes that share a key; ``node`` and ``component`` of each."""
    alike = F.col("alike") >= percent / 100
    nodes = compact(members.select("node").distinct())
    central = members.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    pairs = members.join(central, "key").select(F.col("node").alias("a"), "b").where("a != b").distinct()
    links = _compared(pairs, sets).where(alike).select("a", "b")
    groups = _grouped(nodes, links)
    unsettled = _several_groups(members.select("key", "node").join(groups, "node")).select("node").distinct()
    touched = groups.join(groups.join(unsettled, "node").select("component").distinct(), "component").select("node", "component")
    left = materialize(sets.join(touched.select("node"), "node"))
    return _grouped(nodes, links.union(_links_between(compact(touched), left, percent)))


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links lead to, and ``kept``,
    whether that is the document itself.  Texts without words, and null texts,
    are linked with nothing.  Rows that repeat a ``doc_id`` are grouped by
    what each of them says; a null id never represents a group of others.
    """
    signed = materialize(_signatures(documents.select("doc_id", "text"), width))
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy("high", "low").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    classes = materialize(classes)
    keys = _table_keys(classes)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = compact(keys.join(shared, "key"))
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = compact(members.select("key", "node").join(weights, "node"))

    @F.pandas_udf("binary")
    def packed_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, width).tobytes())

    needed = weights.select(F.col("node").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(needed, "doc_id", "left_semi")
    sets = materialize(texts.select(F.col("doc_id").alias("node"), packed_set("text").alias("set")).dropDuplicates(["node"]))
    groups = _groups(members, sets, percent)
    named = classes.join(groups, "node", "left").select("high", "low", F.coalesce("component", "node").alias("component"))
    out = signed.join(named, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents by word pairs."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")), width=2)
