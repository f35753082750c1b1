"""Text quality from compression: good text packs well with a good dictionary.

Two zstandard dictionaries are trained, one on text labelled good, one on text
labelled bad.  A text is compressed with each of them, in short independent
blocks so that the dictionary matters in long texts too.  The difference of
the two sizes, relative to the length of the text, is the one feature; a
logistic curve fitted on further labelled documents turns it into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.labelled import labelled_sample
from rillet.sources.tables import table_path

LEVEL = 3
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 110_000
SAMPLE_PER_CLASS = 4000
PIECE_CHARS = 512
PIECES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and the curve from size difference to probability.

    ``prior`` and ``prior_bytes`` pull texts too short to tell towards the
    typical document: they count as ``prior_bytes`` more bytes of it.
    """

    good: bytes
    bad: bytes
    prior: float = 0.0
    prior_bytes: int = 32
    slope: float = 0.0
    intercept: float = 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _train_dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the plain pieces where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def size_difference(model: CompressionModel):
    """Column function: (size with the bad dictionary - size with the good one) per byte of text."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model.good), _compressor(model.bad)

        def one(text: str | None) -> float:
            data = (text or "").encode()
            total = 0
            for at in range(0, len(data), BLOCK_BYTES):
                block = data[at : at + BLOCK_BYTES]
                total += len(bad.compress(block)) - len(good.compress(block))
            return (total + model.prior * model.prior_bytes) / (len(data) + model.prior_bytes)

        for texts in batches:
            yield texts.map(one)

    return difference


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton steps, slightly damped."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    weight = weight / weight.mean()
    beta = np.zeros(2)
    ridge = np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge @ beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, eligible: Column | None = None,
          per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Learn dictionaries and curve from at most ``per_class`` labelled documents of each class.

    Two thirds of the sample give the dictionaries, up to
    ``PIECES_PER_DOCUMENT`` pieces from anywhere in each text; the rest, whole,
    fits the curve.  Without labels of both classes every text scores the
    share of good labels, or 0.5 where there are none.
    """
    sample = labelled_sample(documents, labels, per_class, eligible)
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3)) == 0
    places = F.greatest(F.ceil(F.length("text") / PIECE_CHARS), F.lit(1))
    starts = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(PIECES_PER_DOCUMENT)), lambda i: F.pmod(F.xxhash64("doc_id", i), places)
    ))
    pieces = (
        sample.where(~for_curve)
        .select("doc_id", "quality", "text", F.explode(starts).alias("at"))
        .select("quality", F.expr(f"substring(text, cast(at * {PIECE_CHARS} + 1 as int), {PIECE_CHARS})").alias("piece"))
        .orderBy(F.xxhash64("piece"), "piece")
        .toPandas()
    )
    by_class = {q: [p.encode() for p in pieces.piece[pieces.quality == q] if p] for q in (0, 1)}
    if not by_class[0] or not by_class[1]:
        share = 0.5 if not (by_class[0] or by_class[1]) else float(bool(by_class[1]))
        return CompressionModel(b"", b"", intercept=float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -10, 10)))
    model = CompressionModel(_train_dictionary(by_class[1]), _train_dictionary(by_class[0]))
    curve = sample.where(for_curve).select("quality", "weight", size_difference(model)("text").alias("x")).toPandas()
    if curve.quality.nunique() < 2:
        curve = sample.select("quality", "weight", size_difference(model)("text").alias("x")).toPandas()
    x, y, weight = (curve[c].to_numpy(float) for c in ("x", "quality", "weight"))
    prior = float(np.average(x, weights=weight))
    slope, intercept = _fit_curve(x, y, weight)
    return CompressionModel(model.good, model.bad, prior, model.prior_bytes, slope, intercept)


def score(documents: DataFrame, model: CompressionModel, name: str = "score") -> DataFrame:
    """Add column ``name``, the probability that the whole text is good.

    Null and empty texts get the score of a typical document.
    """
    logit = size_difference(model)("text") * F.lit(model.slope) + F.lit(model.intercept)
    return documents.withColumn(name, 1 / (1 + F.exp(-logit)))


def held_out() -> Column:
    """The third of all documents that is kept away from training: crc32(doc_id) mod 3 is 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; two thirds of the labels train the model.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.5 on).
    """
    documents = spark.read.parquet(table_path(tables, "documents"))
    labels = spark.read.parquet(table_path(tables, "labels"))
    model = train(documents, labels, eligible=~held_out())
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
