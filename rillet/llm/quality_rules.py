"""Quality rules: countable flaws of a text, and a learned verdict.

Fixed rules drop texts that are too short or repeat themselves.  The rest is
judged by a logistic regression on hashed words, word pairs and character
trigrams, trained on labelled documents and calibrated on others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.columns import unused_prefix
from rillet.llm.labelled import labelled_sample
from rillet.llm.words import shingle_hashes, word_hashes
from rillet.sources.tables import table_path

SPACE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_FROM = 0.5
BUCKETS = 1 << 12  # for character trigrams, and again for words and word pairs
SAMPLE_PER_CLASS = 1500


def repeated_words(hashes: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words that occurs more than once."""
    if len(hashes) <= width:
        return 0
    windows = shingle_hashes(hashes, width)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str, data: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return (
        len(hashes),
        len(text) - (len(data) - len(data.translate(None, SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
    )


def features(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed character trigrams, and of words and word pairs."""
    chars = np.frombuffer(data, np.uint8).astype(np.uint32)
    trigrams = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1] * np.uint32(0x85EBCA6B) + chars[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    words = np.concatenate([hashes, shingle_hashes(hashes, 2)]) >> np.uint64(52)
    parts = [np.bincount(x.astype(np.int64), minlength=BUCKETS) / max(1, len(x)) for x in (trigrams, words)]
    return np.sqrt(np.concatenate(parts)).astype(np.float32)


@dataclass(frozen=True)
class RuleModel:
    """Weights over ``features`` and the calibrated curve over their sum."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (x @ self.weights) + self.intercept, -30, 30))))


def _descend(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, steps: int, rate: float) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the intercept."""
    # all in the type of x: numpy would otherwise copy x to a wider one in each step
    y, weight = y.astype(x.dtype), (weight / weight.sum()).astype(x.dtype)
    beta = ahead = np.zeros(x.shape[1] + 1, x.dtype)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30)))
        off = (p - y) * weight
        new = ahead - x.dtype.type(rate) * (np.append(off @ x, off.sum()) + x.dtype.type(ridge) * ahead)
        ahead = new + x.dtype.type(step / (step + 3)) * (new - beta)
        beta = new
    return beta


def train(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> RuleModel:
    """Train on at most ``per_class`` labelled documents of each class; a third of them calibrates.

    With labels of one class only, or none, every text passes.
    """
    sample = labelled_sample(documents, labels, per_class)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        rows = (t.encode() for t in texts)
        return pd.Series([features(d, word_hashes(d.lower())).tobytes() for d in rows])

    rows = sample.select("doc_id", "quality", "weight", packed("text").alias("x")).toPandas().sort_values("doc_id")
    if rows.quality.nunique() < 2:
        return RuleModel(np.zeros(2 * BUCKETS, np.float32), intercept=10.0)
    x = np.frombuffer(b"".join(rows.pop("x")), np.float32).reshape(len(rows), -1)
    y, weight = rows.quality.to_numpy(float), rows.weight.to_numpy(float)
    calibrates = np.arange(len(rows)) % 3 == 0
    if len(set(y[calibrates])) < 2 or len(set(y[~calibrates])) < 2:
        calibrates = np.ones(len(rows), bool)
    fit = ~calibrates if not calibrates.all() else calibrates
    balance = np.where(y == 1, 1 / max(1, y[fit].sum()), 1 / max(1, (1 - y[fit]).sum()))
    weights = _descend(x[fit], y[fit], balance[fit], 1e-5, 300, 2.0)[:-1].astype(np.float32)
    margin = x[calibrates] @ weights
    scale = margin.std() or 1.0
    slope, intercept = _descend((margin / scale)[:, None], y[calibrates], weight[calibrates], 1e-4, 500, 1.0)
    return RuleModel(weights, float(slope / scale), float(intercept))


def apply_rules(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality_score`` and ``kept`` to documents.

    Texts of fewer than ten words (null and empty ones too), or with over a
    fifth of their words in repeated five-word windows, fail the fixed rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", quality_score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                data = text.encode()
                score = model.probability(features(data, word_hashes(data.lower())))
                rows.append((*measures(text, data, word_hashes(data)), score))
            yield pd.DataFrame(rows, columns=[*names, "quality_score"])

    rules, base = (unused_prefix(documents) + name for name in ("rules", "base_failed"))
    n_words = F.col(f"{rules}.n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col(f"{rules}.n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    judged = documents.withColumn(rules, judge("text")).withColumn(base, failed)
    return judged.select(
        *[c for c in documents.columns if c not in {*names, "quality_score", "base_failed", "kept"}],
        f"{rules}.*", F.col(base).alias("base_failed"), (~F.col(base) & (F.col(f"{rules}.quality_score") >= KEEP_FROM)).alias("kept"),
    )


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the rules to every document; returns its id, counts and verdicts."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    model = train(documents, spark.read.parquet(table_path(tables, "labels")))
    return apply_rules(documents.select("doc_id", "text"), model).drop("text")
