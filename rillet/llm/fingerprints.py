"""Document fingerprints: every shingle hash below a fixed threshold.

A sketch keeps the same share of the shingles of any text, so it grows with
the text, and the part of a short text that a long one contains can be
estimated as well as the likeness of equals.  Sketches of parts merge into the
sketch of the whole.  The smallest hash is always kept, so that a text with
words has a sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.columns import unused_prefix

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
_THRESHOLD = int(-(2**63) + KEPT_SHARE * 2**64)


def _kept(hashes: str) -> Column:
    low = F.filter(hashes, lambda h: h < F.lit(_THRESHOLD))
    least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return F.sort_array(F.array_distinct(F.concat(low, least)))


def add_sketch(documents: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add the sketch of column ``text`` as a sorted array of hashes.

    Shingles are five words, or all words of a shorter text.  A null text, or
    one without words, has an empty sketch.  Equal texts have equal sketches.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")
    own = unused_prefix(documents)
    hashes, shingled = own + "words", own + "shingles"
    hashed = documents.withColumn(hashes, F.transform(words, lambda word: F.xxhash64(word)))
    shingles = F.transform(hashes, lambda word, i: F.xxhash64(word, *[F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS)]))
    whole = F.slice(shingles, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
    return hashed.withColumn(shingled, whole).withColumn(name, _kept(shingled)).drop(hashes, shingled)


def merge_sketches(a: str, b: str) -> Column:
    """The sketch of two texts taken together."""
    return _kept_of_union(F.array_union(a, b))


def _kept_of_union(hashes: Column) -> Column:
    ordered = F.sort_array(hashes)
    return F.filter(ordered, lambda h, i: (h < F.lit(_THRESHOLD)) | (i == 0))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; 1 for two empty texts."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has, 0 to 1; 1 for an empty ``a``."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def written(sketch: str) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
