"""Splitting and trimming with the semantics event producers and log shippers
written in Java rely on.

``String.split`` in Java keeps leading and interior empty tokens but drops
trailing ones, and returns ``[s]`` when the separator never matches (so ``""``
gives ``[""]`` while ``","`` split on a comma gives ``[]``).  Spark's ``split``
keeps trailing empties, so the helpers here trim them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty tokens.

    Trailing delimiters are stripped before splitting, which is linear and
    stays in codegen; a non-empty text made only of delimiters gives ``[]``.
    """
    lit_pat = re.escape(delimiter)
    stripped = F.regexp_replace(text, rf"(?:{lit_pat})+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, lit_pat, -1))
    )


def split_regex_dropping_trailing(text: Column, pattern: str) -> Column:
    """Split on a regular expression, dropping trailing empty tokens.

    Works for any pattern: split fully, then cut the array after its last
    non-empty token.  A text the pattern never matches stays one token.
    """
    parts = F.split(text, pattern, -1)
    last_kept = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.when(F.size(parts) <= 1, parts).otherwise(F.slice(parts, 1, last_kept))


def strip_control(text: Column) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020 (Java's ``trim``)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
