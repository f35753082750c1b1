"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_prefix(documents: DataFrame) -> str:
    """A prefix that no column of ``documents`` starts with, in upper or lower case."""
    prefix = "_"
    while any(name.lower().startswith(prefix) for name in documents.columns):
        prefix += "x_"
    return prefix
