"""Search indexes: bulk writes of documents under deterministic ids.

A document id is derived from its source record only, so writing a record
again replaces its document instead of adding one.  Each task sends its rows
in bulk requests of ``bulk_size`` documents through a client made on the
executor by the caller's factory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id(*parts: Column) -> Column:
    """Deterministic id from the source-record columns."""
    return F.concat_ws("-", *[p.cast("string") for p in parts])


class SearchClient(Protocol):
    """What a task needs of a search engine's client."""

    def bulk(self, docs: list[tuple[str, dict]], batch: str, part: int, chunk: int) -> None:
        """Store documents by id, replacing those that exist."""


def index_documents(
    df: DataFrame,
    id_column: str,
    fields: list[str],
    client_factory: Callable[[], SearchClient],
    batch: str = "0",
    bulk_size: int = 1000,
) -> None:
    """Index every row of ``df`` as ``{field: value}`` under ``id_column``."""

    def send(rows: Iterable) -> None:
        part = TaskContext.get().partitionId()
        client = client_factory()
        docs, chunk = [], 0
        for r in rows:
            docs.append((r[id_column], {f: r[f] for f in fields}))
            if len(docs) >= bulk_size:
                client.bulk(docs, batch, part, chunk)
                docs, chunk = [], chunk + 1
        if docs:
            client.bulk(docs, batch, part, chunk)

    df.select(id_column, *fields).foreachPartition(send)


def batch_indexer(id_column: str, fields: list[str], client_factory, bulk_size: int = 1000):
    """A ``foreachBatch`` function indexing each micro-batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        index_documents(batch, id_column, fields, client_factory, str(epoch_id), bulk_size)

    return write
