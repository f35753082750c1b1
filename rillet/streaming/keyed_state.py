"""Per-key jobs over a stream whose order column is the order of arrival.

Each key has two typed pieces of state in the query's checkpoint.  ``seen``
holds the last order value, which tells repeated records from new ones: no list
of record ids is kept.  ``open`` holds what is unfinished (half a pair, an open
segment, a machine outside its start state) and is cleared when nothing is, so
reading it from a stopped job's checkpoint lists all unfinished work.

With ``forget_after`` seconds a key's ``seen`` expires when it has had no
records for so long; unfinished work never expires.  A record repeated after
that would count again.  Such a query also runs batches without input, to let
state expire, so it ends with ``stop()`` and not by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.operators.state_machine import PROTOCOL_AUTOMATON, Automaton, prefix_compose

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SEEN = "last long, count long"
OPEN = "held string, since long, count long"


class KeyedSteps(StatefulProcessor):
    """Calls :meth:`advance` with a key's new rows, each once and in order."""

    def __init__(self, key: str, order: str, forget_after: float | None):
        self.key, self.order = key, order
        self.ttl = None if forget_after is None else int(forget_after * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", SEEN, self.ttl)
        self.open = handle.getValueState("open", OPEN)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, count = self.seen.get() if self.seen.exists() else (None, 0)
        new = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable").drop_duplicates(self.order)
        if last is not None:
            new = new[new[self.order] > last]
        if new.empty:
            return
        out, count, unfinished = self.advance(new.reset_index(drop=True), count, self.open.get() if self.open.exists() else None)
        self.seen.update((int(new[self.order].iloc[-1]), int(count)))
        if unfinished:
            self.open.update(unfinished)
        elif self.open.exists():
            self.open.clear()
        if len(out):
            if self.key not in out:
                out.insert(0, self.key, key[0])
            yield out

    def close(self) -> None:
        pass

    def advance(self, rows: pd.DataFrame, count: int, unfinished: tuple | None) -> tuple[pd.DataFrame, int, tuple | None]:
        """Output rows, the new ``count`` and what is unfinished after ``rows``."""
        raise NotImplementedError


class GroupMeans(KeyedSteps):
    """The truncated mean of each ``size`` values in a row; sums are exact at any size."""

    def __init__(self, key: str, order: str, value: str, size: int, forget_after: float | None):
        super().__init__(key, order, forget_after)
        self.value, self.size = value, size

    def advance(self, rows, count, unfinished):
        held, since, _ = unfinished or ("0", None, 0)
        values, order = [int(x) for x in rows[self.value]], rows[self.order]
        means, total = [], int(held)
        for value, at in zip(values, order):
            since = at if count % self.size == 0 else since
            total, count = total + value, count + 1
            if count % self.size == 0:
                means.append((count // self.size - 1, at, abs(total) // self.size * (1 if total >= 0 else -1)))
                total = 0
        out = pd.DataFrame(means, columns=["group_index", f"last_{self.order}", "average"])
        return out, count, (str(total), int(since), count % self.size) if count % self.size else None


class Segments(KeyedSteps):
    """The values between two delimiters as one text."""

    def __init__(self, key: str, order: str, value: str, delimiter: int, forget_after: float | None):
        super().__init__(key, order, forget_after)
        self.value, self.delimiter = value, delimiter

    def advance(self, rows, count, unfinished):
        text, since, n = unfinished or ("", None, 0)
        pieces, segments = [text], []
        for value, at in zip(rows[self.value], rows[self.order]):
            if value != self.delimiter:
                since = at if n == 0 else since
                pieces.append(f"{int(value)} ")
                n += 1
            elif n:
                segments.append((at, "".join(pieces), n))
                pieces, n = [], 0
        out = pd.DataFrame(segments, columns=[f"closing_{self.order}", "segment_text", "value_count"])
        return out, count, ("".join(pieces), int(since), n) if n else None


class Machine(KeyedSteps):
    """Every event with the state that it met, whether it was legal and the state after it."""

    def __init__(self, key: str, order: str, event: str, automaton: Automaton, forget_after: float | None):
        super().__init__(key, order, forget_after)
        self.event, self.automaton = event, automaton

    def advance(self, rows, count, unfinished):
        code, live, following, legal = self.automaton.tables()
        initial = live.index(self.automaton.initial)
        state, since, _ = unfinished or (self.automaton.initial, None, 0)
        events = rows[self.event].map(code).fillna(len(following) - 1).to_numpy(dtype=np.int64)
        after = prefix_compose(following[events])[:, live.index(state)]
        before = np.concatenate(([live.index(state)], after[:-1]))
        names = np.array(live, dtype=object)
        rows = rows.assign(state=names[before], legal=legal[events, before], next_state=names[after])
        left = np.flatnonzero((before == initial) & (after != initial))
        since = int(rows[self.order].iloc[left[-1]]) if len(left) else since
        return rows, count, (str(names[after[-1]]), since, 0) if after[-1] != initial else None


def _run(df: DataFrame, processor: KeyedSteps, schema: str) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    mode = "None" if processor.ttl is None else "ProcessingTime"
    return df.groupBy(processor.key).transformWithStateInPandas(processor, schema, "Append", mode)


def stream_group_means(df: DataFrame, key: str, order: str, value: str, group_size: int = 2, forget_after: float | None = None) -> DataFrame:
    """Streaming :func:`rillet.operators.sequences.group_means`."""
    schema = f"`{key}` long, group_index long, last_{order} long, average long"
    return _run(df.select(key, order, value), GroupMeans(key, order, value, group_size, forget_after), schema)


def stream_segments(df: DataFrame, key: str, order: str, value: str, delimiter: int = 1, forget_after: float | None = None) -> DataFrame:
    """Streaming delimited segments per key; a constant key gives one buffer for the whole stream."""
    schema = f"`{key}` long, closing_{order} long, segment_text string, value_count long"
    return _run(df.select(key, order, value), Segments(key, order, value, delimiter, forget_after), schema)


def stream_automaton(
    df: DataFrame, key: str, order: str, event: str, automaton: Automaton = PROTOCOL_AUTOMATON, forget_after: float | None = None
) -> DataFrame:
    """Streaming :func:`rillet.operators.state_machine.run_automaton`."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return _run(df, Machine(key, order, event, automaton, forget_after), f"{columns}, state string, legal boolean, next_state string")


def unfinished_work(spark, checkpoint: str) -> DataFrame:
    """What a stopped job still holds, read from its checkpoint: one row per key with ``held`` and ``since``."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    return state.selectExpr("key.*", "value.held", "value.since")
