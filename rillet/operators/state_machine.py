"""Deterministic finite automata run per key over an event order.

The state after an event depends on the key's whole history, so a window
function cannot compute it.  But a transition is a function from states to
states, and composing such functions is associative, so a key's history can be
replayed in parallel pieces:

1. cut each key's events into order buckets; per (key, bucket) compute the
   bucket's composed transition function (a vector with one entry per state);
2. per key, chain the bucket functions in order from the initial state: the
   state each bucket starts in (a table of one row per key and bucket);
3. per (key, bucket), replay the bucket from that state.

Steps 1 and 3 compose transitions with a vectorised doubling scan in numpy,
so Python does O(n log n) array work per bucket and no per-event loop; step 2
runs in the JVM over the small bucket table.  No task holds more than one
bucket of one key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import BUCKET, OrderBuckets


@dataclass(frozen=True)
class Automaton:
    """States, an initial state, legal transitions and states that reset.

    ``transitions`` maps ``(state, event)`` to the next state.  An event with
    no transition from the current state is illegal and leaves the state
    unchanged.  Entering a state listed in ``resets_to_initial`` puts the key
    back at the initial state at once.
    """

    states: tuple[str, ...]
    initial: str
    transitions: dict[tuple[str, str], str]
    resets_to_initial: tuple[str, ...] = field(default_factory=tuple)

    def tables(self):
        """Encoded tables: event codes, next-state matrix and legality matrix.

        Row ``e`` of ``nxt`` maps each state index to its successor under event
        code ``e``; the last code stands for every unknown event.
        """
        events = sorted({e for (_, e) in self.transitions})
        code = {e: i for i, e in enumerate(events)}
        live = [s for s in self.states if s not in self.resets_to_initial]
        index = {s: i for i, s in enumerate(live)}
        n_events = len(events) + 1
        nxt = np.tile(np.arange(len(live), dtype=np.int64), (n_events, 1))
        legal = np.zeros((n_events, len(live)), dtype=bool)
        for (s, e), t in self.transitions.items():
            if s not in index:
                continue
            target = self.initial if t in self.resets_to_initial else t
            nxt[code[e], index[s]] = index[target]
            legal[code[e], index[s]] = True
        return code, live, nxt, legal


# The protocol automaton: events 'a'..'g'; 'f' and anything else is never legal.
#   Initial: a -> W, c -> X
#   W:       b -> Y
#   X:       b -> Y, d -> Z
#   Y:       e -> Z
#   Z:       g -> Terminal (which resets the address to Initial)
PROTOCOL_AUTOMATON = Automaton(
    states=("Initial", "W", "X", "Y", "Z", "Terminal"),
    initial="Initial",
    transitions={
        ("Initial", "a"): "W",
        ("Initial", "c"): "X",
        ("W", "b"): "Y",
        ("X", "b"): "Y",
        ("X", "d"): "Z",
        ("Y", "e"): "Z",
        ("Z", "g"): "Terminal",
    },
    resets_to_initial=("Terminal",),
)


def prefix_compose(step: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of transition vectors.

    ``step[i][s]`` is the state after event ``i`` from state ``s``; the result
    ``p[i][s]`` is the state after events ``0..i`` from ``s``.
    """
    p = step.copy()
    d = 1
    n = p.shape[0]
    while d < n:
        p[d:] = np.take_along_axis(p[d:], p[:-d], axis=1)
        d *= 2
    return p


def _segmented_compose(step: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of transition vectors within segments.

    ``start[i]`` is the index of the first row of row ``i``'s segment; the
    result ``p[i][s]`` is the state after the segment's rows up to ``i`` from
    ``s``.  A doubling scan: ceil(log2(longest segment)) vectorised rounds.
    """
    p = step.copy()
    n = len(p)
    idx = np.arange(n)
    longest = int((idx - start).max()) + 1 if n else 0
    d = 1
    while d < longest:
        rows = idx[idx - d >= start]
        prev = p[rows - d]
        p[rows] = np.take_along_axis(p[rows], prev, axis=1)
        d *= 2
    return p


def _segments(frame: pd.DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row-is-first-of-group flags and each row's group start, for a frame
    sorted by ``cols`` (group columns must be non-null)."""
    values = frame[cols]
    first = values.ne(values.shift()).any(axis=1).to_numpy()
    first[0] = True
    idx = np.arange(len(frame))
    start = np.maximum.accumulate(np.where(first, idx, 0))
    return first, start


def run_automaton(
    events: DataFrame,
    keys: list[str],
    order: str,
    event: str,
    buckets: OrderBuckets,
    automaton: Automaton = PROTOCOL_AUTOMATON,
) -> DataFrame:
    """Replay ``automaton`` per key over ``events`` in ``order``.

    Returns every input row with ``state`` (the state the event met),
    ``legal`` and ``next_state`` (the state after it, which is the met state
    for an illegal event and the initial state after a reset).  Keys must be
    non-null.

    Pass 1 composes each (key, bucket) into its transition vector.  Pass 2
    chains the vectors of a key's buckets with a doubling scan in the JVM:
    round j composes each bucket's prefix with the one 2^j buckets earlier, so
    ceil(log2(buckets)) rounds of ``lag`` over the small bucket table give
    every bucket's entry state.  Pass 3 replays each bucket from its entry
    state.  Passes 1 and 3 hash-partition on (key, bucket), sort within
    partitions and process whole Arrow batches with a segmented numpy scan
    (``mapInPandas``), so Python work is per batch, not per group or event.
    Entry states reach pass 3 as marker rows unioned with the events rather
    than through a join: a repartition above a join can be folded into the
    join's shuffle, which adaptive execution may then read locally, splitting
    groups.
    """
    code, live, nxt, legal = automaton.tables()
    unknown = nxt.shape[0] - 1
    initial = live.index(automaton.initial)
    live_arr = np.array(live, dtype=object)
    group = [*keys, BUCKET]

    staged = events.withColumn(BUCKET, buckets.bucket())
    out_fields = [f for f in staged.schema.fields]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    out_schema += ", state string, legal boolean, next_state string"
    names = [f.name for f in out_fields]

    def codes_of(frame: pd.DataFrame) -> np.ndarray:
        return frame[event].map(code).fillna(unknown).to_numpy(dtype=np.int64)

    def replay(batches):
        # Rows arrive sorted by (key, bucket, marker first, order).  A marker
        # row carries its bucket's entry state and acts as an identity event;
        # a group continuing from the previous Arrow batch starts from the
        # state carried over.
        carry_key, carry_state = None, None
        for frame in batches:
            if frame.empty:
                continue
            frame = frame.reset_index(drop=True)
            first, start = _segments(frame, group)
            marker = frame["_marker"].to_numpy(dtype=bool)
            start_state = np.where(marker, frame["_entry"].fillna(initial).to_numpy(dtype=np.int64), initial)
            if carry_key is not None and not marker[0] and tuple(frame.loc[0, group]) == carry_key:
                start_state[0] = carry_state
            c = codes_of(frame)
            c[marker] = unknown
            p = _segmented_compose(nxt[c], start)
            s0 = start_state[start]
            after = p[np.arange(len(frame)), s0]
            before = np.where(first, s0, np.concatenate(([0], after[:-1])))
            frame["state"] = live_arr[before]
            frame["legal"] = legal[c, before]
            frame["next_state"] = live_arr[after]
            carry_key, carry_state = tuple(frame.loc[len(frame) - 1, group]), int(after[-1])
            yield frame.loc[~marker, names + ["state", "legal", "next_state"]]

    def sorted_by_group(df: DataFrame, *first: Column) -> DataFrame:
        # the repartition sits on a scan or a union, never on a join whose
        # shuffle adaptive execution could replace with a local read
        return df.repartition(*group).sortWithinPartitions(*group, *first, order)

    events_rows = staged.withColumn("_marker", F.lit(False)).withColumn("_entry", F.lit(None).cast("int"))

    span = buckets.span_buckets()
    if span is None:
        row = staged.agg(F.min(BUCKET), F.max(BUCKET)).first()
        span = 1 if row[0] is None else int(row[1]) - int(row[0]) + 1
    if span == 1:
        # one bucket: every key starts from the initial state
        ready = sorted_by_group(events_rows, F.col("_marker").desc())
        return ready.mapInPandas(replay, out_schema).drop(BUCKET)

    key_types = {f.name: f.dataType.simpleString() for f in out_fields}
    fn_schema = ", ".join([*(f"`{k}` {key_types[k]}" for k in group), "_fn array<int>"])

    def fold(batches):
        carry_key, carry_fn = None, None
        for frame in batches:
            if frame.empty:
                continue
            frame = frame.reset_index(drop=True)
            first, start = _segments(frame, group)
            vec = nxt[codes_of(frame)]
            head = tuple(frame.loc[0, group])
            if carry_key is not None and head == carry_key:
                vec[0] = vec[0][carry_fn]
            elif carry_key is not None:
                yield pd.DataFrame([[*carry_key, carry_fn.tolist()]], columns=[*group, "_fn"])
            p = _segmented_compose(vec, start)
            last = np.concatenate((first[1:], [True]))
            done = np.flatnonzero(last)[:-1]
            if len(done):
                out = frame.loc[done, group].copy()
                out["_fn"] = [row.tolist() for row in p[done]]
                yield out
            carry_key, carry_fn = tuple(frame.loc[len(frame) - 1, group]), p[-1]
        if carry_key is not None:
            yield pd.DataFrame([[*carry_key, carry_fn.tolist()]], columns=[*group, "_fn"])

    prefix = sorted_by_group(staged.select(*group, order, event)).mapInPandas(fold, fn_schema)

    rounds = max(0, (span - 1).bit_length())
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    for j in range(rounds):
        earlier = F.lag("_fn", 1 << j).over(by_bucket)
        prefix = prefix.withColumn(
            "_fn", F.when(earlier.isNull(), F.col("_fn")).otherwise(F.transform(earlier, lambda st: F.element_at(F.col("_fn"), st + 1)))
        )
    entries = prefix.select(*group, F.element_at(F.lag("_fn", 1).over(by_bucket), initial + 1).alias("_entry"))
    markers = entries.select(
        *group,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in out_fields if f.name not in group],
        F.lit(True).alias("_marker"),
        "_entry",
    )
    ready = sorted_by_group(events_rows.unionByName(markers), F.col("_marker").desc())
    return ready.mapInPandas(replay, out_schema).drop(BUCKET)
