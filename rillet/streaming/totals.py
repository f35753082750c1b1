"""Totals of streaming queries over all their batches.

A query keeps only its latest progress reports, so sums over those are too low
for long runs.  This listener adds up each report as it comes.
"""

from __future__ import annotations

import time
from collections import Counter, defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class RunTotals(StreamingQueryListener):
    """Rows read, rows dropped as late, and observed counts, by query.

    Observed metrics are added up under ``name.column``.  Totals belong to the
    query and not to a run of it: they go on after a stop and restart in the
    same session.
    """

    def __init__(self) -> None:
        self.counts: dict[str, Counter] = defaultdict(Counter)
        self.ended: set[str] = set()

    @classmethod
    def start(cls, spark: SparkSession) -> RunTotals:
        """Listen to all queries that ``spark`` starts from now on."""
        totals = cls()
        spark.streams.addListener(totals)
        return totals

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        found = Counter(batches=1, read=sum(s.numInputRows for s in progress.sources))
        found["late"] = sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)
        for name, row in (progress.observedMetrics or {}).items():
            found.update({f"{name}.{column}": value or 0 for column, value in row.asDict().items()})
        self.counts[str(progress.id)] += found

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def of(self, query: StreamingQuery, patience: float = 60.0) -> Counter:
        """The totals of ``query``; for one that has stopped, after its last report has come in."""
        until = time.monotonic() + patience
        while not query.isActive and str(query.runId) not in self.ended and time.monotonic() < until:
            time.sleep(0.05)
        return self.counts[str(query.id)]
