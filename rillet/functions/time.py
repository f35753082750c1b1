"""Tumbling-window buckets.

Windows are epoch-aligned and half-open, ``[start, start + size)``.  Starts are
computed arithmetically (a floor to the window size), which is time-zone free
and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def window_start_ms(epoch_ms: Column, size_ms: int) -> Column:
    """Start, in epoch ms, of the window holding ``epoch_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(size_ms))


def window_start_ts(ts: Column, size_seconds: int) -> Column:
    """Start timestamp of the ``size_seconds`` window holding ``ts``."""
    us = F.unix_micros(ts)
    size = size_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def window_end_ts(ts: Column, size_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(window_start_ts(ts, size_seconds)) + F.lit(size_seconds * MICROS_PER_SECOND))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
