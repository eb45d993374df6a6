"""Trip fields: ids, durations and millisecond conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def from_millis(ms: Column) -> Column:
    """UTC timestamp of epoch milliseconds."""
    return F.timestamp_millis(ms)


def trip_duration_ms(start: Column, end: Column) -> Column:
    """End minus start in milliseconds; 0 for a single reading."""
    return F.unix_millis(end) - F.unix_millis(start)


def trip_id(device_id: Column, start_ms: Column) -> Column:
    """Deterministic trip id: 32 hex digits from the device and the trip's start.

    The same trip gets the same id in every run, so retried writes upsert the
    same row instead of adding a second one.
    """
    return F.md5(F.concat(device_id, F.lit("|"), start_ms.cast("string")))
