"""Hourly fleet load against a count over every instant that matters."""

import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators.load import HOUR_MS, fleet_load


def _expected(trips):
    spans = [(d, s, e) for d, s, e in trips if e >= s]
    out = []
    for hour in range(min(s for _, s, _ in spans) // HOUR_MS, max(e for *_, e in spans) // HOUR_MS + 1):
        lo, hi = hour * HOUR_MS, (hour + 1) * HOUR_MS
        here = [(d, s, e) for d, s, e in spans if s < hi and e >= lo]
        if here:
            instants = {lo, *[s for _, s, _ in here if s >= lo]}
            peak = max(sum(s <= t <= e for _, s, e in here) for t in instants)
            out.append((lo, len(here), len({d for d, *_ in here}), peak, sum(min(e, hi) - max(s, lo) for _, s, e in here)))
    return out


def _actual(spark, trips):
    rows = spark.createDataFrame(trips, "device_id string, s long, e long")
    load = fleet_load(rows.select("device_id", F.timestamp_millis("s").alias("start_time"), F.timestamp_millis("e").alias("end_time")))
    return [tuple(r) for r in load.select(F.unix_millis("hour"), "trips", "devices", "peak", "busy_ms").orderBy("hour").collect()]


EDGES = [
    [("a", 0, 5 * HOUR_MS), ("b", 5 * HOUR_MS, 5 * HOUR_MS), ("a", 9 * HOUR_MS, 9 * HOUR_MS + 1)],  # on the hour
    [("a", 10, 20), ("b", 20, 30), ("c", 21, 22), ("c", 40, 35)],  # touching, and one that ends before it starts
    [("a", 0, 100 * HOUR_MS), ("a ", 3, 4)],
]
RNG = random.Random(5)
MIXED = [(RNG.choice("abcde"), s, s + RNG.choice([0, 1, 50_000, 999_999, 7 * HOUR_MS, 30 * HOUR_MS])) for s in (RNG.randrange(60 * HOUR_MS) // 1000 * 1000 for _ in range(300))]


@pytest.mark.parametrize("trips", [*EDGES, MIXED])
def test_load_equals_a_count(spark, trips):
    assert _actual(spark, trips) == _expected(trips)


def test_no_trips(spark):
    assert _actual(spark, [("a", 2, 1)]) == []
