"""The trips table kept period by period equals the trips of all readings so far."""

import random

from pyspark.sql import functions as F

from tripflow.operators.trip_store import DAY_MS, TripStore
from tripflow.operators.trips import sessionize

MINUTE = 60_000


def _readings(spark, rows):
    """Made-up readings (device, event minute, speed, arrival minute)."""
    frame = spark.createDataFrame(rows, "device_id string, e long, speed double, a long")
    at = lambda name: F.timestamp_millis(F.col(name) * MINUTE)
    return frame.select("device_id", at("e").alias("event_time"), "speed", at("a").alias("arrival_time"))


def _rows(trips):
    return sorted(tuple(r) for r in trips.drop("speed_avg").collect()), [round(r[0], 9) for r in trips.orderBy("device_id", "start_time").select("speed_avg").collect()]


def test_late_readings_extend_join_and_open_trips(spark, tmp_path):
    day = DAY_MS // MINUTE
    rng = random.Random(3)
    first = [("a", 10, 5.0, 11), ("a", 12, 6.0, 13), ("a", 16, 7.0, 17), ("b", day - 1, 1.0, day - 1), ("b", 5, 2.0, 6)]
    # Joins the two trips of "a", repeats one of its readings, crosses midnight for "b" and opens a trip between two.
    second = [("a", 14, 9.0, day + 5), ("a", 10, 1.0, day + 6), ("b", day + 1, 3.0, day + 2), ("b", 40, 4.0, day + 3)]
    third = [(rng.choice("abc"), rng.randrange(2 * day) // 3, float(rng.randrange(90)), 2 * day + i) for i in range(1500)]
    store, so_far = TripStore(spark, str(tmp_path / "s")), []
    for period, rows in enumerate((first, second, third)):
        so_far += rows
        assert store.add(_readings(spark, rows), period)
        assert _rows(store.trips()) == _rows(sessionize(_readings(spark, so_far), dedup=True))
    before = store.table.version()
    assert not TripStore(spark, str(tmp_path / "s")).add(_readings(spark, third), 2)
    assert store.table.version() == before


def test_a_period_rewrites_only_the_trips_it_touches(spark, tmp_path):
    store = TripStore(spark, str(tmp_path / "s"))
    store.add(_readings(spark, [("d", 10 * i, 1.0, 10 * i) for i in range(50)]), 0)
    store.add(_readings(spark, [("d", 101, 1.0, 2000)]), 1)
    written = spark.read.parquet(f"{tmp_path}/s/trips/data").where(F.col("c") == store.table.version())
    assert [r.num_events for r in written.collect()] == [2]
    assert store.trips().count() == 50


def test_periods_without_readings(spark, tmp_path):
    store = TripStore(spark, str(tmp_path / "s"))
    none = _readings(spark, [("d", 1, 1.0, 1)]).where("false")
    store.add(none, 0)
    assert store.trips().count() == 0
    store.add(_readings(spark, [("d", 1, 1.0, 1)]), 1)
    store.add(none, 2)
    assert store.trips().count() == 1
