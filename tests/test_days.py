"""Mileage, day archive and drive reconciliation against plain versions."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tripflow.operators.days import archive_days, daily_mileage
from tripflow.operators.trips import with_trip_start

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
GAP = 2 * MINUTE


def _made_up(seed=1, n=3000):
    """Made-up readings (device, ms, speed, source) without repeats, near hour and day edges too."""
    rng, rows = random.Random(seed), {}
    for device in ("a", "A", "b"):
        t = DAY - HOUR
        while len(rows) < n * (ord(device) % 3 + 1) / 3:
            t += rng.choice([1, 900, 30_000, GAP, GAP, GAP + 1, 20 * MINUTE])
            rows[device, t] = (device, t, float(rng.choice([0, 0, 0, 55, 90.5])), "topic")
    return sorted(rows.values())


def _frame(spark, rows):
    frame = spark.createDataFrame(rows, "device_id string, ms long, speed double, source string")
    return frame.select("device_id", F.timestamp_millis("ms").alias("event_time"), "speed", "source")


def _drives(rows):
    """Start of the gap trip of each (device, ms)."""
    start, last = {}, {}
    for device, ms, *_ in sorted(rows):
        before = last.get(device)
        start[device, ms] = ms if before is None or ms - before > GAP else start[device, before]
        last[device] = ms
    return start


def test_trip_of_each_reading(spark):
    rows = _made_up()
    got = with_trip_start(_frame(spark, rows)).select("device_id", F.unix_millis("event_time"), "trip_ms").collect()
    assert {(r[0], r[1]): r[2] for r in got} == _drives(rows) and len(got) == len(rows)


def test_mileage_equals_a_walk_over_the_readings(spark):
    rows = _made_up()
    expected = {(d, t // DAY): [0.0, 0, 0] for d, t, *_ in rows}
    for (d0, t0, v0, _), (d1, t1, v1, _) in zip(rows, rows[1:]):
        if d0 == d1 and t1 - t0 <= GAP:
            day = expected[d0, t0 // DAY]
            day[0] += (v0 + v1) / 2 * (t1 - t0) / HOUR
            day[2 if v0 == v1 == 0 else 1] += t1 - t0
    got = daily_mileage(_frame(spark, rows)).collect()
    days = {(r.device_id, (r.day - dt.date(1970, 1, 1)).days): r for r in got}
    assert days.keys() == expected.keys()
    for key, (km, moving, standing) in expected.items():
        assert (days[key].moving_ms, days[key].standing_ms) == (moving, standing)
        assert abs(days[key].distance_km - km) < 1e-6


def test_redoing_a_day_leaves_the_others(spark, tmp_path):
    rows, path = _made_up(), str(tmp_path / "days")
    readings = _frame(spark, rows)
    archive_days(readings, path)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}
    before, whole = files(), sorted(spark.read.parquet(path).collect())
    assert sum(r.n for r in whole) == len(rows)
    assert all([e.event_time for e in r.readings] == sorted({e.event_time for e in r.readings}) for r in whole)
    day = whole[0].day
    archive_days(readings.where(F.to_date("event_time") == F.lit(day)), path)
    kept = before & files()
    assert kept and kept != before
    assert sorted(spark.read.parquet(path).collect()) == whole
