"""Versions of trips, erased devices and repaired trips against plain versions."""

import datetime as dt
import random

import pytest

from tripflow.operators.erase import device_rows
from tripflow.operators.history import as_of, trip_versions, without_replaced
from tripflow.operators.trips import sessionize
from tripflow.plans import reports, trips
from tripflow.schemas import CHANGELOG, CHANGELOG_COLUMNS

T = dt.datetime(2026, 3, 2)


def _report(trip, n, expired, batch, speed=1.0):
    return (trip, "d", 0, n, expired, speed, 1.0, 1.0, T, T, "FINISHED" if expired else "RUNNING", batch)


def test_versions_replay_the_upserts(spark):
    rng = random.Random(2)
    # Made-up reports, one for each trip and batch; the tables share some of those.
    every = [_report(t, rng.randrange(1, 6), rng.random() < 0.3, b) for t in "abcdef" for b in range(12) if rng.random() < 0.7]
    index = [next(r for r in every if r[0] == t) for t in "abc"]
    index[1] = _report("b", 3, False, 7, 9.0)
    frame = lambda rows: spark.createDataFrame(rows, CHANGELOG)
    versions = trip_versions(frame(index), frame(every + every[:5])).cache()
    current, expected = {r[0]: r for r in index}, {-1: sorted(index)}
    for batch in range(12):
        for r in (r for r in every if r[-1] == batch):
            if r[0] not in current or (r[3], r[4], r[-1]) >= tuple(current[r[0]][i] for i in (3, 4, 11)):
                current[r[0]] = r
        expected[batch] = sorted(current.values())
    for batch, rows in expected.items():
        assert sorted(map(tuple, as_of(versions, batch).collect())) == rows
    kept = without_replaced(versions, 6)
    assert kept.count() < versions.count()
    assert sorted(map(tuple, as_of(kept, 6).collect())) == expected[6]
    assert sorted(map(tuple, versions.where("replaced_by IS NULL").select(*CHANGELOG_COLUMNS).collect())) == expected[11]


def test_all_rows_of_a_device(spark):
    lines = ["7;x;1", " 7\r;x", "7", "﻿ 7 ;", "77;x", ";7", "é;1", None]
    payloads = [(None if v is None else v.encode(), b"k") for v in lines] + [(b"7\xff;x", b"k"), (None, b"7"), (b"8;", b" 7")]
    table = spark.createDataFrame(payloads, "value binary, key binary")
    hits = lambda serials: [r[0] for r in table.select(device_rows(table, serials)).collect()]
    assert hits(["7"]) == [True, True, True, True, False, False, False, False, False, True, False]
    assert hits(["é", "9"]) == [v == "é;1" for v in lines] + [False] * 3
    with pytest.raises(ValueError):
        device_rows(table.select("value").withColumnRenamed("value", "x"), ["7"])


def test_erased_tables(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "kept")
    first = {r.table_name: (r.erased, r.kept) for r in reports.erase_devices(spark, base, out=out).collect()}
    assert len(first) == 6 and first["telemetry_log"][0] > 0
    for name, (erased, kept) in first.items():
        assert erased + kept == spark.read.parquet(f"{base}/{name}.parquet").count()
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == kept
    again = reports.erase_devices(spark, out, out=str(tmp_path / "again")).collect()
    assert all(r.erased == 0 for r in again)


def test_repaired_table_has_the_trips_of_all_readings(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    columns = ["device_id", "start_time", "end_time", "num_events", "speed_max"]
    repaired = trips.repair_live_trips(spark, base).cache()
    rows = lambda frame: sorted(map(tuple, frame.select(*columns).collect()))
    assert rows(repaired) == rows(trips.sessionize_trips(spark, base))
    assert repaired.select("trip_id").distinct().count() == repaired.count() > repaired.where("live_start IS NULL").count()
