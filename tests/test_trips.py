"""Gap trips against a brute-force fold, including a busy device and slice edges."""

import random

import pandas as pd
from pyspark.sql import functions as F

from tripflow.operators.trips import merge_summaries, overspeed_trips, sessionize

GAP = 120_000


def brute_force(rows, gap=GAP):
    """Sort each device's readings and cut where the silence exceeds the gap."""
    best = {}
    for dev, t, spd, arr in rows:
        k = (dev, t)
        if k not in best or (arr, spd) < (best[k][1], best[k][0]):
            best[k] = (spd, arr)
    by_dev = {}
    for (dev, t), (spd, _) in best.items():
        by_dev.setdefault(dev, []).append((t, spd))
    out = []
    for dev, items in by_dev.items():
        items.sort()
        cur = None
        for t, spd in items:
            if cur is None or t - cur["end"] > gap:
                if cur:
                    out.append(cur)
                cur = {"device_id": dev, "start": t, "end": t, "n": 0, "sum": 0.0, "max": spd, "min": spd}
            cur["end"] = t
            cur["n"] += 1
            cur["sum"] += spd
            cur["max"] = max(cur["max"], spd)
            cur["min"] = min(cur["min"], spd)
        out.append(cur)
    return out


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    base = 1_700_000_000_000
    # A busy device with dense readings across many hour slices, exact-gap steps
    # and repeats; plus a few sparse devices.
    t = base
    for _ in range(3000):
        t += rnd.choice([1_000, 30_000, GAP, GAP + 1, 3_600_000])
        rows.append(("hot", t, float(rnd.randint(0, 200)), t + rnd.randint(0, 5000)))
        if rnd.random() < 0.05:
            rows.append(("hot", t, float(rnd.randint(0, 200)), t + rnd.randint(0, 5000)))
    for d in range(20):
        t = base
        for _ in range(50):
            t += rnd.choice([10_000, GAP, 10 * GAP])
            rows.append((f"d{d}", t, float(rnd.random() * 100), t))
    # Readings exactly on a slice boundary and one gap apart across it.
    edge = (base // 3_600_000 + 500) * 3_600_000
    rows += [("edge", edge - GAP, 1.0, edge), ("edge", edge, 2.0, edge), ("edge", edge + GAP + 1, 3.0, edge)]
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "device_id string, t long, speed double, a long")
    return df.select(
        "device_id", F.timestamp_millis("t").alias("event_time"), "speed", F.timestamp_millis("a").alias("arrival_time")
    )


def test_sessionize_matches_brute_force(spark):
    rows = _rows()
    got = sessionize(_frame(spark, rows), GAP, dedup=True).toPandas()
    want = pd.DataFrame(brute_force(rows))
    assert len(got) == len(want)
    got["start"] = (got["start_time"] - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)
    g = got.set_index(["device_id", "start"]).sort_index()
    w = want.set_index(["device_id", "start"]).sort_index()
    assert (g["num_events"].values == w["n"].values).all()
    assert (g["duration_ms"].values == (w["end"] - w.index.get_level_values(1)).values).all()
    assert (abs(g["speed_avg"].values - (w["sum"] / w["n"]).values) < 1e-9).all()
    assert (g["speed_max"].values == w["max"].values).all()
    assert g["trip_id"].is_unique


def test_small_buckets_give_same_trips(spark):
    rows = _rows(3)
    df = _frame(spark, rows)
    a = sessionize(df, GAP, dedup=True).orderBy("trip_id").collect()
    b = sessionize(df, GAP, dedup=True, bucket_ms=GAP + 1).orderBy("trip_id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        # Sums of doubles may differ in the last bit when slices change.
        assert abs(x.speed_avg - y.speed_avg) <= 1e-9 * max(1.0, abs(y.speed_avg))
        assert x.asDict() | {"speed_avg": 0} == y.asDict() | {"speed_avg": 0}


def test_overspeed_counts_readings_over_limit(spark):
    rows = [("1", 0, 100.0, 0), ("1", 1000, 180.0, 0), ("1", 2000, 190.0, 0), ("5", 0, 300.0, 0), ("2", 0, 50.0, 0)]
    got = overspeed_trips(_frame(spark, rows)).collect()
    assert [(r.device_id, r.over_limit, r.num_events) for r in got] == [("1", 2, 3)]


def test_merge_summaries_is_order_free(spark):
    rows = [
        ("t1", 2, "b", 3, 30.0, 20.0, 5.0, 100, 200),
        ("t1", 1, "a", 1, 7.0, 7.0, 7.0, 50, 50),
        ("t1", 1, "a", 1, 7.0, 7.0, 7.0, 50, 50),
        ("t2", 5, "c", 2, 4.0, 3.0, 1.0, 10, 20),
    ]
    cols = "trip_id string, batch_id long, device_id string, num_events long, speed_sum double, speed_max double, speed_min double, start_ms long, end_ms long"
    df = spark.createDataFrame(rows, cols)
    once = {r.trip_id: r for r in merge_summaries(df).collect()}
    assert once["t1"].num_events == 4 and once["t1"].device_id == "a" and once["t1"].start_ms == 50
    part = merge_summaries(df.where("batch_id = 1")).withColumn("batch_id", F.lit(1).cast("long"))
    again = {r.trip_id: r for r in merge_summaries(part.unionByName(df.where("batch_id <> 1"))).collect()}
    assert again == once
