"""Readings by device and day: mileage, and an archive of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trip import to_millis
from tripflow.operators.trips import DEFAULT_BUCKET_MS, DEFAULT_GAP_MS

HOUR_MS = 3_600_000
_LEG = ["distance_km", "moving_ms", "standing_ms"]


def _leg(t0: Column, v0: Column, t1: Column, v1: Column, gap_ms: int) -> dict[str, Column]:
    """Distance and times between two readings; all 0 if they are not of one trip."""
    took = F.when(t1 - t0 <= gap_ms, t1 - t0).otherwise(0)
    took, stands = F.coalesce(took, F.lit(0)), F.coalesce((v0 == 0) & (v1 == 0), F.lit(False))
    km = F.coalesce((v0 + v1) / 2 * took / HOUR_MS, F.lit(0.0))
    return dict(zip(_LEG, (km, F.when(stands, 0).otherwise(took), F.when(stands, took).otherwise(0))))


def daily_mileage(readings: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per device and UTC day: distance driven, and time moved and stood within trips.

    ``readings`` hold no repeats.  A leg joins two neighbouring readings no more than the gap apart and counts on the
    day of the earlier one; its distance is the mean of their speeds in km/h times its length.  Legs are summed within
    hours, so that a busy device is shared by many tasks; only the legs from one hour to the next need the device's
    hours in order.
    """
    if gap_ms > DEFAULT_BUCKET_MS:
        raise ValueError("the gap must not exceed an hour")
    t = to_millis(F.col("event_time"))
    sliced = readings.select("device_id", t.alias("t"), F.col("speed").alias("v"), F.floor(t / HOUR_MS).alias("hour"))
    within = Window.partitionBy("device_id", "hour").orderBy("t")
    legs = sliced.withColumns({"t0": F.lag("t").over(within), "v0": F.lag("v").over(within)})
    legs = legs.withColumns(_leg(F.col("t0"), F.col("v0"), F.col("t"), F.col("v"), gap_ms))
    point = F.struct("t", "v")
    hours = legs.groupBy("device_id", "hour").agg(*[F.sum(c).alias(c) for c in _LEG], F.min(point).alias("a"), F.max(point).alias("z"))
    following = F.lead("a").over(Window.partitionBy("device_id").orderBy("hour"))
    across = _leg(F.col("z.t"), F.col("z.v"), F.col("next.t"), F.col("next.v"), gap_ms)
    hours = hours.withColumn("next", following).withColumns({c: F.col(c) + across[c] for c in _LEG})
    day = F.to_date(F.timestamp_millis(F.col("hour") * HOUR_MS)).alias("day")
    return hours.groupBy("device_id", day).agg(*[F.sum(c).alias(c) for c in _LEG])


def device_days(readings: DataFrame) -> DataFrame:
    """Each device's readings of a UTC day as one list of (event_time, speed, source) in time order."""
    entry = F.struct("event_time", "speed", "source")
    lists = readings.groupBy("device_id", F.to_date("event_time").alias("day")).agg(F.array_sort(F.collect_list(entry)).alias("readings"))
    return lists.select("device_id", "day", F.size("readings").cast("long").alias("n"), "readings")


def archive_days(readings: DataFrame, path: str) -> None:
    """Write the days that ``readings`` touch into the archive at ``path``; other days' files stay as they are.

    ``readings`` must hold all readings of their days.
    """
    days = device_days(readings).hint("rebalance", "day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
