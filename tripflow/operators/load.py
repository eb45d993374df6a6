"""How many trips and vehicles are under way, hour by hour.

Trips are never copied into each hour that they cover.  They count where they start and where they end, and running
sums carry the level on: within a minute over its starts and ends, within an hour over its minutes, and over the
hours.  Only the last sum runs in one task; it has one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trip import from_millis, to_millis

MINUTE_MS, HOUR_MS = 60_000, 3_600_000


def _before(*order: str, within: tuple[str, ...] = ()):
    return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _highest(spans: DataFrame) -> DataFrame:
    """Per hour with a start or end: how far the level rises above that at the hour's beginning, at least 0."""
    # At one instant starts come first, since a trip covers the instant of its end.
    change = F.explode(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("by")), F.struct(F.col("e").alias("at"), F.lit(-1).alias("by"))))
    changes = spans.select(change.alias("c")).select("c.*").withColumn("minute", F.floor(F.col("at") / MINUTE_MS))
    within = Window.partitionBy("minute").orderBy("at", F.desc("by"))
    level = F.sum("by").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minutes = changes.withColumn("level", level).groupBy("minute").agg(F.max("level").alias("top"), F.sum("by").alias("net"))
    minutes = minutes.withColumn("hour", F.floor(F.col("minute") * MINUTE_MS / HOUR_MS))
    carried = F.coalesce(F.sum("net").over(_before("minute", within=("hour",))), F.lit(0))
    return minutes.withColumn("top", carried + F.col("top")).groupBy("hour").agg(F.greatest(F.max("top"), F.lit(0)).alias("rise"))


def _device_hours(spans: DataFrame) -> DataFrame:
    """Per hour: devices whose stretch of hours with trips starts there (``came``) or ends there (``left``)."""
    hours = spans.groupBy("device_id", "first").agg(F.max("last").alias("last"))
    reached = F.max("last").over(_before("first", within=("device_id",)))
    opens = F.when(reached.isNull() | (F.col("first") > reached), 1).otherwise(0)
    in_time = Window.partitionBy("device_id").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretch = hours.withColumn("opens", opens).withColumn("n", F.sum("opens").over(in_time))
    merged = stretch.groupBy("device_id", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ends = F.explode(F.array(F.struct(F.col("first").alias("hour"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                             F.struct(F.col("last").alias("hour"), F.lit(0).alias("came"), F.lit(1).alias("left"))))
    return merged.select(ends.alias("x")).select("x.*").groupBy("hour").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))


def fleet_load(trips: DataFrame) -> DataFrame:
    """Per UTC hour with an instant covered by a trip: trips, devices, peak and busy_ms.

    A trip covers every instant from ``start_time`` to ``end_time``, both included; one that ends before it starts
    covers none.  ``peak`` is the greatest number of trips at one instant, ``busy_ms`` the time all trips spent
    within the hour.
    """
    spans = trips.select("device_id", to_millis(F.col("start_time")).alias("s"), to_millis(F.col("end_time")).alias("e")).where("e >= s")
    spans = spans.withColumns({"first": F.floor(F.col("s") / HOUR_MS), "last": F.floor(F.col("e") / HOUR_MS)})
    same = F.col("first") == F.col("last")
    row = lambda hour, starts, ends, ms: F.struct(
        hour.alias("hour"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"), ms.alias("part_ms")
    )
    rest = (F.col("first") + 1) * HOUR_MS - F.col("s")
    parts = F.when(same, F.array(row(F.col("first"), 1, 0, F.col("e") - F.col("s")))).otherwise(
        F.array(row(F.col("first"), 1, 0, rest), row(F.col("last"), 0, 1, F.col("e") - F.col("last") * HOUR_MS))
    )
    # ``ends`` counts only trips that came over from an earlier hour, ``over`` those that go on to a later one.
    sums = spans.select(F.explode(parts).alias("p"), (~same).cast("int").alias("goes")).select(
        "p.*", (F.col("p.starts") * F.col("goes")).alias("over")
    )
    hours = sums.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("starts", "ends", "over", "part_ms")])
    hours = hours.join(_highest(spans), "hour", "left").join(_device_hours(spans), "hour", "left").na.fill(0)
    before = _before("hour")
    held = F.coalesce(F.sum(F.col("over") - F.col("ends")).over(before), F.lit(0))
    devices = F.coalesce(F.sum(F.col("came") - F.col("left")).over(before), F.lit(0))
    levels = hours.withColumns({"held": held, "had": devices, "next": F.lead("hour").over(Window.orderBy("hour"))})
    busy = F.struct(
        F.col("hour"),
        (F.col("held") + F.col("starts")).alias("trips"),
        (F.col("had") + F.col("came")).alias("devices"),
        (F.col("held") + F.col("rise")).alias("peak"),
        ((F.col("held") - F.col("ends")) * HOUR_MS + F.col("part_ms")).alias("busy_ms"),
    )
    # Hours in which nothing starts or ends, while trips go on.
    going, had = F.col("held") + F.col("over") - F.col("ends"), F.col("had") + F.col("came") - F.col("left")
    quiet = F.when(
        (going > 0) & (F.col("next") > F.col("hour") + 1),
        F.transform(
            F.sequence(F.col("hour") + 1, F.col("next") - 1),
            lambda h: F.struct(h.alias("hour"), going.alias("trips"), had.alias("devices"), going.alias("peak"), (going * HOUR_MS).alias("busy_ms")),
        ),
    )
    rows = levels.select(F.inline(F.concat(F.array(busy), F.coalesce(quiet, F.array().cast("array<struct<hour:bigint,trips:bigint,devices:bigint,peak:bigint,busy_ms:bigint>>")))))
    return rows.select(from_millis(F.col("hour") * HOUR_MS).alias("hour"), "trips", "devices", "peak", "busy_ms")
