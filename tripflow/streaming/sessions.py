"""Gap trips on a stream, emitted once the watermark has passed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip import from_millis, to_millis, trip_id
from tripflow.streaming.tracker import HOUR_MS, NO_MARK, Clock


def drop_late(readings: DataFrame, hours: list[tuple[int, int | None]], delay_ms: int = 120_000) -> DataFrame:
    """Readings that a replay of one batch per arrival hour keeps, however many hours a micro-batch has.

    ``hours`` are as for ``Clock.of``; there is one row for each, so their table is small.
    """
    clock = Clock.of(hours, delay_ms)
    marks = [(int(h), int(m)) for h, m in zip(clock.hours, [NO_MARK, *clock.marks])]
    table = readings.sparkSession.createDataFrame(marks, "_hour LONG, _mark LONG")
    hour = F.floor(F.unix_millis("arrival_time") / HOUR_MS) * HOUR_MS
    joined = readings.join(F.broadcast(table), hour == F.col("_hour"))
    return joined.where(F.unix_millis("event_time") > F.col("_mark")).drop("_hour", "_mark")


def sessionize_stream(readings: DataFrame, gap: str = "2 minutes", delay: str = "2 minutes") -> DataFrame:
    """Append-mode gap trips of a reading stream.

    Two chained stateful aggregations.  The first keeps one reading per
    (device_id, event_time): the earliest arrival, then the lowest speed; it
    releases the pair once the watermark passes its time, so later repeats can
    no longer change it.  The second groups the released readings into
    session windows and emits a trip when its end plus the gap is at or
    before the watermark.  Late readings are dropped by the first operator.
    """
    staged = readings.select("device_id", "event_time", "speed", "arrival_time").withWatermark("event_time", delay)
    first = staged.groupBy("device_id", "event_time").agg(
        F.min(F.struct(F.col("arrival_time").alias("a"), F.col("speed").alias("s"))).alias("_k")
    )
    kept = first.select("device_id", "event_time", F.col("_k.s").alias("speed"))
    trips = kept.groupBy("device_id", F.session_window("event_time", gap).alias("_w")).agg(
        F.count(F.lit(1)).alias("num_events"),
        F.sum("speed").alias("_sum"),
        F.max("speed").alias("speed_max"),
        F.min("speed").alias("speed_min"),
        F.min(to_millis(F.col("event_time"))).alias("_s"),
        F.max(to_millis(F.col("event_time"))).alias("_e"),
    )
    return trips.select(
        trip_id(F.col("device_id"), F.col("_s")).alias("trip_id"),
        "device_id",
        (F.col("_e") - F.col("_s")).alias("duration_ms"),
        F.col("num_events").cast("long").alias("num_events"),
        "speed_max",
        "speed_min",
        (F.col("_sum") / F.col("num_events")).alias("speed_avg"),
        from_millis(F.col("_s")).alias("start_time"),
        from_millis(F.col("_e")).alias("end_time"),
    )
