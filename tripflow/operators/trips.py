"""Trips from tables of readings: gap sessions, running trips and their reports.

``sessionize`` splits each device's readings wherever the silence between two
readings exceeds the gap.  It is built to survive a device that holds a large
share of all readings: the readings are first cut into sessions inside
fixed (device, time bucket) slices, which spreads one device over many tasks,
and only the first and last session of every slice are then stitched across
slice edges.  The stitching step sees at most two rows per device and bucket,
so its size grows with the time span covered, not with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trip import from_millis, to_millis, trip_id
from tripflow.schemas import FINISHED, REPORT_COLUMNS, RUNNING, SUMMARY_COLUMNS, TRIP_COLUMNS

DEFAULT_GAP_MS = 2 * 60 * 1000
DEFAULT_BUCKET_MS = 60 * 60 * 1000


def _local_sessions(
    readings: DataFrame,
    time_ms: Column,
    gap_ms: int,
    bucket_ms: int,
    dedup: bool,
    carry: dict[str, str],
) -> DataFrame:
    """Sessions inside each (device, bucket) slice, with their statistics."""
    staged = readings.select(
        "device_id",
        time_ms.alias("_t"),
        "speed",
        *(["arrival_time"] if dedup else []),
        *carry.keys(),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_ms)))
    order = [F.col("_t")] + ([F.col("arrival_time"), F.col("speed")] if dedup else [])
    w = Window.partitionBy("device_id", "_b").orderBy(*order)
    prev = F.lag("_t").over(w)
    staged = staged.withColumn("_prev", prev)
    opens = F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_ms), 1).otherwise(0)
    staged = staged.withColumn("_n", F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if dedup:
        # Rows sorted by (time, arrival, speed): the first row of each time wins.
        staged = staged.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_t")))
    aggs = [
        F.count(F.lit(1)).alias("num_events"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("speed_max"),
        F.min("speed").alias("speed_min"),
        F.min("_t").alias("start_ms"),
        F.max("_t").alias("end_ms"),
    ] + _carry_aggregates(carry)
    return staged.groupBy("device_id", "_b", "_n").agg(*aggs)


def _carry_aggregates(carry: dict[str, str]) -> list[Column]:
    kinds = {"sum": F.sum, "bit_or": F.bit_or}
    return [kinds[kind](name).alias(name) for name, kind in carry.items()]


def _stitch(local: DataFrame, gap_ms: int, carry: dict[str, str]) -> DataFrame:
    """Merge the slice-edge sessions that are no more than the gap apart."""
    marked = local.withColumn("_last", F.max("_n").over(Window.partitionBy("device_id", "_b")))
    inner = (F.col("_n") > 1) & (F.col("_n") < F.col("_last"))
    # A session inside a slice is complete.  It gets a slot of its own and so passes through; a device's edge
    # sessions share one.  One pass over the sessions does for both.
    slots = ["device_id", "_slice", "_place"]
    staged = marked.withColumns({"_slice": F.when(inner, F.col("_b")), "_place": F.when(inner, F.col("_n"))})
    in_time = Window.partitionBy(*slots).orderBy("start_ms")
    prev_end = F.lag("end_ms").over(in_time)
    opens = F.when(prev_end.isNull() | (F.col("start_ms") - prev_end > gap_ms), 1).otherwise(0)
    staged = staged.withColumn("_o", opens)
    staged = staged.withColumn("_trip", F.sum("_o").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = staged.groupBy(*slots, "_trip").agg(*merge_aggregates(), *_carry_aggregates(carry))
    return merged.select("device_id", "num_events", "speed_sum", "speed_max", "speed_min", "start_ms", "end_ms", *carry.keys())


def merge_aggregates() -> list[Column]:
    """Aggregates that merge partial trip summaries: sums, widened ranges."""
    return [
        F.sum("num_events").alias("num_events"),
        F.sum("speed_sum").alias("speed_sum"),
        F.max("speed_max").alias("speed_max"),
        F.min("speed_min").alias("speed_min"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    ]


def session_summaries(
    readings: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
    time_col: str = "event_time",
    dedup: bool = False,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """Per-trip summaries (device_id, num_events, speed_sum/max/min, start_ms, end_ms).

    A reading more than ``gap_ms`` after the previous one of its device opens
    a new trip; exactly the gap does not.  With ``dedup`` the readings may hold
    repeats of (device_id, time): the earliest arrival, then the lowest speed,
    is kept, in the same pass and shuffle as the session cut.  ``carry`` maps
    extra per-reading integer columns to ``"sum"`` or ``"bit_or"``, aggregated
    per trip alongside the statistics.
    """
    if bucket_ms <= gap_ms:
        raise ValueError("bucket_ms must exceed gap_ms")
    carry = dict(carry or {})
    local = _local_sessions(readings, to_millis(F.col(time_col)), gap_ms, bucket_ms, dedup, carry)
    return _stitch(local, gap_ms, carry)


def with_trip_start(readings: DataFrame, gap_ms: int = DEFAULT_GAP_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Readings, without repeats, each with the start of its gap trip as ``trip_ms``.

    Sessions are cut inside (device, time bucket) slices; the sessions, not the readings, are then put in order.
    """
    sliced = readings.withColumn("_t", to_millis(F.col("event_time"))).withColumn("_b", F.floor(F.col("_t") / bucket_ms))
    in_slice = Window.partitionBy("device_id", "_b").orderBy("_t")
    opens = lambda before, now: F.when(before.isNull() | (now - before > gap_ms), 1).otherwise(0)
    cut = sliced.withColumn("_o", opens(F.lag("_t").over(in_slice), F.col("_t")))
    cut = cut.withColumn("_n", F.sum("_o").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    slots = ["device_id", "_b", "_n"]
    in_time = Window.partitionBy("device_id").orderBy("_s")
    sessions = cut.groupBy(*slots).agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"))
    sessions = sessions.withColumn("_o", opens(F.lag("_e").over(in_time), F.col("_s")))
    start = F.last(F.when(F.col("_o") == 1, F.col("_s")), ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cut.drop("_o").join(sessions.select(*slots, start.alias("trip_ms")), slots).select(*readings.columns, "trip_ms")


def summaries_to_trips(summaries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Gap-trip rows from summaries, with a deterministic id per trip."""
    return summaries.select(
        trip_id(F.col("device_id"), F.col("start_ms")).alias("trip_id"),
        "device_id",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("num_events").cast("long").alias("num_events"),
        "speed_max",
        "speed_min",
        (F.col("speed_sum") / F.col("num_events")).alias("speed_avg"),
        from_millis(F.col("start_ms")).alias("start_time"),
        from_millis(F.col("end_ms")).alias("end_time"),
        *extra,
    )


def sessionize(
    readings: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
    time_col: str = "event_time",
    dedup: bool = False,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Gap trips of each device: duration and speed statistics per trip."""
    return summaries_to_trips(session_summaries(readings, gap_ms, time_col, dedup, bucket_ms)).select(*TRIP_COLUMNS)


def merge_summaries(partials: DataFrame) -> DataFrame:
    """One summary per trip_id from per-batch partial summaries.

    Rows equal in (trip_id, batch_id) are one partial.  Counts and sums add,
    ranges widen, and the device is that of the lowest batch_id.  The result
    does not depend on row order or on how the partials were grouped.
    """
    distinct = partials.dropDuplicates(["trip_id", "batch_id"])
    merged = distinct.groupBy("trip_id").agg(
        F.min_by("device_id", "batch_id").alias("device_id"),
        *merge_aggregates(),
    )
    return merged.select(*SUMMARY_COLUMNS)


def to_reports(summaries: DataFrame, status: str | Column = RUNNING, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shape trip summaries into the eleven-column report, all with the given status or each with its own.

    ``extra`` columns follow unchanged.
    """
    if isinstance(status, str):
        if status not in (RUNNING, FINISHED):
            raise ValueError(f"status must be {RUNNING} or {FINISHED}")
        status = F.lit(status)
    return summaries.select(
        "trip_id",
        "device_id",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("num_events").cast("long").alias("num_events"),
        (status == FINISHED).alias("expired"),
        "speed_max",
        "speed_min",
        (F.col("speed_sum") / F.col("num_events")).alias("speed_avg"),
        from_millis(F.col("start_ms")).alias("start_time"),
        from_millis(F.col("end_ms")).alias("end_time"),
        status.alias("status"),
        *extra,
    ).select(*REPORT_COLUMNS, *extra)


def running_trips(readings: DataFrame) -> DataFrame:
    """One endless trip per device holding all its readings, reported RUNNING.

    The id depends on the device alone.  A plain aggregation, so on a stream
    it runs in update mode and its result does not depend on batch boundaries.
    """
    summary = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("num_events"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("speed_max"),
        F.min("speed").alias("speed_min"),
        F.min(to_millis(F.col("event_time"))).alias("start_ms"),
        F.max(to_millis(F.col("event_time"))).alias("end_ms"),
    )
    return to_reports(summary.withColumn("trip_id", F.md5(F.col("device_id"))), RUNNING)


def device_status(readings: DataFrame, limit: float = 178.0, exempt: tuple[str, ...] = ("5",)) -> DataFrame:
    """Each device's top speed (at least 0) and whether it broke the overspeed limit.

    ``ended`` is true when the top speed is strictly above ``limit`` and the
    device is not exempt.  The first reading over the limit is always a new
    maximum, so the order of readings does not matter.
    """
    top = readings.groupBy("device_id").agg(F.greatest(F.max("speed"), F.lit(0.0)).alias("speed_max"))
    ended = (F.col("speed_max") > F.lit(limit)) & ~F.col("device_id").isin(list(exempt))
    return top.select("device_id", "speed_max", ended.alias("ended"))


def overspeed_trips(
    readings: DataFrame,
    limit: float = 178.0,
    exempt: tuple[str, ...] = ("5",),
    gap_ms: int = DEFAULT_GAP_MS,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Gap trips whose top speed is strictly above ``limit``, exempt devices left out.

    ``readings`` may hold repeats; they are deduplicated in the session pass.
    ``over_limit`` counts the trip's readings above the limit.  It rides along
    as a per-reading count summed with the other statistics, so no join back
    to the readings is needed.
    """
    kept = readings.where(~F.col("device_id").isin(list(exempt)))
    flagged = kept.withColumn("_over", (F.col("speed") > F.lit(limit)).cast("long"))
    summaries = session_summaries(flagged, gap_ms, dedup=True, bucket_ms=bucket_ms, carry={"_over": "sum"})
    trips = summaries_to_trips(summaries, extra=(F.col("_over").alias("over_limit"),))
    return trips.where(F.col("speed_max") > F.lit(limit))
