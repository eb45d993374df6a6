"""Audits of the raw inputs: topic partitions, offsets, retries, clocks and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.keys import key_as_long, prefix_key
from tripflow.functions.trip import to_millis
from tripflow.functions.wire import decode_payload, is_valid_utf8

# Offsets are cut into ranges of this many values so that one busy partition
# spreads over many tasks when gaps are searched.
OFFSET_BUCKET = 1 << 16

# The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per (partition, offset): rows landed twice are one record."""
    return topic.dropDuplicates(["partition", "offset"])


def partition_load(topic: DataFrame) -> DataFrame:
    """Records, keys and the busiest key per topic partition, with its share."""
    records = distinct_records(topic)
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("top_key_records"),
    )
    # One row per partition: a whole-table window over this small table is cheap.
    total = F.sum("records").over(Window.partitionBy())
    return per_part.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("records").cast("long"),
        F.col("null_keys").cast("long"),
        F.col("distinct_keys").cast("long"),
        F.col("top_key_records").cast("long"),
        (F.col("records") / total).alias("share"),
    )


def offset_gaps(topic: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets strictly between present ones, per partition.

    Gaps inside an offset range are found with a window over that range only;
    gaps that cross range edges come from a second window over one row per
    range, so a busy partition never lands in a single task.
    """
    offs = topic.select("partition", "offset").distinct().withColumn("_b", F.floor(F.col("offset") / bucket))
    w = Window.partitionBy("partition", "_b").orderBy("offset")
    inner = offs.withColumn("_prev", F.lag("offset").over(w)).where(F.col("offset") - F.col("_prev") > 1)
    inner = inner.select("partition", F.col("_prev").alias("lo"), F.col("offset").alias("hi"))
    ranges = offs.groupBy("partition", "_b").agg(F.min("offset").alias("lo_b"), F.max("offset").alias("hi_b"))
    rw = Window.partitionBy("partition").orderBy("_b")
    cross = ranges.withColumn("lo", F.lag("hi_b").over(rw)).where(F.col("lo_b") - F.col("lo") > 1)
    cross = cross.select("partition", "lo", F.col("lo_b").alias("hi"))
    gaps = inner.unionByName(cross)
    return gaps.select(
        F.col("partition").cast("int").alias("partition"),
        (F.col("lo") + 1).alias("first_missing"),
        (F.col("hi") - 1).alias("last_missing"),
        (F.col("hi") - F.col("lo") - 1).alias("missing"),
    )


def retry_duplicates(topic: DataFrame) -> DataFrame:
    """Records sent more than once: equal partition, key and value at several offsets."""
    records = distinct_records(topic).where(F.col("value").isNotNull())
    groups = records.groupBy("partition", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max(to_millis(F.col("timestamp"))) - F.min(to_millis(F.col("timestamp")))).alias("spread_ms"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("partition").cast("int").alias("partition"),
        "key",
        "value",
        F.col("copies").cast("long"),
        "first_offset",
        "last_offset",
        "spread_ms",
    )


def record_dump(topic: DataFrame) -> DataFrame:
    """Each record with its key read as a long, its text and its position."""
    return distinct_records(topic).select(
        key_as_long(F.col("key")).alias("key"),
        decode_payload(F.col("value")).alias("line"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
    )


def rekey_by_device(topic: DataFrame) -> DataFrame:
    """Records keyed by the payload's device field, with the position they came from."""
    records = distinct_records(topic).where(F.col("value").isNotNull())
    return records.select(
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        prefix_key(F.col("value")).alias("key"),
        "value",
    )


def last_seen(readings: DataFrame) -> DataFrame:
    """Per device: reading count, latest reading (time and speed) and latest arrival."""
    latest = F.min(F.struct((-F.unix_micros("event_time")).alias("t"), F.col("arrival_time").alias("a"), F.col("speed").alias("s")))
    out = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("event_time").alias("last_event_time"),
        latest.alias("_l"),
        F.max("arrival_time").alias("last_arrival_time"),
    )
    return out.select("device_id", "readings", "last_event_time", F.col("_l.s").alias("last_speed"), "last_arrival_time")


def clock_check(readings: DataFrame, ahead_ms: int = 1000, stale_ms: int = 24 * 3600 * 1000) -> DataFrame:
    """Devices with readings far ahead of their arrival or far behind it."""
    diff = to_millis(F.col("event_time")) - to_millis(F.col("arrival_time"))
    per = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(diff > ahead_ms).alias("ahead"),
        F.count_if(-diff > stale_ms).alias("stale"),
        F.max(diff).alias("_worst"),
    )
    worst = F.when(F.col("ahead") > 0, F.col("_worst")).otherwise(F.lit(0)).cast("long")
    return per.where((F.col("ahead") > 0) | (F.col("stale") > 0)).select(
        "device_id", "readings", "ahead", "stale", worst.alias("worst_ahead_ms")
    )


def lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max and approximate quantiles of arrival lag per partition.

    ``readings`` carry the topic ``partition``.  The quantiles come from a
    mergeable sketch, so a busy partition is summarised in parallel.
    """
    lag = to_millis(F.col("arrival_time")) - to_millis(F.col("event_time"))
    qs = F.percentile_approx(lag, [0.5, 0.9, 0.99, 0.999], accuracy)
    out = readings.groupBy("partition").agg(
        F.count(F.lit(1)).alias("readings"), F.min(lag).alias("lag_min"), qs.alias("_q"), F.max(lag).alias("lag_max")
    )
    return out.select(
        F.col("partition").cast("int").alias("partition"),
        "readings",
        "lag_min",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])],
        "lag_max",
    )


def hourly_active_devices(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings (exact) and distinct devices (HyperLogLog estimate) per UTC hour."""
    return readings.groupBy(F.date_trunc("hour", F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.greatest(F.approx_count_distinct("device_id", rsd), F.lit(1)).cast("long").alias("devices"),
    )


def collect_readings(readings: DataFrame, chunk_ms: int = 24 * 3600 * 1000) -> DataFrame:
    """Each device's readings as one list sorted by event time, then speed.

    Sorting happens in parallel on (device, day) chunks; the final step only
    concatenates already-sorted chunks in chunk order.  The output row of a
    device still holds all its readings.
    """
    item = F.struct(F.col("event_time"), F.col("speed"))
    chunk = F.floor(to_millis(F.col("event_time")) / chunk_ms)
    chunks = readings.groupBy("device_id", chunk.alias("_c")).agg(
        F.sort_array(F.collect_list(item)).alias("_items"), F.count(F.lit(1)).alias("_n")
    )
    whole = chunks.groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.struct("_c", "_items"))).alias("_chunks"), F.sum("_n").alias("n")
    )
    return whole.select("device_id", F.col("n").cast("long"), F.flatten(F.col("_chunks._items")).alias("readings"))


def probes(shard: DataFrame, as_of: str | None = None) -> DataFrame:
    """Health-probe records ``testData-<epoch ms>`` with their transit time.

    ``as_of`` names a timestamp column to measure against; by default the
    record's arrival time.  A creation time after the year 9999 is no timestamp and so null; one that is no long
    integer has no age either.
    """
    text = F.col("data").cast("string")
    probe = F.coalesce(is_valid_utf8(F.col("data")), F.lit(False)) & text.rlike(r"^testData-[0-9]+\z")
    created = F.substring(text, 10, 1 << 20).try_cast("long")
    ref = F.col(as_of) if as_of else F.col("approximate_arrival_timestamp")
    records = shard.dropDuplicates(["shard_id", "sequence_number"])
    flagged = records.where(probe)
    return flagged.select(
        "shard_id",
        "sequence_number",
        "partition_key",
        F.when(created <= LAST_MS, F.timestamp_millis(created)).alias("created_at"),
        (to_millis(ref) - created).alias("age_ms"),
    )
