"""Jobs that audit the raw inputs: topic layout, clocks, lags, files and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import audits as A
from tripflow.operators import readings as R
from tripflow.operators import trips as TR
from tripflow.plans import common as C
from tripflow.plans.oracle import TOPIC_PARSE_CTE
from tripflow.sources.tables import read_table
from tripflow.functions.wire import decode_payload, is_valid_utf8

DEVICE_LAST_SEEN_SQL = TOPIC_PARSE_CTE + """
SELECT device_id, count(*) AS readings, max(event_time) AS last_event_time,
       arg_min(speed, (-epoch_us(event_time), arrival_time, speed)) AS last_speed,
       max(arrival_time) AS last_arrival_time
FROM readings GROUP BY device_id"""
DEVICE_CLOCK_CHECK_SQL = TOPIC_PARSE_CTE + """
, d AS (SELECT device_id, epoch_ms(event_time) - epoch_ms(arrival_time) AS diff FROM readings)
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE diff > 1000) AS ahead,
       count(*) FILTER (WHERE -diff > 86400000) AS stale,
       CASE WHEN count(*) FILTER (WHERE diff > 1000) > 0 THEN max(diff) ELSE 0 END AS worst_ahead_ms
FROM d GROUP BY device_id
HAVING count(*) FILTER (WHERE diff > 1000) > 0 OR count(*) FILTER (WHERE -diff > 86400000) > 0"""
TOPIC_PARTITION_LOAD_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") * FROM telemetry_log),
k AS (SELECT "partition", key, count(*) AS n FROM r GROUP BY ALL)
SELECT "partition", sum(n) AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
       count(key) AS distinct_keys, coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS top_key_records,
       sum(n) / (SELECT count(*) FROM r) AS share
FROM k GROUP BY "partition\""""
OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM telemetry_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM o)
SELECT "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1"""
PRODUCER_RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") * FROM telemetry_log WHERE value IS NOT NULL)
SELECT "partition", key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS spread_ms
FROM r GROUP BY "partition", key, value HAVING count(*) >= 2"""
HOURLY_ACTIVE_DEVICES_APPROX_SQL = TOPIC_PARSE_CTE + """
SELECT date_trunc('hour', event_time) AS hour, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM readings GROUP BY 1"""
PROBE_RECORD_AGE_SQL = """
WITH r AS (SELECT DISTINCT ON (shard_id, sequence_number) * FROM shard_log),
p AS (SELECT *, try(decode(data)) AS t FROM r)
SELECT shard_id, sequence_number, partition_key,
       make_timestamptz(CAST(substr(t, 10) AS BIGINT) * 1000) AS created_at,
       epoch_ms(approximate_arrival_timestamp) - CAST(substr(t, 10) AS BIGINT) AS age_ms
FROM p WHERE regexp_full_match(t, 'testData-[0-9]+')"""


def topic_partition_load(spark: SparkSession, base: str) -> DataFrame:
    """Records, keys and the top key per topic partition."""
    return A.partition_load(C.topic_records(spark, base))


def offset_gap_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing offset ranges in each topic partition."""
    return A.offset_gaps(C.topic_records(spark, base))


def producer_retry_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Records the producers sent more than once."""
    return A.retry_duplicates(C.topic_records(spark, base))


def topic_record_dump(spark: SparkSession, base: str) -> DataFrame:
    """Each topic record with its key as a long, its text and position."""
    return A.record_dump(C.topic_records(spark, base))


def device_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Where each device's data stops: latest reading and latest arrival."""
    return A.last_seen(C.topic_readings(spark, base))


def device_clock_check(spark: SparkSession, base: str, ahead_ms: int = 1000, stale_ms: int = 86_400_000) -> DataFrame:
    """Devices whose clocks run ahead of the broker or report stale times."""
    return A.clock_check(C.topic_readings(spark, base), ahead_ms, stale_ms)


def arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-lag quantiles per topic partition, to choose the watermark delay."""
    c = C.topic_classified(spark, base)
    return A.lag_quantiles(R.keep_rows(c, F.col("reason").isNull(), ["partition", "event_time", "arrival_time"]))


def hourly_active_devices_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact readings and estimated distinct devices per UTC hour."""
    return A.hourly_active_devices(C.topic_readings(spark, base))


def probe_record_age(spark: SparkSession, base: str) -> DataFrame:
    """Transit time of each health-probe record on the shard stream."""
    return A.probes(read_table(spark, base, C.SHARDS))


def shard_consumer_audit(spark: SparkSession, base: str) -> DataFrame:
    """Classify every shard record as a reading, a probe or a reject with its reason."""
    shard = read_table(spark, base, C.SHARDS).dropDuplicates(["shard_id", "sequence_number"])
    from tripflow.sources.envelope import shard_envelope

    c = R.classify(shard_envelope(shard)).select(
        F.col("partition").alias("shard_id"), F.col("offset").alias("sequence_number"), "reason"
    )
    base_rows = shard.select(
        "shard_id",
        "sequence_number",
        "partition_key",
        F.when(is_valid_utf8(F.col("data")), decode_payload(F.col("data"))).alias("line"),
    )
    ages = A.probes(shard).select("shard_id", "sequence_number", "age_ms")
    joined = base_rows.join(c, ["shard_id", "sequence_number"]).join(ages, ["shard_id", "sequence_number"], "left")
    kind = (
        F.when(F.col("reason").isNull(), "reading").when(F.col("age_ms").isNotNull(), "probe").otherwise(F.col("reason"))
    )
    return joined.select("shard_id", "sequence_number", "partition_key", kind.alias("kind"), "line", "age_ms")


def cross_source_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per device: readings that came through more than one input path and whether they agree."""
    tagged = C.tagged_readings(spark, base)
    allr = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    bit = R.source_bit(F.col("source"))
    pairs = allr.groupBy("device_id", "event_time").agg(
        F.bit_or(bit).alias("_bits"), (F.min("speed") != F.max("speed")).alias("_conflict")
    )
    multi = pairs.where(F.bit_count("_bits") >= 2)
    def both(mask: int):
        return F.count_if(F.col("_bits").bitwiseAND(F.lit(mask)) == mask)

    return multi.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs_multi"),
        both(3).alias("topic_shard"),
        both(5).alias("topic_file"),
        both(6).alias("shard_file"),
        F.count_if("_conflict").alias("speed_conflicts"),
    )


def landing_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per uploaded file: lines, repeats, rejects, covered time, upload time and duplicate files.

    Two files are copies when their sets of distinct (line_number, value)
    pairs are equal.  Each file's set is reduced to a fingerprint (size and
    two independent 64-bit hash sums), so copies are found by grouping
    fingerprints instead of comparing files pairwise.
    """
    lines = read_table(spark, base, C.FILES)
    c = C.file_classified(spark, base).select(
        F.col("partition").alias("file_path"), F.col("offset").cast("long").alias("line_number"), "reason", "event_time"
    )
    per_line = c.groupBy("file_path", "line_number").agg(
        F.max(F.col("reason").isNotNull()).alias("_rej"), F.min("event_time").alias("_et")
    )
    stats = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_rej").alias("rejected"),
        F.min(F.when(~F.col("_rej"), F.col("_et"))).alias("first_event"),
        F.max(F.when(~F.col("_rej"), F.col("_et"))).alias("last_event"),
    )
    dec = "decimal(38,0)"
    pairs = lines.select("file_path", "line_number", "value").distinct()
    prints = pairs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("line_number", "value").cast(dec)).alias("_h1"),
        F.sum(F.xxhash64(F.lit("fp2"), "value", "line_number").cast(dec)).alias("_h2"),
    )
    rows = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_rows"), F.max("modified_at").alias("modified_at"))
    groups = prints.groupBy("_n", "_h1", "_h2").agg(F.min("file_path").alias("_m1"))
    second = (
        prints.join(groups, ["_n", "_h1", "_h2"])
        .where(F.col("file_path") != F.col("_m1"))
        .groupBy("_n", "_h1", "_h2")
        .agg(F.min("file_path").alias("_m2"))
    )
    fp = prints.join(groups, ["_n", "_h1", "_h2"]).join(second, ["_n", "_h1", "_h2"], "left")
    copy_of = F.when(F.col("file_path") == F.col("_m1"), F.col("_m2")).otherwise(F.col("_m1"))
    fp = fp.select("file_path", copy_of.alias("copy_of"))
    out = stats.join(rows, "file_path").join(fp, "file_path")
    return out.select(
        "file_path",
        F.col("lines").cast("long"),
        (F.col("_rows") - F.col("lines")).cast("long").alias("repeats"),
        F.col("rejected").cast("long"),
        "first_event",
        "last_event",
        "modified_at",
        "copy_of",
    )
