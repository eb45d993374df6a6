"""Jobs that fold readings into trips and trip reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import readings as R
from tripflow.operators import trips as TR
from tripflow.operators.audits import collect_readings
from tripflow.operators.days import archive_days
from tripflow.operators.days import daily_mileage as mileage
from tripflow.operators.live import live_assignments, reconcile
from tripflow.operators.repair import inherited_ids, repaired_trips
from tripflow.operators.trip_store import DAY_MS, TripStore
from tripflow.plans import common as C
from tripflow.plans.oracle import TOPIC_TRIPS_CTE
from tripflow.plans.readings import batched_readings, in_batches
from tripflow.plans.streams import current_trips, track_topic, tracked_records
from tripflow.schemas import READING_COLUMNS, RUNNING, TRIP_COLUMNS
from tripflow.session import work_dir
from tripflow.sources.envelope import topic_envelope
from tripflow.sources.tables import read_table

SESSIONIZE_TRIPS_SQL = TOPIC_TRIPS_CTE + "SELECT * FROM trips"
DEVICE_DAILY_TRIP_STATS_SQL = TOPIC_TRIPS_CTE + """
SELECT device_id, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS trips,
       sum(num_events) AS readings, sum(duration_ms) AS drive_ms, max(speed_max) AS speed_max
FROM trips GROUP BY 1, 2"""
OVERSPEED_TRIPS_SQL = TOPIC_TRIPS_CTE + """
SELECT t.*, (SELECT count(*) FROM g2 WHERE g2.device_id = t.device_id AND g2.event_time BETWEEN t.start_time AND t.end_time
             AND g2.speed > 178) AS over_limit
FROM trips t WHERE t.speed_max > 178 AND t.device_id <> '5'"""
MERGE_TRIP_PARTIALS_SQL = """
WITH p AS (SELECT DISTINCT ON (trip_id, batch_id) * FROM trip_partials)
SELECT trip_id, arg_min(device_id, batch_id) AS device_id, sum(num_events) AS num_events, sum(speed_sum) AS speed_sum,
       max(speed_max) AS speed_max, min(speed_min) AS speed_min, min(start_ms) AS start_ms, max(end_ms) AS end_ms
FROM p GROUP BY trip_id"""
TRIP_REPORTS_FROM_PARTIALS_SQL = """
WITH p AS (SELECT DISTINCT ON (trip_id, batch_id) * FROM trip_partials),
m AS (
  SELECT trip_id, arg_min(device_id, batch_id) AS device_id, sum(num_events) AS num_events, sum(speed_sum) AS speed_sum,
         max(speed_max) AS speed_max, min(speed_min) AS speed_min, min(start_ms) AS start_ms, max(end_ms) AS end_ms
  FROM p GROUP BY trip_id)
SELECT trip_id, device_id, end_ms - start_ms AS duration_ms, num_events, false AS expired, speed_max, speed_min,
       speed_sum / num_events AS speed_avg, make_timestamptz(start_ms * 1000) AS start_time,
       make_timestamptz(end_ms * 1000) AS end_time, 'RUNNING' AS status
FROM m"""


def sessionize_trips(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS) -> DataFrame:
    """Gap trips of each device's deduplicated topic readings."""
    return TR.sessionize(C.topic_readings(spark, base), gap_ms, dedup=True)


def device_daily_trip_stats(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS) -> DataFrame:
    """Per device and UTC day of trip start: trips, readings, driving time and top speed."""
    trips = sessionize_trips(spark, base, gap_ms)
    return trips.groupBy("device_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("num_events").alias("readings"),
        F.sum("duration_ms").alias("drive_ms"),
        F.max("speed_max").alias("speed_max"),
    )


def overspeed_trips(
    spark: SparkSession, base: str, limit: float = 178.0, exempt: tuple[str, ...] = ("5",)
) -> DataFrame:
    """Gap trips with a top speed over the limit, exempt devices left out."""
    return TR.overspeed_trips(C.topic_readings(spark, base), limit, exempt)


def arrival_time_trips(spark: SparkSession, base: str, gap_ms: int = 3_600_000) -> DataFrame:
    """Trips measured on broker arrival time, split by a silence in arrivals."""
    deduped = R.dedup_readings(C.topic_readings(spark, base))
    return TR.sessionize(deduped, gap_ms, time_col="arrival_time", bucket_ms=max(24 * 3_600_000, 2 * gap_ms))


def all_source_trips(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS, out: str | None = None) -> DataFrame:
    """Gap trips over the readings merged from all three inputs, with how many sources fed each."""
    out = out or work_dir(spark, "all-source-trips")
    merged = R.merge_sources(C.tagged_readings(spark, base))
    bits = R.source_bit(F.col("source"))
    summaries = TR.session_summaries(merged.withColumn("_src", bits), gap_ms, carry={"_src": "bit_or"})
    trips = TR.summaries_to_trips(summaries, extra=(F.bit_count("_src").cast("int").alias("sources"),))
    trips.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def file_trip_backfill(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS, out: str | None = None) -> DataFrame:
    """Batch backfill from uploaded line files: rejects table and trips table.

    Readings are validated, deduplicated across all files and split into gap
    trips in one shuffle.
    """
    out = out or work_dir(spark, "file-backfill")
    c = C.file_classified(spark, base)
    rejects = R.rejected(c).select(
        F.col("partition").alias("file_path"), F.col("offset").cast("long").alias("line_number"), "reason"
    )
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    trips = TR.sessionize(R.accepted(c), gap_ms, dedup=True)
    trips.write.mode("overwrite").parquet(f"{out}/trips")
    return spark.read.parquet(f"{out}/trips").select(*TRIP_COLUMNS)


def collect_device_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each device's readings as one list in time order; repeats kept."""
    return collect_readings(C.topic_readings(spark, base))


def merge_trip_partials(spark: SparkSession, base: str) -> DataFrame:
    """One summary per trip from its per-batch partial summaries."""
    return TR.merge_summaries(read_table(spark, base, C.PARTIALS))


def trip_reports_from_partials(spark: SparkSession, base: str, status: str = RUNNING) -> DataFrame:
    """Merged partial summaries shaped as eleven-column trip reports."""
    return TR.to_reports(merge_trip_partials(spark, base), status)


def incremental_daily_trips(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The gap-trips table kept day by day: one run per UTC day of arrival, each over that day's records only."""
    store = TripStore(spark, out or work_dir(spark, "daily-trips"))
    records = read_table(spark, base, C.TOPIC)
    day = F.floor(F.unix_millis("timestamp") / DAY_MS).cast("long")
    for (number,) in records.select(day.alias("day")).distinct().orderBy("day").collect():  # one row per day
        first, last = (F.timestamp_millis(F.lit(d * DAY_MS)) for d in (number, number + 1))
        arrived = records.where((F.col("timestamp") >= first) & (F.col("timestamp") < last))
        store.add(R.parse_events(topic_envelope(arrived)), number)
    return store.trips()


def live_trip_reconciliation(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS) -> DataFrame:
    """Each drive of the topic and what the live tracker made of it: lost, cut, split or merged."""
    return reconcile(live_assignments(batched_readings(spark, base)), gap_ms)


def repair_live_trips(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS, out: str | None = None) -> DataFrame:
    """The live job's trips replaced by those of all readings, under their old ids where possible.

    The repaired table is written as a whole, so live trips whose id no drive took are gone from it.
    """
    tracked = track_topic(spark, base, console_rows=0)
    # The live job has parsed the whole topic already.
    live, parsed = current_trips(spark, tracked), tracked_records(spark, tracked)
    inherited = inherited_ids(live_assignments(in_batches(parsed)), live, gap_ms)
    drives = TR.sessionize(parsed.where("reason IS NULL").select(*READING_COLUMNS), gap_ms, dedup=True)
    return C.write_and_read(repaired_trips(drives, inherited, live), spark, "repaired-trips", out)


def daily_mileage(spark: SparkSession, base: str, gap_ms: int = TR.DEFAULT_GAP_MS) -> DataFrame:
    """Per vehicle and day: distance, and time moved and stood, over the readings of all inputs."""
    return mileage(R.merge_sources(C.tagged_readings(spark, base)), gap_ms)


def device_day_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The readings of all inputs archived by day, one time-ordered list per device and day."""
    out = out or work_dir(spark, "day-history")
    archive_days(R.merge_sources(C.tagged_readings(spark, base)), out)
    return spark.read.parquet(out).select("device_id", "day", "n", "readings")
