"""A table of gap trips that grows with each period's arrivals.

Trips are stored as summaries (counts, sums and ranges), so readings that arrive later are merged into them without
reading a trip's earlier readings again.  The store also keeps the readings themselves, by day of arrival and of
event, to tell repeats from new readings.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.trip import trip_id
from tripflow.operators.readings import dedup_readings
from tripflow.operators.trips import DEFAULT_GAP_MS, session_summaries, summaries_to_trips
from tripflow.schemas import READING, SUMMARY_COLUMNS, TRIP_COLUMNS
from tripflow.sinks.keyed_table import KeyedTable

DAY_MS = 24 * 60 * 60 * 1000
_SUMMARY = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_max", T.DoubleType()),
        T.StructField("speed_min", T.DoubleType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("start_day", T.LongType()),
    ]
)
_STORED_READING = T.StructType([*READING.fields, T.StructField("period", T.LongType()), T.StructField("event_day", T.LongType())])


def merge_into_trips(stored: DataFrame, sessions: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """What changes when new sessions meet stored trips.

    Both have the summary columns; new sessions hold no reading that a stored trip has.  Sessions and trips of a
    device that overlap or are no more than the gap apart are one trip.  Gives the trips that have new readings,
    with ``gone`` false, and the stored trips that another one took in, with ``gone`` true.  Stored trips that no
    session touches are left out.
    """
    columns = SUMMARY_COLUMNS[1:]
    both = stored.select(*columns, F.lit(False).alias("new")).unionByName(sessions.select(*columns, F.lit(True).alias("new")))
    in_time = Window.partitionBy("device_id").orderBy("start_ms", "end_ms")
    # The latest end so far: a short session can lie inside a long trip.
    reached = F.max("end_ms").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start_ms") - reached > gap_ms), 1).otherwise(0)
    grouped = both.withColumn("opens", opens).withColumn("trip", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("device_id", "trip")
    merged = grouped.select(
        "device_id",
        "new",
        F.row_number().over(whole.orderBy("start_ms", "end_ms")).alias("place"),
        F.max("new").over(whole).alias("touched"),
        F.col("start_ms").alias("own_start"),
        *[F.sum(c).over(whole).alias(c) for c in ("num_events", "speed_sum")],
        *[F.max(c).over(whole).alias(c) for c in ("speed_max", "end_ms")],
        *[F.min(c).over(whole).alias(c) for c in ("speed_min", "start_ms")],
    )
    kept = merged.where("touched AND (place = 1 OR NOT new)")
    start = F.when(F.col("place") == 1, F.col("start_ms")).otherwise(F.col("own_start"))
    rows = kept.withColumn("start_ms", start)
    return rows.select(trip_id(F.col("device_id"), F.col("start_ms")).alias("trip_id"), *columns, (F.col("place") > 1).alias("gone"))


class TripStore:
    """Gap trips and readings under ``root``, brought up to date period by period, oldest first.

    A period is a whole number that grows, such as a day.  Running a period again changes nothing.  The trips can
    be read at any time and are those of the periods added so far.
    """

    def __init__(self, spark: SparkSession, root: str, gap_ms: int = DEFAULT_GAP_MS):
        self.spark, self.gap_ms = spark, gap_ms
        self._readings = f"{root}/readings"
        self.table = KeyedTable(
            spark, f"{root}/trips", _SUMMARY, "trip_id", partition="start_day", reach=F.col("end_ms") - F.col("start_ms")
        )

    def _new_readings(self, period: int) -> tuple[DataFrame, list[int]]:
        """The period's readings that no earlier period had, and the days of their event times."""
        stored = self.spark.read.schema(_STORED_READING).parquet(self._readings)
        now = stored.where(F.col("period") == period)
        days = [r[0] for r in now.select("event_day").distinct().collect()]  # one for each day
        earlier = stored.where((F.col("period") < period) & F.col("event_day").isin(days))
        return now.join(earlier.select("event_day", "device_id", "event_time"), ["event_day", "device_id", "event_time"], "left_anti"), days

    def add(self, readings: DataFrame, period: int) -> bool:
        """Merge a period's readings into the trips.  Returns False if that was done before."""
        if period <= self.table.last_batch():
            return False
        event_day = F.floor(F.unix_millis("event_time") / DAY_MS).cast("long")
        staged = dedup_readings(readings).select("*", F.lit(period).cast("long").alias("period"), event_day.alias("event_day"))
        # A run that failed after this write leaves the same readings twice, which the sessions ignore.
        staged.write.mode("append").partitionBy("period", "event_day").parquet(self._readings)
        try:
            fresh, days = self._new_readings(period)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return True  # nothing has been read yet
        # A trip that a reading touches starts at most the longest trip before it, or just after it.
        back = (self.table.reach() + self.gap_ms) // DAY_MS + 1
        near = sorted({d + k for d in days for k in range(-back, 2)})
        stored = self.table.read(where=F.col("start_day").isin(near))
        changes = merge_into_trips(stored, session_summaries(fresh, self.gap_ms, dedup=True), self.gap_ms)
        changes = changes.withColumn("start_day", F.floor(F.col("start_ms") / DAY_MS).cast("long"))
        self.table.apply(changes, "gone", period)
        return True

    def trips(self, version: int | None = None) -> DataFrame:
        """The trips of all periods so far, or as of an earlier version of the table."""
        return summaries_to_trips(self.table.read(version)).select(*TRIP_COLUMNS)
