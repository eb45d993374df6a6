"""Record schemas shared by sources, operators and sinks."""

from pyspark.sql import types as T

# Every source returns this envelope, whatever carried the record.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

LINE = T.StructType([T.StructField("line", T.StringType()), T.StructField("arrival_time", T.TimestampType())])

READING = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)
READING_COLUMNS = [f.name for f in READING.fields]

# Running summary of one trip: constant size, merged by merge_summaries.
SUMMARY_COLUMNS = ["trip_id", "device_id", "num_events", "speed_sum", "speed_max", "speed_min", "start_ms", "end_ms"]

# The eleven-column trip report.
REPORT = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("expired", T.BooleanType()),
        T.StructField("speed_max", T.DoubleType()),
        T.StructField("speed_min", T.DoubleType()),
        T.StructField("speed_avg", T.DoubleType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]
# A changelog row is a report plus the micro-batch that emitted it.
CHANGELOG = T.StructType(REPORT.fields + [T.StructField("batch_id", T.LongType())])
CHANGELOG_COLUMNS = [f.name for f in CHANGELOG.fields]

# A gap trip: the report without status, as computed from a table of readings.
TRIP_COLUMNS = [
    "trip_id",
    "device_id",
    "duration_ms",
    "num_events",
    "speed_max",
    "speed_min",
    "speed_avg",
    "start_time",
    "end_time",
]

DEVICE_STATUS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("speed_max", T.DoubleType()),
        T.StructField("ended", T.BooleanType()),
    ]
)

RUNNING = "RUNNING"
FINISHED = "FINISHED"
