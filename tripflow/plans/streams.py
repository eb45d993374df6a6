"""Stream jobs: sources, the live trip tracker, stream sinks and their replays.

Landed tables are streamed with Spark's file source.  Where a result depends on batch boundaries, as the tracker's
does, the topic is replayed by arrival hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import changelog as CL
from tripflow.operators import readings as R
from tripflow.operators import trips as TR
from tripflow.plans import common as C
from tripflow.schemas import CHANGELOG, CHANGELOG_COLUMNS, DEVICE_STATUS, ENVELOPE_COLUMNS, READING_COLUMNS, REPORT_COLUMNS, TRIP_COLUMNS
from tripflow.session import configure, work_dir
from tripflow.sinks.archive import RecordArchive
from tripflow.sinks.files import file_options, report_line, write_topic
from tripflow.sinks.keyed_table import KeyedTable
from tripflow.sources.envelope import file_envelope, shard_envelope, topic_envelope
from tripflow.sources.envelope import union_envelopes as merge_envelopes
from tripflow.sources.replay import HourFeed, landed_records
from tripflow.sources.tables import read_table, stream_table
from tripflow.streaming.runner import closing_batch, drain, open_groups, start
from tripflow.streaming.sessions import drop_late
from tripflow.streaming.sessions import sessionize_stream as gap_trips_stream
from tripflow.streaming.tracker import Clock, track_trips
from tripflow.streaming.tracker import idle_timeout_trips as idle_trips


def _drain(stream: DataFrame, spark: SparkSession, name: str, out: str | None = None, **sink) -> str:
    """Run a stream into a file sink until the source is exhausted; return the folder."""
    out = out or work_dir(spark, name)
    drain(stream, f"{out}/_checkpoint", path=f"{out}/data", **sink)
    return f"{out}/data"


# -- sources ------------------------------------------------------------------------


def topic_source_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic read as a stream from its earliest record, as envelopes."""
    path = _drain(topic_envelope(stream_table(spark, base, C.TOPIC)), spark, "topic-envelope")
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def shard_source_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The landed shard stream read as a stream from the oldest record, as envelopes."""
    path = _drain(shard_envelope(stream_table(spark, base, C.SHARDS)), spark, "shard-envelope")
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def file_source_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded file lines read as a stream, as envelopes.

    Spark takes the oldest files first.
    """
    path = _drain(file_envelope(stream_table(spark, base, C.FILES)), spark, "file-envelope")
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def union_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Topic, shard and file envelopes merged into one stream, duplicates kept."""
    merged = merge_envelopes(
        topic_envelope(stream_table(spark, base, C.TOPIC)),
        shard_envelope(stream_table(spark, base, C.SHARDS)),
        file_envelope(stream_table(spark, base, C.FILES)),
    )
    return spark.read.parquet(_drain(merged, spark, "union-envelopes")).select(*ENVELOPE_COLUMNS)


def raw_record_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The topic's and the shard stream's records archived by day, each once.

    A run with the same ``out`` goes on from the positions that the last one saved.
    """
    configure(spark)
    out = out or work_dir(spark, "raw-archive")
    archive = RecordArchive(spark, f"{out}/records")
    name = lambda source, column: (F.lit(source).alias("source"), F.col(column).alias("stream"))
    records = {
        "topic": topic_envelope(stream_table(spark, base, C.TOPIC), *name("topic", "topic")),
        "shard": shard_envelope(stream_table(spark, base, C.SHARDS), *name("shard", "stream_name")),
    }
    for source, stream in records.items():
        drain(stream, f"{out}/_checkpoint_{source}", lambda batch, _: archive.add(batch))
    return archive.read()


# -- the live trip tracker ------------------------------------------------------------


def _trip_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, CHANGELOG, "trip_id", CL.VERSION_ORDER)


def deliver_reports(
    reports: DataFrame, out: str, console_rows: int = 20, trigger: str | None = None, label: str | None = None
) -> None:
    """Run a stream of trip reports into a changelog and a current-trips table under ``out``.

    Each micro-batch appends its reports to the changelog (a folder per micro-batch, rewritten on retry), upserts them
    by trip id and prints the first ``console_rows``.  ``label`` is the reports' batch column; without one it is the
    micro-batch.  With a ``trigger`` such as "5 seconds" the job runs until it is stopped.
    """
    spark = reports.sparkSession
    table = _trip_table(spark, f"{out}/trips")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id) if label is None else F.col(label)
        rows = batch.withColumn("batch_id", number.cast("long")).select(*CHANGELOG_COLUMNS).persist()
        try:
            rows.write.mode("overwrite").parquet(f"{out}/changelog/write={batch_id}")
            table.upsert(rows, batch_id)
            if console_rows:
                rows.show(console_rows, truncate=False)
        finally:
            rows.unpersist()

    drain(reports, f"{out}/_checkpoint", deliver, trigger=trigger)


def track_topic(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    stop_after: int | None = None,
    console_rows: int = 20,
    delay_ms: int = 120_000,
    timeout_ms: int = 120_000,
    hours_per_batch: int = 168,
) -> str:
    """Run the tracking job over the landed topic; its trips are those of one batch per arrival hour.

    A micro-batch takes ``hours_per_batch`` hours, which changes no result.  Rejected records are set aside with their
    reason.  Offsets, dedup keys and open trips live in the checkpoint under ``out``; running again with the same
    ``out`` continues where the last run stopped.  ``stop_after=k`` ends the run after hour ``k``.  Returns ``out``.
    """
    configure(spark)
    out = out or work_dir(spark, "topic-tracking")
    feed = HourFeed(spark, topic_envelope(read_table(spark, base, C.TOPIC)), f"{out}/input", hours_per_batch)
    for complete in feed.stretches(stop_after):
        reports = track_trips(feed.stream(), delay_ms, timeout_ms, Clock.of(feed.hours, delay_ms))
        with closing_batch(spark, complete):
            deliver_reports(reports, out, console_rows, label="batch")
    return out


def current_trips(spark: SparkSession, out: str) -> DataFrame:
    """The newest report of each trip that a tracking job under ``out`` has delivered."""
    return _trip_table(spark, f"{out}/trips").read().select(*REPORT_COLUMNS)


def tracked_records(spark: SparkSession, out: str) -> DataFrame:
    """The topic records that a tracking job under ``out`` has parsed: arrival time, reject reason and reading columns."""
    return landed_records(spark, f"{out}/input").select(F.col("arrival_time").alias("timestamp"), "reason", *READING_COLUMNS)


def topic_trip_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Live job: the current-trips table after the whole topic has streamed through."""
    return current_trips(spark, track_topic(spark, base))


def trip_report_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every report the live job emitted, with the hour's batch that emitted it."""
    out = track_topic(spark, base)
    return spark.read.schema(CHANGELOG).parquet(f"{out}/changelog").select(*CHANGELOG_COLUMNS)


def resume_trip_tracking(spark: SparkSession, base: str, stop_after: int = 100) -> DataFrame:
    """Stop the live job after hour ``stop_after``, restart it from its checkpoint, finish.

    The second run restores offsets, dedup keys and open trips from the checkpoint; the result equals an unbroken run.
    """
    out = work_dir(spark, "topic-resume")
    track_topic(spark, base, out, stop_after=stop_after, console_rows=0)
    track_topic(spark, base, out, console_rows=0)
    return current_trips(spark, out)


def idle_timeout_trips(spark: SparkSession, base: str, idle_ms: int = 5_000) -> DataFrame:
    """Every report of trips that close after a wall-clock silence, RUNNING and FINISHED, with its micro-batch.

    The landed topic streams through; the run ends once no trip is open any more.
    """
    configure(spark)
    out = work_dir(spark, "idle-trips")
    reports = idle_trips(R.parse_events(topic_envelope(stream_table(spark, base, C.TOPIC))), idle_ms)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/changelog/write={batch_id}")

    query = start(reports, f"{out}/_checkpoint", deliver, trigger="1 second")
    try:
        while not query.awaitTermination(1) and open_groups(query) != 0:
            pass
    finally:
        query.stop()
    return spark.read.schema(CHANGELOG).parquet(f"{out}/changelog").select(*CHANGELOG_COLUMNS)


def sessionize_stream(spark: SparkSession, base: str, gap: str = "2 minutes", delay_ms: int = 120_000) -> DataFrame:
    """Gap trips computed on the replayed topic in append mode, each emitted once."""
    configure(spark)
    out = work_dir(spark, "gap-stream")
    feed = HourFeed(spark, topic_envelope(read_table(spark, base, C.TOPIC)), f"{out}/input")
    for complete in feed.stretches():
        readings = drop_late(feed.stream(), feed.hours, delay_ms)
        with closing_batch(spark, complete):
            drain(gap_trips_stream(readings, gap, f"{delay_ms} milliseconds"), f"{out}/_checkpoint", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data").select(*TRIP_COLUMNS)


def shard_trip_tracking(spark: SparkSession, base: str, trigger: str | None = None) -> DataFrame:
    """One endless running trip per device from the shard stream, upserted by trip id.

    A streaming aggregation in update mode: every batch emits the devices it
    changed, cumulative over the whole stream, and the keyed table takes them.
    """
    configure(spark)
    out = work_dir(spark, "shard-tracking")
    readings = R.parse_events(shard_envelope(stream_table(spark, base, C.SHARDS)))
    reports = TR.running_trips(readings).withColumn("batch_id", F.lit(0).cast("long"))
    table = KeyedTable(spark, f"{out}/trips", CHANGELOG, "trip_id")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    drain(reports, f"{out}/_checkpoint", deliver, output_mode="update", trigger=trigger)
    return table.read().select(*REPORT_COLUMNS)


def device_status_board(spark: SparkSession, base: str, limit: float = 178.0, exempt: tuple[str, ...] = ("5",)) -> DataFrame:
    """Each device's top speed and overspeed flag, rewritten as a table after every batch."""
    configure(spark)
    out = work_dir(spark, "device-status")
    readings = R.parse_events(topic_envelope(stream_table(spark, base, C.TOPIC)))
    status = TR.device_status(readings, limit, exempt)
    table = KeyedTable(spark, f"{out}/status", DEVICE_STATUS, "device_id")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)

    drain(status, f"{out}/_checkpoint", deliver, output_mode="complete")
    return table.read()


# -- changelog streams ----------------------------------------------------------------


def changelog_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Apply the changelog to the current-trips table micro-batch by micro-batch, idempotently.

    The upsert rule does not depend on how reports are grouped or ordered.
    """
    configure(spark)
    out = work_dir(spark, "changelog-upsert")
    table = _trip_table(spark, f"{out}/trips")
    table.replace(read_table(spark, base, C.INDEX))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*CHANGELOG_COLUMNS), batch_id)

    drain(stream_table(spark, base, C.CHANGELOG), f"{out}/_checkpoint", deliver)
    return table.read()


def changelog_file_export(spark: SparkSession, base: str, fmt: str = "csv") -> DataFrame:
    """Append the changelog to CSV (or JSON) files; return the folder read back."""
    configure(spark)
    opts = file_options(fmt)
    path = _drain(stream_table(spark, base, C.CHANGELOG).select(*CHANGELOG_COLUMNS), spark, "changelog-export", fmt=fmt, options=opts)
    reader = spark.read.schema(CHANGELOG).options(**opts)
    return (reader.csv(path) if fmt == "csv" else reader.json(path)).select(*CHANGELOG_COLUMNS)


def finished_trip_text(spark: SparkSession, base: str) -> DataFrame:
    """Each batch's ended trips appended as text lines under an output folder."""
    lines = report_line(CL.finished_trips(stream_table(spark, base, C.CHANGELOG)))
    return spark.read.text(_drain(lines, spark, "finished-text", fmt="text"))


# -- publishing -------------------------------------------------------------------------


def _published(spark: SparkSession, records: DataFrame, name: str, fmt: str) -> DataFrame:
    out = work_dir(spark, name)
    write_topic(records, out, fmt=fmt)
    return spark.read.format(fmt).load(out)


def publish_lines_to_topic(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Uploaded lines sent as topic records keyed by device serial.

    ``fmt="kafka"`` sends to a broker; the default writes a landed copy.
    """
    lines = read_table(configure(spark), base, C.FILES)
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    records = lines.select(F.encode(F.substring_index(text, ";", 1), "UTF-8").alias("key"), F.encode(text, "UTF-8").alias("value"))
    return _published(spark, records, "published-lines", fmt)


def rekey_topic_by_device(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Topic records republished keyed by the device field of their payload."""
    from tripflow.operators.audits import rekey_by_device

    records = rekey_by_device(C.topic_records(spark, base))
    out = work_dir(spark, "rekeyed")
    write_topic(records, out, fmt=fmt)
    return records


def republish_clean_readings(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Merged, deduplicated readings sent back to a topic as well-formed wire lines."""
    from tripflow.functions.wire import wire_line

    merged = R.merge_sources(C.tagged_readings(spark, base))
    records = merged.select(
        F.encode(F.col("device_id"), "UTF-8").alias("key"),
        F.encode(wire_line(F.col("device_id"), F.col("event_time"), F.col("speed")), "UTF-8").alias("value"),
    )
    return _published(spark, records, "republished", fmt)
