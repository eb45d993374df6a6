"""File, text, database and topic sinks for trip reports and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import CHANGELOG_COLUMNS

# Timestamps in exported files: UTC with milliseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# How a missing value is written, since an empty one is text.
MISSING = "\\N"


def file_options(fmt: str) -> dict[str, str]:
    """Writer and reader options that make CSV or JSON exports round-trip exactly."""
    if fmt not in ("csv", "json"):
        raise ValueError("format must be csv or json")
    opts = {"timestampFormat": TIMESTAMP_FORMAT}
    if fmt == "csv":
        opts["header"] = "true"
        # A value may hold quotes and line ends, or be empty, which is not the same as missing.
        opts |= {"quoteAll": "true", "escape": '"', "multiLine": "true", "nullValue": MISSING, "emptyValue": ""}
        # The CSV writer trims strings unless told not to.
        opts["ignoreLeadingWhiteSpace"] = opts["ignoreTrailingWhiteSpace"] = "false"
    return opts


def report_line(reports: DataFrame, sep: str = ";") -> DataFrame:
    """One text line per report holding all its columns, trip_id first.

    Line ends and backslashes inside a value are written as ``\\n``, ``\\r`` and ``\\\\``.
    """
    cols = [F.col(c).cast("string") if c not in ("start_time", "end_time") else F.date_format(c, TIMESTAMP_FORMAT) for c in CHANGELOG_COLUMNS]
    line = F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])
    for char, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(char), F.lit(written))
    return reports.select(line.alias("value"))


def write_topic(records: DataFrame, target: str, fmt: str = "kafka", options: dict | None = None) -> None:
    """Write (key, value) records to a topic.

    ``fmt="kafka"`` needs the Kafka connector on the classpath and
    ``kafka.bootstrap.servers`` and ``topic`` options.  Any file format writes a
    landed copy of the records to the folder ``target`` instead.
    """
    w = records.select("key", "value").write
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if fmt == "kafka":
        w.format("kafka").option("topic", target).save()
    else:
        w.mode("append").format(fmt).save(target)


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None):
    """A foreachBatch function writing each micro-batch to a database table exactly once.

    Applied batch ids go to ``<table>_batches`` in the same database; a batch
    found there is skipped, so a retried batch writes nothing.  Rows equal in
    (trip_id, batch_id) are stored once.
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{table}_batches"
        try:
            seen = spark.read.jdbc(url, done, properties=props).where(F.col("batch_id") == batch_id).limit(1).count()
        except Exception:
            seen = 0
        if seen:
            return
        rows = batch.dropDuplicates(["trip_id", "batch_id"]).select(*CHANGELOG_COLUMNS)
        rows.write.jdbc(url, table, mode="append", properties=props)
        marker = spark.createDataFrame([(int(batch_id),)], "batch_id long")
        marker.write.jdbc(url, done, mode="append", properties=props)

    return write
