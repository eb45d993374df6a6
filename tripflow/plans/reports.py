"""Jobs over trip changelogs, current-trips tables and partial summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import changelog as CL
from tripflow.operators.erase import device_rows
from tripflow.operators.history import trip_versions
from tripflow.operators.load import fleet_load
from tripflow.plans import common as C
from tripflow.schemas import CHANGELOG
from tripflow.session import work_dir
from tripflow.sinks.keyed_table import KeyedTable
from tripflow.sources.tables import read_table

_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY num_events DESC, expired DESC, batch_id DESC{extra}) AS rn
  FROM {src}) WHERE rn = 1"""
LATEST_TRIP_VERSIONS_SQL = _LATEST.format(extra="", src="(SELECT DISTINCT * FROM trip_changelog)")
OPEN_TRIPS_SQL = "SELECT * FROM (" + LATEST_TRIP_VERSIONS_SQL + ") WHERE NOT expired"
FINISHED_TRIPS_SQL = "SELECT * FROM trip_changelog WHERE expired"
UPSERT_TRIP_INDEX_SQL = _LATEST.format(
    extra=", src DESC",
    src="(SELECT *, 0 AS src FROM trip_index UNION ALL SELECT *, 1 AS src FROM trip_changelog)",
).replace("EXCLUDE (rn)", "EXCLUDE (rn, src)")


def latest_trip_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compact the changelog to each trip's newest report and write the table."""
    table = _trip_table(spark, out or work_dir(spark, "latest-versions"))
    table.replace(CL.latest_versions(read_table(spark, base, C.CHANGELOG)))
    return table.read()


def open_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips whose newest report says they are still running."""
    return CL.open_trips(read_table(spark, base, C.CHANGELOG))


def finished_trips(spark: SparkSession, base: str) -> DataFrame:
    """The changelog's reports of ended trips, repeats kept."""
    return CL.finished_trips(read_table(spark, base, C.CHANGELOG))


def _trip_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, CHANGELOG, "trip_id", CL.VERSION_ORDER)


def upsert_trip_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Upsert the changelog into the current-trips table, writing only the changelog's reports.

    The table starts as ``trip_index``; the changelog is applied as one
    version, published atomically.
    """
    table = _trip_table(spark, out or work_dir(spark, "trip-index"))
    table.replace(read_table(spark, base, C.INDEX))
    table.upsert(read_table(spark, base, C.CHANGELOG))
    return table.read()


def trip_table_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every version of each trip in the current-trips table, with the batch that replaced it."""
    versions = trip_versions(read_table(spark, base, C.INDEX), read_table(spark, base, C.CHANGELOG))
    return C.write_and_read(versions, spark, "trip-history", out)


def erase_devices(spark: SparkSession, base: str, serials: tuple[str, ...] = ("70000001",), out: str | None = None) -> DataFrame:
    """Write every stored table without the rows of the given devices; how many rows went and stayed.

    The tables under ``base`` stay as they are; the new ones are under ``out``.
    """
    out, counts = out or work_dir(spark, "erased"), []
    for name in (C.TOPIC, C.SHARDS, C.FILES, C.PARTIALS, C.CHANGELOG, C.INDEX):
        table = read_table(spark, base, name)
        table.where(~device_rows(table, list(serials))).write.parquet(f"{out}/{name}.parquet")
        kept = read_table(spark, out, name).count()
        counts.append((name, table.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, erased long, kept long")


def fleet_trip_load(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, how many trips and vehicles of the current-trips table were under way, and how many trips at once."""
    return fleet_load(upsert_trip_index(spark, base))


def changelog_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Changelog rows that break a report law, with the rule."""
    return CL.changelog_violations(read_table(spark, base, C.CHANGELOG))


def partials_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Partial summaries that break a rule, with the rule."""
    return CL.partial_violations(read_table(spark, base, C.PARTIALS))
