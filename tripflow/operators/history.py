"""Every version that the rows of a current-trips table ever had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.schemas import CHANGELOG_COLUMNS


def trip_versions(index: DataFrame, changelog: DataFrame) -> DataFrame:
    """The rows of ``index`` (``initial`` true) and each report that added a trip or replaced its current row.

    Reports are applied by ascending batch_id; repeated ones are one.  A report replaces a row that has fewer
    readings, then one that had not expired, then one of an earlier batch, and also one equal in all three.
    ``replaced_by`` is the batch of the report that came in its place, null for current rows.
    """
    reports = changelog.select(*CHANGELOG_COLUMNS).dropDuplicates(["trip_id", "batch_id"])
    rows = index.select(*CHANGELOG_COLUMNS, F.lit(True).alias("initial")).unionByName(reports.withColumn("initial", F.lit(False)))
    in_turn = Window.partitionBy("trip_id").orderBy(F.desc("initial"), "batch_id")
    rank = F.struct("num_events", "expired", "batch_id")
    best = F.max(rank).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.withColumns({"rank": rank, "best": best}).where("best IS NULL OR rank >= best")
    return versions.withColumn("replaced_by", F.lead("batch_id").over(in_turn)).select(*CHANGELOG_COLUMNS, "initial", "replaced_by")


def as_of(versions: DataFrame, batch_id: int) -> DataFrame:
    """The current-trips table as it stood after a batch."""
    there = F.col("initial") | (F.col("batch_id") <= batch_id)
    gone = F.coalesce(F.col("replaced_by") <= batch_id, F.lit(False))
    return versions.where(there & ~gone).select(*CHANGELOG_COLUMNS)


def without_replaced(versions: DataFrame, before: int) -> DataFrame:
    """The versions without those replaced before a batch; the table can then be read as of that batch and later."""
    return versions.where(F.col("replaced_by").isNull() | (F.col("replaced_by") >= before))
