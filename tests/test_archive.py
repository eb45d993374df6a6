"""The raw archive holds each record once, whatever is read again."""

from datetime import datetime

from pyspark.sql import functions as F

from tripflow.plans import streams
from tripflow.sinks.archive import IDENTITY, RecordArchive


def test_records_are_archived_once(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "archive")
    got = streams.raw_record_archive(spark, base, out)
    topic = spark.read.parquet(f"{base}/telemetry_log.parquet").select(F.lit("topic"), "topic", "partition", "offset").distinct().count()
    shard = spark.read.parquet(f"{base}/shard_log.parquet").select("shard_id", "sequence_number").distinct().count()
    assert dict(got.groupBy("source").count().collect()) == {"topic": topic, "shard": shard}
    before = sorted(got.select(*IDENTITY, "day").collect())
    # Run again from the saved positions, then with the positions lost.
    streams.raw_record_archive(spark, base, out)
    RecordArchive(spark, f"{out}/records").add(got.drop("day"))
    again = RecordArchive(spark, f"{out}/records")
    assert sorted(again.read().select(*IDENTITY, "day").collect()) == before
    ends = {(r.source, r.partition): int(r.offset) for r in again.positions().collect()}
    expected = {}
    for r in got.select("source", "partition", "offset").collect():
        expected[r.source, r.partition] = max(expected.get((r.source, r.partition), 0), int(r.offset))
    assert ends == expected


def _records(spark, *rows):
    """Records (source, offset, day of January) of one partition; equal but for these."""
    return spark.createDataFrame(
        [(source, "s", b"k", None, "0", offset, datetime(2024, 1, day) if day else None) for source, offset, day in rows],
        "source string, stream string, key binary, value binary, partition string, offset string, timestamp timestamp",
    )


def test_only_folders_of_the_same_source_and_day_are_read_for_repeats(spark, tmp_path):
    archive = RecordArchive(spark, str(tmp_path / "records"))
    archive.add(_records(spark, ("topic", "1", 1), ("topic", "2", 2), ("shard", "1", 1), ("shard", "2", 2)))
    more = _records(spark, ("shard", "1", 1), ("shard", "3", 1)).withColumn("day", F.to_date("timestamp"))
    read = archive._stored_beside(more).select(F.regexp_extract(F.input_file_name(), "source=(.*)/", 1)).distinct()
    assert [r[0] for r in read.collect()] == ["shard/day=2024-01-01"]


def test_same_offsets_of_other_sources_and_records_without_an_identity(spark, tmp_path):
    archive = RecordArchive(spark, str(tmp_path / "records"))
    rows = [("topic", "1", 1), ("shard", "1", 1), ("shard", "2", None), (None, "1", 1), ("shard", None, 1)]
    archive.add(_records(spark, *rows, *rows))
    assert archive.read().count() == 5
    # Nothing equals null, so records without a source or an offset are added again, and so are those without a day.
    archive.add(_records(spark, *rows))
    got = archive.read().groupBy("source", "offset").count().collect()
    assert {(r.source, r.offset): r["count"] for r in got} == {("topic", "1"): 1, ("shard", "1"): 1, ("shard", "2"): 2, (None, "1"): 2, ("shard", None): 2}
    archive.add(_records(spark))
    assert archive.read().count() == 8
