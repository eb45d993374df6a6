"""Exports hold exactly the rows they were given, whatever is in them."""

import datetime as dt
from tripflow.plans import streams
from tripflow.schemas import CHANGELOG

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
# Made-up serials with everything that a text format may trip over.
SERIALS = ["7", "", " 8 ", 'a"b', "line\nend", "cr\rlf\r\n", "a,b;c", "back\\slash", "\\N ", "\\n"]


def _changelog(spark, tmp_path):
    rows = [(f"t{i}", d, 0, 1, i % 2 == 0, 1.5, 4.9e-324, 0.5, T, T, "RUNNING", 3) for i, d in enumerate(SERIALS)]
    frame = spark.createDataFrame(rows, CHANGELOG)
    frame.write.parquet(str(tmp_path / "trip_changelog.parquet"))
    return frame


def test_files_hold_the_changelog(spark, tmp_path):
    expected = sorted(_changelog(spark, tmp_path).collect())
    for fmt in ("csv", "json"):
        assert sorted(streams.changelog_file_export(spark, str(tmp_path), fmt).collect()) == expected


def test_idle_trips_close(spark, data_dir):
    reports = streams.idle_timeout_trips(spark, f"{data_dir}/sf0.001", idle_ms=1000).collect()
    last = {r.trip_id: r for r in sorted(reports, key=lambda r: r.batch_id)}
    assert last and all(r.expired for r in last.values())
