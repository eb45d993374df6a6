"""Streams read the same rows from one file, a folder of part files and a URI; parsing is strict at line ends."""

import shutil

from pyspark.sql import functions as F

from tripflow.functions.wire import event_time_from_field, speed_from_field
from tripflow.sources.tables import stream_table


def _streamed(spark, base, tmp_path, name):
    query = (
        stream_table(spark, base, "telemetry_log")
        .writeStream.format("parquet")
        .option("path", str(tmp_path / name))
        .option("checkpointLocation", str(tmp_path / f"{name}-state"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(str(tmp_path / name)).count()


def test_streams_read_any_layout(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001/telemetry_log.parquet"
    one, parts = tmp_path / "one", tmp_path / "parts"
    one.mkdir()
    shutil.copyfile(source, one / "telemetry_log.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(parts / "telemetry_log.parquet"))
    expected = spark.read.parquet(source).count()
    for name, base in (("a", str(one)), ("b", str(parts)), ("c", f"file:{one}"), ("d", f"file:{parts}")):
        assert _streamed(spark, base, tmp_path, name) == expected


def test_line_ends_after_a_field_are_no_part_of_it(spark):
    times = ["2026-03-02 10:00:07.500", "2026-03-02 10:00:07.500\r", "2026-03-02 10:00:07.500\n"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(event_time_from_field(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]
    assert spark.createDataFrame([("6.5\r",)], "s string").select(speed_from_field(F.col("s"))).first()[0] == 6.5
