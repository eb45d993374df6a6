"""Audits of reports and probes on rows made up for the purpose."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators.audits import probes
from tripflow.schemas import CHANGELOG

T = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_any_digits_are_a_probe(spark):
    data = ["testData-1000", "testData-9999999999999999", "testData-" + "9" * 30, "testData-", "testData-1x", "7;2026;1"]
    frame = spark.createDataFrame([(str(i), d) for i, d in enumerate(data)], "sequence_number string, d string")
    rows = frame.select("sequence_number", F.lit("s").alias("shard_id"), F.lit("k").alias("partition_key"),
                        F.encode("d", "UTF-8").alias("data"), F.timestamp_millis(F.lit(3000)).alias("approximate_arrival_timestamp"))
    got = {r.sequence_number: (r.created_at is None, r.age_ms) for r in probes(rows).collect()}
    assert got == {"0": (False, 2000), "1": (True, 3000 - 9999999999999999), "2": (True, None)}
