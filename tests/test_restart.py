"""A tracking job that was stopped and started again gives the trips of one that ran through."""

import pytest
from pyspark.sql import functions as F

from tripflow.plans.streams import resume_trip_tracking, topic_trip_tracking


@pytest.fixture(scope="module")
def hours(spark, data_dir, tmp_path_factory):
    """The first five hours of the topic."""
    topic = spark.read.parquet(f"{data_dir}/sf0.001/telemetry_log.parquet")
    hour = F.date_trunc("hour", "timestamp")
    first = [r[0] for r in topic.select(hour.alias("h")).distinct().orderBy("h").limit(5).collect()]
    base = str(tmp_path_factory.mktemp("hours"))
    topic.where(hour <= first[-1]).coalesce(1).write.parquet(f"{base}/telemetry_log.parquet")
    return base


@pytest.fixture(scope="module")
def unbroken(spark, hours):
    return sorted(topic_trip_tracking(spark, hours).collect())


@pytest.mark.parametrize("stop_after", [0, 2, 4, 9])
def test_restart_changes_nothing(spark, hours, unbroken, stop_after):
    assert len(unbroken) > 1
    assert sorted(resume_trip_tracking(spark, hours, stop_after).collect()) == unbroken
