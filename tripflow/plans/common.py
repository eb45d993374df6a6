"""Shared inputs and helpers of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.readings import accepted, classify, tag_source
from tripflow.session import configure, work_dir
from tripflow.sources.envelope import file_envelope, shard_envelope, topic_envelope
from tripflow.sources.tables import read_table

TOPIC = "telemetry_log"
SHARDS = "shard_log"
FILES = "landing_lines"
PARTIALS = "trip_partials"
CHANGELOG = "trip_changelog"
INDEX = "trip_index"


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(configure(spark), base, TOPIC, spread=True)


def topic_classified(spark: SparkSession, base: str) -> DataFrame:
    """Topic envelopes with reject reason and reading columns."""
    return classify(topic_envelope(topic_records(spark, base)))


def topic_readings(spark: SparkSession, base: str) -> DataFrame:
    return accepted(topic_classified(spark, base))


def shard_classified(spark: SparkSession, base: str) -> DataFrame:
    return classify(shard_envelope(read_table(configure(spark), base, SHARDS, spread=True)))


def file_classified(spark: SparkSession, base: str) -> DataFrame:
    return classify(file_envelope(read_table(configure(spark), base, FILES, spread=True)), from_text=True)


def source_classified(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Classified envelopes of the three inputs, by source label."""
    return {
        "topic": topic_classified(spark, base),
        "shard": shard_classified(spark, base),
        "file": file_classified(spark, base),
    }


def tagged_readings(spark: SparkSession, base: str) -> list[DataFrame]:
    return [tag_source(accepted(c), name) for name, c in source_classified(spark, base).items()]


def write_and_read(df: DataFrame, spark: SparkSession, name: str, path: str | None = None) -> DataFrame:
    """Write a result as Parquet under the work folder and return it read back."""
    out = path or work_dir(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
