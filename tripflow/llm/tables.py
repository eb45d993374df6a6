"""Reading the corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet into a new folder of the shared checkpoint folder and read it from there.

    Later steps then read files that every executor can reach, however many executors are lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_few_files(df: DataFrame) -> DataFrame:
    """df in at most four partitions a core, for small rows dealt evenly: with more, opening and closing the files
    takes longer than the rows do."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)
