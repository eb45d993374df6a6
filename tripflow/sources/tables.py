"""Readers for landed tables and line files, as tables or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import configure


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A landed Parquet table as a DataFrame.

    With ``spread``, a table whose scan yields fewer partitions than the
    cluster has cores (a large file written as one row group, say) is dealt
    round-robin over the cores first, so that expensive per-row parsing runs
    in parallel.  Scans that are already wide are left alone.
    """
    configure(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table read as a file stream.

    The file source needs a folder. A table that is one file is found in its
    folder by name; a table that is a folder of part files is read as it is.
    """
    configure(spark)
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, _, file_name = path.rstrip("/").rpartition("/")
    # Spark lists the files, so this also holds behind a URI.
    if [f.rpartition("/")[2] for f in table.inputFiles()] == [file_name]:
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def scan_line_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read UTF-8 line files into (file_path, line_number, value, modified_at).

    Each file is read whole and split on newlines, which gives exact 1-based
    line numbers; a final newline does not make an extra empty line.  Files
    are small uploads (one per device and hour), so a file fits in a task.
    """
    configure(spark)
    reader = spark.readStream if stream else spark.read
    raw = reader.option("wholetext", "true").text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    body = F.regexp_replace(F.col("text"), r"\n\z", "")
    return raw.select(
        "file_path",
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"),
        "modified_at",
    ).select("file_path", (F.col("pos") + 1).cast("long").alias("line_number"), "value", "modified_at")
