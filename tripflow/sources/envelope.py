"""Map each input's records onto the common envelope.

``key BINARY, value BINARY, partition STRING, offset STRING, timestamp TIMESTAMP``

Partition and offset are strings so that they hold a topic's integers as well
as a shard stream's shard ids and sequence numbers.  The functions are plain
projections: they work on landed tables and on streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import ENVELOPE_COLUMNS


def topic_envelope(records: DataFrame, *extra: Column) -> DataFrame:
    """Topic records (key, value, partition, offset, timestamp, ...) as envelopes, with ``extra`` columns if any."""
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        *extra,
    )


def shard_envelope(records: DataFrame, *extra: Column) -> DataFrame:
    """Shard-stream records as envelopes: the shard is the partition, the sequence number the offset."""
    return records.select(
        F.col("partition_key").cast("binary").alias("key"),
        F.col("data").alias("value"),
        F.col("shard_id").alias("partition"),
        F.col("sequence_number").alias("offset"),
        F.col("approximate_arrival_timestamp").cast("timestamp").alias("timestamp"),
        *extra,
    )


def file_envelope(lines: DataFrame) -> DataFrame:
    """File lines (file_path, line_number, value, modified_at) as envelopes.

    The line text becomes its UTF-8 bytes unchanged (a byte-order mark or a
    trailing CR stays); files carry no key.
    """
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.col("file_path").alias("partition"),
        F.col("line_number").cast("string").alias("offset"),
        F.col("modified_at").cast("timestamp").alias("timestamp"),
    )


def union_envelopes(*envelopes: DataFrame) -> DataFrame:
    """All rows of the given envelopes, duplicates kept; one input passes through."""
    if not envelopes:
        raise ValueError("union_envelopes needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), [e.select(*ENVELOPE_COLUMNS) for e in envelopes])
