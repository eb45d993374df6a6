"""A stream source for sharded services, around the client that the caller brings.

Each shard is an input partition of its own with a position of its own.  Spark keeps the positions in the query's
checkpoint, so a restarted query goes on after the last record of each shard that it has handled.  A client is any
object with the methods of ``ShardClient``; it is made anew wherever it is needed, so connections are never sent.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = (
    "sequence_number string, shard_id string, stream_name string, partition_key string, data binary, "
    "approximate_arrival_timestamp timestamp"
)
# The position before a shard's oldest record.
OLDEST = ""


class ShardClient(Protocol):
    """What a service's client has to offer."""

    def last_positions(self) -> dict[str, str]:
        """Sequence number of the newest record of each shard that has any."""

    def records(self, shard_id: str, after: str, upto: str) -> Iterator[tuple[str, str, bytes, datetime]]:
        """(sequence number, partition key, data, arrival time) of the records after one position up to another,
        in order; ``after`` is empty for the oldest record."""


class _Range(InputPartition):
    def __init__(self, shard_id: str, after: str, upto: str):
        self.shard_id, self.after, self.upto = shard_id, after, upto


def shard_stream(spark: SparkSession, client: Callable[[], ShardClient], stream_name: str) -> DataFrame:
    """Stream a sharded service's records from the oldest one; ``shard_envelope`` takes the rows as they are.

    Shards that appear later are read from their first record.  One that was closed keeps its position.
    """

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {}

        def latestOffset(self) -> dict:
            return client().last_positions()

        def partitions(self, start: dict, end: dict) -> list[_Range]:
            ranges = [_Range(shard, start.get(shard, OLDEST), upto) for shard, upto in sorted(end.items())]
            return [r for r in ranges if r.after != r.upto]

        def read(self, partition: _Range) -> Iterator[tuple]:
            for number, key, data, arrival in client().records(partition.shard_id, partition.after, partition.upto):
                yield number, partition.shard_id, stream_name, key, data, arrival

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tripflow_shards"

        def schema(self) -> str:
            return SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader()

    # The source runs in Python processes that may not have this module.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Source)
    return spark.readStream.format(Source.name()).load()
