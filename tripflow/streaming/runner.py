"""Running stream queries to the end of what their sources hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    fmt: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    trigger: str | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Start a query with a checkpoint, into ``batch_fn`` or a file sink.

    Without a ``trigger`` interval it takes what the source holds now and ends.
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).options(**(options or {}))
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    return w.foreachBatch(batch_fn).start() if batch_fn is not None else w.format(fmt).start(path)


def drain(stream: DataFrame, checkpoint: str, *args, **options) -> None:
    """Run a query over what its source holds now; its errors are raised here."""
    start(stream, checkpoint, *args, **options).awaitTermination()


@contextmanager
def closing_batch(spark: SparkSession, wanted: bool) -> Iterator[None]:
    """Whether queries started here end with a batch that has no data but moves the watermark.

    A run that is continued later must not have one: an unbroken run has none there.
    """
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(wanted).lower())
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def open_groups(query: StreamingQuery) -> int | None:
    """Groups that a stateful query still keeps state for, None before its first micro-batch has ended."""
    operators = (query.lastProgress or {}).get("stateOperators")
    return operators[0]["numRowsTotal"] if operators else None
