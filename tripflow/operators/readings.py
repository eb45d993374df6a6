"""From envelopes to typed readings: decode, parse, quarantine and deduplicate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.wire import (
    decode_payload,
    event_time_from_field,
    is_valid_utf8,
    reading_fields,
    reject_reason,
    speed_from_field,
    split_fields,
)
from tripflow.schemas import ENVELOPE_COLUMNS, READING_COLUMNS

BOM = "\ufeff"
REPLACEMENT = "\ufffd"

# Source labels of merged inputs, in tie-break order.
SOURCES = ("topic", "shard", "file")


def to_lines(envelope: DataFrame) -> DataFrame:
    """Decoded line and arrival time of each record; bad bytes become U+FFFD."""
    return envelope.select(decode_payload(F.col("value")).alias("line"), F.col("timestamp").alias("arrival_time"))


def classify(envelope: DataFrame, from_text: bool = False) -> DataFrame:
    """Envelope columns plus ``reason`` and, for accepted rows, the reading columns.

    With ``from_text`` the payload is text that was decoded upstream (uploaded
    files): a leading byte-order mark is removed and a line holding U+FFFD,
    the mark of undecodable bytes, is rejected as ``bad_encoding``.
    """
    text = decode_payload(F.col("value"))
    valid = F.coalesce(is_valid_utf8(F.col("value")), F.lit(True))
    if from_text:
        text = F.regexp_replace(text, "^" + BOM, "")
        valid = valid & ~F.coalesce(F.instr(text, REPLACEMENT) > 0, F.lit(False))
    # Each step uses what the one before it has worked out, so that no field is split or parsed twice.
    split = envelope.select(*ENVELOPE_COLUMNS, split_fields(text).alias("_parts"), valid.alias("_valid"))
    f = reading_fields(F.col("_parts"))
    parsed = split.select(
        "*", event_time_from_field(f["time"]).alias("event_time"), speed_from_field(f["speed"]).alias("speed")
    )
    return parsed.select(
        *ENVELOPE_COLUMNS,
        reject_reason(*map(F.col, ("_valid", "_parts", "event_time", "speed"))).alias("reason"),
        f["device"].alias("device_id"),
        "event_time",
        "speed",
        F.col("timestamp").alias("arrival_time"),
    )


def keep_rows(classified: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """Rows of a classified frame where ``keep`` holds, with the given columns."""
    # A plain filter on ``reason`` would be pushed below the projection that
    # parses the line, so every row would be parsed once for the filter and
    # again for the output.  Exploding a one-element array (or nothing) keeps
    # the parse in a single projection, where shared parts are computed once.
    row = F.struct(*[F.col(c) for c in columns])
    return classified.select(F.explode(F.when(keep, F.array(row))).alias("_r")).select("_r.*")


def accepted(classified: DataFrame) -> DataFrame:
    """Typed readings of the rows that passed every rule."""
    return keep_rows(classified, F.col("reason").isNull(), READING_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """The envelope of each rejected row with the first rule it broke."""
    return keep_rows(classified, F.col("reason").isNotNull(), [*ENVELOPE_COLUMNS, "reason"])


def parse_events(envelope: DataFrame, from_text: bool = False) -> DataFrame:
    """Typed readings (device_id, event_time, speed, arrival_time); repeats kept."""
    return accepted(classify(envelope, from_text))


def quarantine_records(envelope: DataFrame, from_text: bool = False) -> DataFrame:
    """Records that are not valid readings, each with the reason it failed."""
    return rejected(classify(envelope, from_text))


def _first_by(order: list[Column], keys: list[str], payload: list[str], frame: DataFrame) -> DataFrame:
    best = F.min(F.struct(*order, *[F.col(c).alias(c) for c in payload])).alias("_best")
    picked = frame.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def dedup_readings(readings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One reading per (device_id, event_time): earliest arrival, then lowest speed.

    A plain aggregation: Spark combines repeats map-side before the shuffle,
    and the shuffle key is the fine-grained pair, so a busy device does not
    concentrate in one task.  ``extra`` columns break remaining ties in the
    given order and are carried along.
    """
    order = [F.col("arrival_time").alias("_a"), F.col("speed").alias("_s")] + [F.col(c).alias(f"_{c}") for c in extra]
    payload = ["speed", "arrival_time", *extra]
    out = _first_by(order, ["device_id", "event_time"], payload, readings)
    return out.select(*READING_COLUMNS, *extra)


def tag_source(readings: DataFrame, source: str) -> DataFrame:
    """Readings with a ``source`` label and its tie-break rank."""
    return readings.select(*READING_COLUMNS, F.lit(source).alias("source"))


def source_rank(source: Column) -> Column:
    """Tie-break rank of a source label: topic, then shard, then file."""
    return F.array_position(F.array(*[F.lit(s) for s in SOURCES]), source)


def source_bit(source: Column) -> Column:
    """One bit per source label (topic 1, shard 2, file 4), for OR-ing sets of sources."""
    return F.when(source == SOURCES[0], 1).when(source == SOURCES[1], 2).when(source == SOURCES[2], 4).otherwise(0)


def merge_sources(tagged: list[DataFrame]) -> DataFrame:
    """Union readings tagged by source, deduplicated across sources.

    Per (device_id, event_time) the reading with the earliest arrival, then
    the lowest speed, then the source in the order topic, shard, file wins.
    """
    allr = reduce(lambda a, b: a.unionByName(b), tagged).withColumn("_rank", source_rank(F.col("source")))
    return dedup_readings(allr, extra=("_rank", "source")).drop("_rank")
