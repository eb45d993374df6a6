"""Record keys: 8-byte big-endian longs and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_as_long(key: Column) -> Column:
    """Read an exactly 8-byte key as a signed big-endian long; null otherwise."""
    return F.when(F.length(key) == 8, F.conv(F.hex(key), 16, -10).cast("long"))


def long_as_key(value: Column) -> Column:
    """Write a long as an 8-byte big-endian key (two's complement)."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def prefix_key(value: Column, separator: str = ";") -> Column:
    """The bytes of a payload before its first separator byte, or all of it.

    Works on the raw bytes through their hex form, matching whole byte pairs
    only, so nothing is decoded or validated.
    """
    sep_hex = separator.encode("utf-8").hex().upper()
    hexed = F.hex(value)
    head = rf"^((?:[0-9A-F]{{2}})*?){sep_hex}"
    return F.when(hexed.rlike(head), F.unhex(F.regexp_extract(hexed, head, 1))).otherwise(value)


def shard_partition_key(text: Column, fallback: Column, separator: str = ";") -> Column:
    """Text before the first separator, or ``fallback`` when that text is empty."""
    head = F.substring_index(text, separator, 1)
    return F.when(head == "", fallback).otherwise(head)
