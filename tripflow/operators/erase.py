"""Finding and leaving out all rows of given devices, raw records included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\t-\r ]+"
# Latin-1 shows every byte as one character, so records compare byte by byte, valid text or not.
_BYTES = "ISO-8859-1"
_BOM = "﻿".encode().decode(_BYTES)


def _shown(serials: list[str]) -> list[str]:
    return [s.encode().decode(_BYTES) for s in serials]


def names_device(payload: Column, serials: list[str]) -> Column:
    """Whether a binary wire line is of one of the devices, be it a valid reading or not.

    The device is what stands before the first ``;``, without a byte-order mark and surrounding white space.
    """
    field = F.substring_index(F.decode(payload, _BYTES), ";", 1)
    field = F.regexp_replace(F.regexp_replace(field, f"^{_BOM}", ""), rf"^{_SPACE}|{_SPACE}\z", "")
    return F.coalesce(field.isin(_shown(serials)), F.lit(False))


def is_key(key: Column, serials: list[str]) -> Column:
    """Whether a binary record key is exactly one of the serials."""
    return F.coalesce(F.decode(key, _BYTES).isin(_shown(serials)), F.lit(False))


def device_rows(table: DataFrame, serials: list[str]) -> Column:
    """Condition for the rows of a stored table that belong to the devices, by the columns that the table has."""
    binary = lambda c: F.col(c) if dict(table.dtypes)[c] == "binary" else F.encode(F.col(c), "UTF-8")
    if "device_id" in table.columns:
        return F.coalesce(F.col("device_id").isin(serials), F.lit(False))
    found = [names_device(binary(c), serials) for c in ("value", "data") if c in table.columns]
    found += [is_key(binary(c), serials) for c in ("key", "partition_key") if c in table.columns]
    if not found:
        raise ValueError("the table has no device, payload or key column")
    return F.array_contains(F.array(*found), True)
