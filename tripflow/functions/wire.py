"""Parsing and rendering of ``device;yyyy-MM-dd HH:mm:ss.SSS;speed`` lines.

Rules, in the order a line is checked:

* ``bad_encoding``: the payload is not valid UTF-8.
* ``missing_field``: no payload, fewer than three ``;``-separated fields, or an
  empty device, time or speed field (speed after trimming white space).
* ``bad_time``: the time is not ``yyyy-MM-dd HH:mm:ss.`` plus one to three
  fraction digits, or not a real UTC date and time.  The digits are a decimal
  fraction: ``.5`` is 500 ms and ``.12`` is 120 ms.
* ``bad_speed``: the trimmed speed is not a finite decimal or exponent number.

The device field is kept exactly as written; fields after the third are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, first match wins.
REJECT_REASONS = ("bad_encoding", "missing_field", "bad_time", "bad_speed")

FIELD_SEPARATOR = ";"
# Accepted event-time text: date, time and one to three fraction digits. "\z" ends a pattern, as "$" would
# also match before a last line end.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}\z"
# Accepted speed text after trimming: plain decimal or exponent notation.
SPEED_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# White space around a field, carriage returns included.
SPACE = " \t\n\x0b\f\r"


def is_valid_utf8(payload: Column) -> Column:
    """True when the binary payload is well-formed UTF-8 (null stays null)."""
    return F.is_valid_utf8(payload.cast("string"))


def decode_payload(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing each ill-formed sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def split_fields(line: Column) -> Column:
    """The line's ``;``-separated fields; a trailing empty field is kept."""
    return F.split(line, FIELD_SEPARATOR, -1)


def trim_space(text: Column) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.btrim(text, F.lit(SPACE))


def event_time_from_field(text: Column) -> Column:
    """Parse the time field strictly as a UTC instant; null when it does not parse."""
    # A cast reads a time several times as fast as a format does, and the pattern makes it as strict.
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def speed_from_field(text: Column) -> Column:
    """Parse a speed field, trimmed first; null unless it is a finite number."""
    trimmed = trim_space(text)
    value = trimmed.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(trimmed.rlike(SPEED_PATTERN) & finite, value)


def reading_fields(parts: Column) -> dict[str, Column]:
    """Raw device, time and speed of a line's fields (null when missing), and the number of fields."""
    return {"device": F.get(parts, 0), "time": F.get(parts, 1), "speed": F.get(parts, 2), "n": F.size(parts)}


def reject_reason(payload_valid: Column, parts: Column, event_time: Column, speed: Column) -> Column:
    """The first broken rule of a line, or null when the line is a valid reading.

    ``payload_valid`` says whether the payload decoded as UTF-8; ``parts`` are the line's fields (null when the payload
    was null), and ``event_time`` and ``speed`` what they were parsed to.
    """
    f = reading_fields(parts)
    missing = (
        parts.isNull()
        | (f["n"] < 3)
        | (F.coalesce(f["device"], F.lit("")) == "")
        | (F.coalesce(f["time"], F.lit("")) == "")
        | (F.coalesce(trim_space(f["speed"]), F.lit("")) == "")
    )
    return (
        F.when(~payload_valid, F.lit("bad_encoding"))
        .when(missing, F.lit("missing_field"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(speed.isNull(), F.lit("bad_speed"))
    )


def wire_line(device_id: Column, event_time: Column, speed: Column) -> Column:
    """Render a reading as a wire line with a session-zone (UTC) time and three fraction digits.

    The speed is written in Spark's shortest round-trip form of the double, so
    parsing the line gives back the same value.
    """
    return F.concat_ws(
        FIELD_SEPARATOR,
        device_id,
        F.date_format(event_time, "yyyy-MM-dd HH:mm:ss.SSS"),
        speed.cast("string"),
    )
