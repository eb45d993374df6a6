"""Column expressions for the wire format, record keys and trip fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work on tables and streams alike.
"""

from tripflow.functions.wire import (
    REJECT_REASONS,
    decode_payload,
    event_time_from_field,
    is_valid_utf8,
    reading_fields,
    reject_reason,
    speed_from_field,
    split_fields,
    trim_space,
    wire_line,
)
from tripflow.functions.keys import key_as_long, long_as_key, prefix_key, shard_partition_key
from tripflow.functions.trip import trip_duration_ms, trip_id, to_millis, from_millis

__all__ = [
    "REJECT_REASONS",
    "decode_payload",
    "event_time_from_field",
    "is_valid_utf8",
    "reading_fields",
    "reject_reason",
    "speed_from_field",
    "split_fields",
    "trim_space",
    "wire_line",
    "key_as_long",
    "long_as_key",
    "prefix_key",
    "shard_partition_key",
    "trip_duration_ms",
    "trip_id",
    "to_millis",
    "from_millis",
]
