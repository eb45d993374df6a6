"""Sources: landed tables, line files, topics and shard streams, all mapped onto one envelope."""

from tripflow.sources.envelope import file_envelope, shard_envelope, topic_envelope, union_envelopes
from tripflow.sources.tables import read_table, scan_line_files, stream_table, table_path

__all__ = [
    "file_envelope",
    "shard_envelope",
    "topic_envelope",
    "union_envelopes",
    "read_table",
    "scan_line_files",
    "stream_table",
    "table_path",
]
