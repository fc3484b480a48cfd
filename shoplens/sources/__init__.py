"""Sources: table snapshots, message topics (file or Kafka) and ranged reads."""

from shoplens.sources.ranges import id_range_predicates, read_by_id_ranges, read_jdbc
from shoplens.sources.tables import MESSAGE_SCHEMA, read_messages, read_table

__all__ = [
    "MESSAGE_SCHEMA",
    "id_range_predicates",
    "read_by_id_ranges",
    "read_jdbc",
    "read_messages",
    "read_table",
]
