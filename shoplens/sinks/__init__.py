"""Sinks: keyed upserts into partitioned Parquet tables, appends, and topic writers."""

__all__ = [
]
