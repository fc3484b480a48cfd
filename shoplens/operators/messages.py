"""Operators common to every topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A message is identified by where the broker stored it.
MESSAGE_KEY = ["log_partition", "log_offset"]


def distinct_messages(df: DataFrame, extra_key: list[str] | None = None) -> DataFrame:
    """Keep one row per message (and per ``extra_key`` inside it).

    Rows that share a partition and offset are copies of one message, so any
    of them may stand for it.  Call this after the wide ``value`` text has
    been projected away, so the shuffle moves only compact columns.
    """
    if not any(isinstance(f.dataType, (T.MapType, T.VariantType)) for f in df.schema.fields):
        # Copies are whole repeats, so a plain distinct is the same dedup; it is
        # planned as a hash aggregate on the row, without per-column buffers.
        return df.distinct()
    return df.dropDuplicates(MESSAGE_KEY + list(extra_key or []))
