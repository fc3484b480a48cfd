"""Bit filters of fixed size over 64-bit values.

A filter answers "perhaps in the set" or "surely not".  It takes two megabytes
whatever the data, so it can be sent to every task; a fuller filter only lets
more rows pass to the exact step behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix

BITS = 24


def bit_filter(rows: DataFrame) -> np.ndarray:
    """The filter of all values of the one ``long`` column ``bit``, each from 0 to 2^BITS."""
    word, bit = F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")
    packed = rows.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()  # at most 2^(BITS - 6) rows
    words = np.zeros(1 << (BITS - 6), dtype=np.int64)
    words[packed["word"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def may_hold(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the filter has the bits at ``positions``."""
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1 > 0


def _id_positions(batch: pa.RecordBatch) -> np.ndarray:
    ids = np.asarray(pc.fill_null(batch.column("doc_id"), 0)).astype(np.int64).view(np.uint64)
    return (mix(ids) >> np.uint64(64 - BITS)).astype(np.int64)


def _id_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_id_positions(batch)))], names=["bit"])


def id_filter(ids: DataFrame) -> np.ndarray:
    """The filter of the ids in column ``doc_id``."""
    return bit_filter(ids.select("doc_id").where("doc_id IS NOT NULL").mapInArrow(_id_bits, "bit long"))


def perhaps_listed(documents: DataFrame, ids: np.ndarray, listed: bool = True) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` may be in the filter, or with ``listed=False`` all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(ids, _id_positions(batch)) == listed))

    return documents.mapInArrow(run, documents.schema)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without those named in ``ids`` (``doc_id``); only rows that may be named are shuffled."""
    named = id_filter(ids)
    rest = perhaps_listed(documents, named).join(ids.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
    return perhaps_listed(documents, named, listed=False).unionByName(rest)
