"""Removal of long word sequences that earlier documents already hold.

Every ``WINDOW`` consecutive words of a document are an edge of a de Bruijn
graph over word sequences.  An edge that also starts in a document with a
smaller id is a repetition, and the words it covers are removed.

The graph is kept compact.  Each edge is filed under its anchor, the least hash
of ``GRAM`` consecutive words inside it; equal edges have equal anchors.  The
edges around one anchor form an unbranched path through their text and travel
as one row of fixed size, about a fifth as many rows as words.  Most paths end
there: no other document has their anchor, or an earlier one has the same path.
Where paths of several documents meet at an anchor but differ, the graph
branches; only these are taken apart again, at their source coordinates, and
compared edge by edge.

Paths and edges that occur more than once among those a task holds are settled
there, so a passage that a third of all documents share reaches the shuffle a
few times per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bit_filters import id_filter, perhaps_listed
from shoplens.llm.lineage import saved
from shoplens.llm.words import SPACED, Words, mix, runs, text_slices
from shoplens.sources.tables import read_table

WINDOW = 13
GRAM = 5
#: Paths or edges that a task compares with each other before it hands them over; its memory follows this number.
ROWS_AT_ONCE = 500_000
#: Bits of an anchor that travel.  Anchors that meet by chance only send more paths to the comparison of edges.
ANCHOR_BITS = 48


def _settled(names: list[str], key: np.ndarray, ids: np.ndarray, place: np.ndarray, equal: np.ndarray) -> pa.RecordBatch:
    """A batch of rows, ``repeated`` where a smaller id holds the same ``equal``; these need not meet any other."""
    order = np.lexsort((ids, equal))
    new = runs(equal[order])
    repeated = np.zeros(len(ids), dtype=bool)
    repeated[order] = np.repeat(ids[order][new], np.diff(np.append(new, len(order)))) < ids[order]
    # Settled rows go by their document, so that those of one passage spread over all tasks.
    key = np.where(repeated, ids.view(np.uint64), key)
    columns = [key.view(np.int64), ids, place, repeated, *([np.where(repeated, 0, equal.view(np.int64))] if "path" in names else [])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _together(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Join small parts into some of about :data:`ROWS_AT_ONCE` rows."""
    found, size = [], 0
    for part in parts:
        found.append(part)
        size += len(part[0])
        if size >= ROWS_AT_ONCE:
            yield tuple(np.concatenate(c) for c in zip(*found, strict=True))
            found, size = [], 0
    if size:
        yield tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path: its anchor, its place (16 times the first word plus the number of edges), and a 64-bit hash of its edges."""

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for part in text_slices(batches):
            words = Words(part.column("text"), SPACED)
            at, whole, where, anchor = words.anchored(WINDOW, GRAM)
            new = runs(where)
            if not len(new):
                continue
            ends = np.append(new[1:], len(at))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(whole * (2 * (where - at) + 1).astype(np.uint64), dtype=np.uint64)])
            of = words.text_of[at[new]]
            first = at[new] - words.first_word[of]
            yield anchor[new] >> np.uint64(64 - ANCHOR_BITS), np.asarray(part.column("doc_id"))[of], first * 16 + ends - new, mix(total[ends] - total[new])

    for anchor, ids, place, path in _together(found()):
        yield _settled(["anchor", "doc_id", "place", "repeated", "path"], anchor, ids, place, path)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the number of the list that each is from."""
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), sizes)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of the paths at ``places`` of each text, each with its first word."""

    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for part in text_slices(batches):
            words = Words(part.column("text"), SPACED)
            whole, at = words.grams(WINDOW)
            places, of = _flat(part.column("places"))
            length = places & 15
            begins = np.cumsum(length) - length
            of = np.repeat(of, length)
            start = np.repeat((places >> 4) - begins, length) + np.arange(len(of))
            yield whole[np.searchsorted(at, words.first_word[of] + start)], np.asarray(part.column("doc_id"))[of], start

    for edge, ids, start in _together(found()):
        yield _settled(["edge", "doc_id", "start", "repeated"], edge, ids, start, edge)


def _span(start: Column, edges: Column | int) -> Column:
    """The words that ``edges`` neighbouring edges cover, as one number."""
    return F.shiftleft(start, 32) + start + WINDOW - 1 + edges


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Word ranges of each document that repeat a document with a smaller ``doc_id``.

    ``documents`` has ``doc_id, text``; other columns are ignored.  Returns
    ``doc_id, spans`` for documents with repetitions, where ``spans`` are the
    word ranges of repeated windows, sorted and partly overlapping, each as the
    number ``start * 2**32 + end``.  Null texts and texts under ``WINDOW`` words repeat nothing.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    paths = texts.mapInArrow(_paths, "anchor long, doc_id long, place long, repeated boolean, path long")
    same_path, same_anchor = Window.partitionBy("anchor", "path"), Window.partitionBy("anchor")
    met = paths.withColumn("repeated", F.col("repeated") | (F.min("doc_id").over(same_path) < F.col("doc_id")))
    branches = (F.min("doc_id").over(same_anchor) < F.max("doc_id").over(same_anchor)) & (F.min("path").over(same_anchor) < F.max("path").over(same_anchor))
    met = met.withColumn("branches", branches).where("repeated OR branches")
    of_text = saved(met.groupBy("doc_id").agg(F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("whole"), F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("places")))

    places = of_text.where("size(places) > 0").select("doc_id", "places")
    edges = perhaps_listed(texts, id_filter(places)).join(places, "doc_id").mapInArrow(_edges, "edge long, doc_id long, start long, repeated boolean")
    earlier = F.min("doc_id").over(Window.partitionBy("edge")) < F.col("doc_id")
    single = edges.withColumn("earlier", earlier).where("repeated OR earlier").groupBy("doc_id").agg(F.collect_set(_span(F.col("start"), 1)).alias("single"))
    spans = F.concat(F.transform("whole", lambda p: _span(F.shiftright(p, 4), p % 16)), F.coalesce("single", F.array().cast("array<long>")))
    return of_text.select("doc_id", "whole").join(single, "doc_id", "left").select("doc_id", F.array_sort(F.array_distinct(spans)).alias("spans")).where("size(spans) > 0")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = Words(part.column("text"), SPACED)
        spans = part.column("spans")
        flat, of = _flat(spans)
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, words.first_word[of] + (flat >> 32), 1)
        np.add.at(cover, words.first_word[of] + (flat & 0xFFFFFFFF), -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.bincount(words.text_of[gone], minlength=len(spans))
        texts = []
        data = words.bytes.tobytes()
        for i in range(len(spans)):
            a, b = words.first_word[i], words.first_word[i + 1]
            keep = np.flatnonzero(~gone[a:b]) + a
            texts.append(b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)]))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per document, where ``kept`` holds the words left, one space between."""
    documents = documents.select("doc_id", "text")
    spans = saved(repeated_spans(documents))
    ids = id_filter(spans)
    # Only texts that may have repetitions are shuffled to meet their spans.
    touched = perhaps_listed(documents, ids).join(spans, "doc_id", "left")
    others = perhaps_listed(documents, ids, listed=False).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    rows = touched.unionByName(others)
    return rows.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed words per document, with a digest of the words left."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
