"""Benchmark decontamination by winnowing.

Training texts that repeat benchmark items spoil an evaluation.  A document is
contaminated where ``WINDOW`` consecutive words of an item occur in it; an item
with fewer words counts as one window.  Words are runs of digits, letters and
non-ASCII characters, compared without ASCII case.

Winnowing keeps, of each window, only its least hash of ``GRAM`` consecutive
words, so a text leaves about two fingerprints per seven words, and every
shared window is sure to share one.  Documents and items are joined on
fingerprints; hits are extended to whole windows, which are compared too.
The join is left to Spark: a small benchmark is broadcast by its measured size,
a large one is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import ALPHANUMERIC, Words, as_lists, mix, runs, text_slices
from shoplens.sources.tables import read_table

WINDOW = 10
GRAM = 5


def _anchored(words: Words, n: int) -> tuple[np.ndarray, ...]:
    """Windows of ``n`` words as in :meth:`Words.anchored`, with anchors that differ between lengths."""
    at, whole, where, anchor = words.anchored(n, min(GRAM, n))
    return at, whole, where, mix(anchor ^ np.uint64(n))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = Words(part.column("text"), ALPHANUMERIC, lower=True)
        for n in range(1, WINDOW + 1):
            at, whole, _, anchor = _anchored(words, n)
            of = words.text_of[at]
            use = words.counts[of] >= n if n == WINDOW else words.counts[of] == n
            ids = part.column("item_id").take(pa.array(of[use]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.full(len(ids), n, np.int32)), pa.array(anchor[use].view(np.int64)), pa.array(whole[use].view(np.int64))],
                names=["item_id", "length", "anchor", "window"],
            )


def _fingerprints(lengths: list[int]):
    """Per document one row with its number of words, and one per fingerprint with the windows around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "length", "anchor", "first", "windows"]
        for part in text_slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            ids = part.column("doc_id")
            size = len(ids)
            own_key = mix(np.arange(size, dtype=np.uint64) + words.bytes.sum(dtype=np.uint64))
            none = pa.nulls(size, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words.counts), none, pa.array(own_key.view(np.int64)), none, pa.nulls(size, pa.list_(pa.int64()))], names=names
            )
            for n in lengths:
                at, whole, where, anchor = _anchored(words, n)
                new = runs(where)
                of = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(at))))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(words.text_of[at[new]])),
                        pa.nulls(len(new), pa.int64()),
                        pa.array(np.full(len(new), n, np.int32)),
                        pa.array(anchor[new].view(np.int64)),
                        pa.array((at[new] - words.first_word[words.text_of[at[new]]]).astype(np.int32)),
                        as_lists(whole, of, len(new)),
                    ],
                    names=names,
                )

    return run


def contaminated_spans(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where each document repeats benchmark items.

    ``documents`` has ``doc_id, text``, ``items`` has ``item_id, text``; other
    columns are ignored.  Returns one row per ``doc_id`` with ``n_words``,
    ``spans`` (word ranges ``start, end`` of the windows found, sorted) and
    ``item_ids`` (text, sorted).  Null and empty texts have no words and no
    spans; items without words never match, items without an id mark words but
    are not listed; repeated items count once.
    """
    windows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_windows, "item_id string, length int, anchor long, window long"
    )
    targets = windows.groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    anchors = windows.select("anchor").distinct().withColumn("shared", F.lit(True))
    lengths = sorted({r[0] for r in windows.select("length").distinct().collect()})  # at most WINDOW values
    prints = documents.select("doc_id", "text").mapInArrow(
        _fingerprints(lengths), "doc_id long, n_words long, length int, anchor long, first int, windows array<long>"
    )
    near = prints.join(anchors, "anchor", "left").where("shared OR n_words IS NOT NULL")
    each = near.select("doc_id", "n_words", "length", "first", F.posexplode_outer("windows").alias("k", "window"))
    hits = each.join(targets, "window", "left").where("items IS NOT NULL OR n_words IS NOT NULL")
    start = F.col("first") + F.col("k")
    return hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end"))))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )


#: Words that the sorted ranges of ``spans`` cover, each counted once.
COVERED = """aggregate(spans, named_struct('upto', 0, 'n', 0L),
  (a, s) -> named_struct('upto', greatest(a.upto, s.end), 'n', a.n + greatest(0, s.end - greatest(a.upto, s.start))),
  a -> a.n)"""


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that benchmark items share, with a digest of those items."""
    spans = contaminated_spans(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return spans.select(
        "doc_id",
        "n_words",
        F.expr(COVERED).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
