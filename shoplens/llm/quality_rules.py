"""Quality rules: counts of repetition and symbols, and divergence from the language.

Plain rules reject very short and very repetitive texts.  The others are held
against references: the share of each character class, and of each common word
and all other words together, in all documents of their language that pass the
plain rules and have few symbols.  The Jensen-Shannon distance between a document's shares and the reference is 0 for
equal shares and 1 for disjoint ones.  Texts may quote another language, which
moves the shares of single common words far; the share of all common words together
hardly changes then, so it has a closer limit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved
from shoplens.llm.words import SPACED, Words, mix, runs, text_slices
from shoplens.sources.tables import read_table

#: Texts with fewer words fail.
LEAST_WORDS = 50
#: Greatest per cent of words that lie in repeated 3-word windows.
MOST_REPEATED = 50
#: Texts with a symbol per so many words or more are left out of the references.
FEWER_SYMBOLS = 50
#: Greatest distances from the language; clean text stays well below both.
MOST_CHARACTER_DISTANCE = 0.22
MOST_WORD_DISTANCE = 0.45
#: Greatest distance of the shares of common and other words.
MOST_COMMON_DISTANCE = 0.18

#: Languages, at a kilobyte each, up to which the references are sent to all tasks instead of shuffled.
SMALL_TABLE = 1000

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on are this from or "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par sur pas au avec "
    "el que y los del se las por con no una su para es al lo como más o pero"
).split()

#: Character classes, each a set of bytes of UTF-8 text; continuation bytes have no class.
CHARACTER_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\v\f",
    "line": b"\n",
    "stop": b".,;:!?",
    "bracket": b"()[]{}<>\"'",
    "symbol": b"#*$%&|=+~^_@/\\`-",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}

_CLASS = np.full(256, len(CHARACTER_CLASSES), dtype=np.int64)
for _k, _members in enumerate(CHARACTER_CLASSES.values()):
    _CLASS[list(_members)] = _k
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set from each start to each end."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def _duplicate_lines(words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    begins, ends = words.offsets[:-1], words.offsets[1:]
    breaks = np.flatnonzero(words.bytes == 10)
    starts, stops = np.concatenate([begins, breaks + 1]), np.concatenate([breaks, ends])
    starts.sort()
    stops.sort()
    of = np.searchsorted(words.offsets[1:], starts, side="right")
    filled = (_between(words.inside, starts, np.maximum(starts, stops)) > 0) & (stops > starts)
    keys = mix(words.range_hashes(starts[filled], stops[filled]) + mix(of[filled].astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(of[filled], minlength=words.n_texts) - np.bincount(of[filled][first], minlength=words.n_texts)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, words in 3-word windows that the text has twice or more."""
    grams, at = words.grams(3)
    keys = mix(grams + mix(words.text_of[at].astype(np.uint64)))
    order = np.argsort(keys)
    new = runs(keys[order])
    often = np.repeat(np.diff(np.append(new, len(order))) > 1, np.diff(np.append(new, len(order))))
    starts = at[order[often]]
    covered = np.zeros(len(words.starts), dtype=bool)
    for k in range(3):
        covered[starts + k] = True
    return np.bincount(words.text_of[covered], minlength=words.n_texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = Words(pa.array([" ".join(dict.fromkeys(COMMON_WORDS))])).hashes
    order = np.argsort(own)
    table = own[order]
    for part in text_slices(batches):
        words = Words(part.column("text"), SPACED)
        size = words.n_texts
        of_byte = np.repeat(np.arange(size), np.diff(words.offsets))
        n_classes = len(CHARACTER_CLASSES)
        characters = np.bincount(of_byte * (n_classes + 1) + _CLASS[words.bytes], minlength=size * (n_classes + 1)).reshape(size, -1)[:, :n_classes]
        at = np.minimum(np.searchsorted(table, words.hashes), len(table) - 1)
        common = table[at] == words.hashes
        # The last bin counts all other words, so that a text without common words has shares too.
        bins = np.where(common, order[at], len(table))
        shares = np.bincount(words.text_of * (len(table) + 1) + bins, minlength=size * (len(table) + 1)).reshape(size, -1)
        begins, ends = words.offsets[:-1], words.offsets[1:]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"), part.column("lang"), pa.array(words.counts),
                pa.array(_between(words.inside & _FIRST_BYTE[words.bytes], begins, ends)), pa.array(_between(_SYMBOL[words.bytes], begins, ends)),
                pa.array(_duplicate_lines(words)), pa.array(_repeated_words(words)),
                pa.array(list(characters), pa.list_(pa.int64())), pa.array(list(shares), pa.list_(pa.int64())),
            ],
            names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common"],
        )


def _distance(own: str, reference: str) -> str:
    """SQL for the Jensen-Shannon distance of two arrays of counts; null if either is all zero."""

    def share(counts: str) -> str:
        # The sum is the one element of an outer array, so that it is taken once.
        return f"transform(array(nullif(aggregate({counts}, 0L, (a, y) -> a + y), 0L)), total -> transform({counts}, x -> x / total))[0]"

    term = "IF(p = 0, 0D, p * log2(2 * p / (p + q))) + IF(q = 0, 0D, q * log2(2 * q / (p + q)))"
    terms = f"zip_with({share(own)}, {share(reference)}, (p, q) -> ({term}) / 2)"
    return f"sqrt(greatest(0D, aggregate({terms}, 0D, (a, x) -> a + x)))"


def _halves(counts: str) -> str:
    """SQL for the counts of all common words together and of all others, the last bin."""
    return f"array(aggregate({counts}, 0L, (a, y) -> a + y) - element_at({counts}, -1), element_at({counts}, -1))"


def quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdict per row of ``documents`` (``doc_id, text, lang``; other columns are ignored).

    Null and empty texts have no words and fail.  A null language is a language
    of its own.  Distances of texts without any counted character or under
    ``LEAST_WORDS`` words are null, which rejects nothing.
    """
    lang = F.coalesce(F.col("lang"), F.lit("")).alias("lang")
    measured = saved(documents.select("doc_id", "text", lang).mapInArrow(
        _measure, COUNTS.replace("doc_id long,", "doc_id long, lang string,") + ", characters array<long>, common array<long>"
    ))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    sums = [
        F.array(*[F.sum(F.col(c)[k]) for k in range(n)]).alias(f"all_{c}")
        for c, n in (("characters", len(CHARACTER_CLASSES)), ("common", len(set(COMMON_WORDS)) + 1))
    ]
    plain = (F.col("n_symbols") * FEWER_SYMBOLS < F.col("n_words")) & ~F.col("base_failed")
    languages = saved(judged.where(plain).groupBy("lang").agg(*sums))
    if languages.count() <= SMALL_TABLE:
        languages = F.broadcast(languages)
    near = judged.join(languages, "lang", "left").select(
        "*", F.expr(_distance("characters", "all_characters")).alias("character_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, F.expr(_distance("common", "all_common"))).alias("word_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, F.expr(_distance(_halves("common"), _halves("all_common")))).alias("common_distance"),
    )
    limits = {"character_distance": MOST_CHARACTER_DISTANCE, "word_distance": MOST_WORD_DISTANCE, "common_distance": MOST_COMMON_DISTANCE}
    far = reduce(or_, [F.coalesce(c, F.lit(0)) > most for c, most in limits.items()])
    return near.withColumn("kept", ~F.col("base_failed") & ~far).drop("characters", "common", "all_characters", "all_common")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance", "common_distance"
    )
