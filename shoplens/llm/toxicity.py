"""Toxicity from a weighted grammar over clauses.

Single words mislead: an insult may be denied or quoted.  The grammar therefore
reads a text clause by clause through four small transducers, composed in this
order:

* words become symbols: insult, threat, target, negation, reported speech;
* a negation or a reporting word marks the offences after it in its clause;
* a target in the clause marks them as aimed at someone;
* each offence is emitted with its marks, as one of :data:`PATTERNS`.

The insults are a short list, extended by words that labelled toxic texts use
and others do not.  The weights of the patterns come from a logistic regression
on the same labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bit_filters import id_filter, perhaps_listed
from shoplens.llm.words import ALPHANUMERIC, Words, text_slices
from shoplens.sources.tables import read_table

INSULTS = "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting dumb imbecile fool jerk"
THREATS = "kill hurt destroy beat attack punch stab shoot burn hang"
TARGETS = "you your he she him her they them his their this these people everyone"
NEGATIONS = "not no never nobody without isn wasn don doesn neither nor"
REPORTS = "said says called calls wrote quoted quote claimed reported according"

#: Labelled texts that words and weights are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: A learned insult appears in so many toxic training texts, and they are this share of all texts with it.
LEAST_TEXTS, LEAST_SHARE = 8, 0.6
#: Insults learned, most frequent first.
LEARNED_WORDS = 500

#: Kind of offence, then its marks.
PATTERNS = [(kind, aimed, denied) for kind in ("insult", "threat") for aimed in (False, True) for denied in (False, True)]
_INSULT, _THREAT, _TARGET, _SHIELD = 1, 2, 3, 4
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".!?;:\n")] = True


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the score on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


class Lexicon:
    """Word hashes with the symbol of each word."""

    def __init__(self, learned: list[str]):
        symbols: dict[str, int] = dict.fromkeys(learned, _INSULT)
        for words, symbol in ((INSULTS, _INSULT), (THREATS, _THREAT), (TARGETS, _TARGET), (NEGATIONS, _SHIELD), (REPORTS, _SHIELD)):
            symbols |= dict.fromkeys(words.split(), symbol)
        hashes = np.concatenate([Words(pa.array([w]), ALPHANUMERIC).hashes[:1] for w in symbols])
        order = np.argsort(hashes)
        self.hashes, self.symbols = hashes[order], np.array(list(symbols.values()))[order]

    def patterns(self, words: Words) -> np.ndarray:
        """How often each text has each of :data:`PATTERNS`."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == words.hashes)
        symbol = self.symbols[at[found]]
        breaks = np.concatenate([[0], np.cumsum(_BREAK[words.bytes])])
        text = words.text_of[found]
        # Clauses are numbered through the slice; texts never share one.
        clause = breaks[words.starts[found]] + text
        _, number = np.unique(clause, return_inverse=True)
        size = int(number.max()) + 1 if len(number) else 0
        aimed = np.bincount(number[symbol == _TARGET], minlength=size) > 0
        first_shield = np.full(size, len(words.starts))
        np.minimum.at(first_shield, number[symbol == _SHIELD], found[symbol == _SHIELD])
        offence = symbol <= _THREAT
        kind = 4 * (symbol[offence] - 1) + 2 * aimed[number[offence]] + (first_shield[number[offence]] < found[offence])
        return np.bincount(text[offence] * len(PATTERNS) + kind, minlength=words.n_texts * len(PATTERNS)).reshape(words.n_texts, -1)


def _features(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Per text: logarithms of the pattern counts, whether there is any, and their share of the words."""
    total = counts[:, : len(PATTERNS) // 2].sum(axis=1)
    return np.column_stack([np.log1p(counts), total > 0, np.log1p(1000 * total / np.maximum(n_words, 50)), np.ones(len(counts))]).astype(float)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)), x.T @ (p - y) + w)
    return w


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = Words(pa.array([text]), ALPHANUMERIC, lower=True)
            data = words.bytes.tobytes()
            own = {data[s:e].decode() for s, e in zip(words.starts.tolist(), words.ends.tolist(), strict=True) if e - s <= 40}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(own), pa.string()), pa.array([toxic] * len(own), pa.int32())], names=["word", "toxic"])


def _count_patterns(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(words.counts), pa.array(list(lexicon.patterns(words)), pa.list_(pa.int64()))], names=["toxic", "n_words", "counts"]
            )

    return run


def train(documents: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from at most :data:`TRAINING_ROWS` labelled texts that are not held out.

    ``labels`` has ``doc_id, toxic``; rows with a null are ignored.  Without any
    label of either kind the weights are zero, and all scores 0.5.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().where(~held_out(F.col("doc_id")))
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS).cache()
    texts = perhaps_listed(documents.select("doc_id", "text"), id_filter(chosen)).where("text IS NOT NULL").join(chosen, "doc_id").select("toxic", "text")
    share = F.sum("toxic") / F.count("*")
    learned = (
        texts.mapInArrow(_distinct_words, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("n"), share.alias("share"))
        .where((F.col("n") >= LEAST_TEXTS) & (F.col("share") >= LEAST_SHARE)).orderBy(F.desc("n"), "word").limit(LEARNED_WORDS)
    )
    lexicon = Lexicon([r["word"] for r in learned.collect()])
    rows = texts.mapInArrow(_count_patterns(lexicon), "toxic int, n_words long, counts array<long>").toPandas()
    chosen.unpersist()
    counts = np.array(rows["counts"].tolist(), dtype=np.int64).reshape(len(rows), len(PATTERNS))
    return lexicon, _fit(_features(counts, rows["n_words"].to_numpy()), rows["toxic"].to_numpy(float))


def toxicity(documents: DataFrame, lexicon: Lexicon, weights: np.ndarray) -> DataFrame:
    """``doc_id, score, patterns`` per row of ``documents`` (``doc_id, text``); null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            counts = lexicon.patterns(words)
            score = 1 / (1 + np.exp(-np.clip(_features(counts, words.counts) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(list(counts), pa.list_(pa.int64()))], names=["doc_id", "score", "patterns"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, patterns array<long>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from ``labels`` without the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    scored = toxicity(documents, *train(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
