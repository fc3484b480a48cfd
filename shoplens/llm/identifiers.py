"""Personal data in texts: fixed patterns, and identifiers found through their context.

E-mail and IP addresses, payment cards and phone numbers have fixed forms.  They
and long hexadecimal keys are the seeds for identifiers without a known form.  The one,
two and three words before a value are patterns, as in ``my member number is
AB-1234``.  A pattern's confidence is the share of all its occurrences in the corpus
that personal data follows; values after patterns of high confidence count as
personal data in turn and speak for further patterns.  After ``ROUNDS`` rounds, the
values with a digit after such patterns are reported as ``id``.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bit_filters import BITS, bit_filter, id_filter, may_hold, perhaps_listed
from shoplens.llm.lineage import saved
from shoplens.llm.words import ALPHANUMERIC, Words, text_slices
from shoplens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Confidence from which on a pattern's values are reported, and the different values it must have.
LEAST_CONFIDENCE, LEAST_VALUES = 0.5, 3
#: Words of the longest pattern, and characters of the shortest value.
PATTERN_WORDS, VALUE_LENGTH = 3, 4
#: Before all texts, patterns are counted in one text of so many: what is too common there is so in all.
COUNTED_FIRST = (256, 16)

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails as a whole fails from any later digit too, so matches start at its first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FROM_DIGIT = re.compile(r"[0-9][\w.@+-]*+")
_IN_VALUE = re.compile(r"[\w.@+-]")
#: Hexadecimal keys of 128 bits or more, with letters and digits.
_KEY = re.compile(r"(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{32,}", re.I)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``: the longest local part before it, then a domain with a dot."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all matches of the fixed patterns, by kind and start."""
    spans = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append(("phone", *m.span()))
    return spans


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_VALUES = "array<struct<patterns: array<struct<pattern: long, near: long>>, value: long, start: int, end: int, fixed: boolean, known: boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_VALUE_TYPE = pa.list_(
    pa.struct(
        [("patterns", pa.list_(pa.struct([("pattern", pa.int64()), ("near", pa.int64())]))), ("value", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_()), ("known", pa.bool_())]
    )
)


def _values(text: str, fixed: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """``start, end, is_fixed`` in order: the spans of fixed form, and other values with a digit."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e in fixed):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    others, done = [], 0
    for m in _FROM_DIGIT.finditer(text):
        start, end = m.span()
        while start > done and _IN_VALUE.match(text, start - 1):
            start -= 1
        done = end
        while text[end - 1] in ".@+-":
            end -= 1
        while text[start] in ".@+-":
            start += 1
        near = bisect_left(merged, (end,)) - 1
        if end - start >= VALUE_LENGTH and (near < 0 or merged[near][1] <= start):
            others.append((start, end))
    yield from sorted([(s, e, True) for s, e in merged] + [(s, e, False) for s, e in others])


class _Patterns:
    """The patterns before each word of a text, and how often they occur in it."""

    def __init__(self, hashes: list[np.ndarray], first: int, end: int):
        self.first, self.hashes = first, hashes
        self.counts = [dict(zip(*(x.tolist() for x in np.unique(h[first : max(end - n, first)], return_counts=True)), strict=True)) for n, h in enumerate(hashes, 1)]

    def before(self, word: int) -> list[dict[str, int]]:
        """``pattern, near`` for each length; ``near`` is the number of occurrences when first asked for, then 0."""
        own = [(k, int(h[word - k - 1])) for k, h in enumerate(self.hashes) if word - k - 1 >= self.first]
        out = [{"pattern": pattern, "near": self.counts[k].get(pattern, 0)} for k, pattern in own]
        for k, pattern in own:
            self.counts[k][pattern] = 0
        return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = Words(part.column("text"), ALPHANUMERIC, lower=True)
        hashes = []  # of the patterns of each length, by their first word
        for n in range(1, PATTERN_WORDS + 1):
            grams, at = words.grams(n)
            hashes.append(np.zeros(len(words.starts), np.int64))
            hashes[-1][at] = grams.view(np.int64)
        spans, values = [], []
        for t, text in enumerate(part.column("text").to_pylist()):
            text = text or ""
            own, found = fixed_spans(text), []
            at, offset, patterns = 0, int(words.offsets[t]), None
            for start, end, fixed in _values(text, own):
                offset += len(text[at:start].encode())
                at = start
                word = int(np.searchsorted(words.starts, offset))
                patterns = patterns or _Patterns(hashes, int(words.first_word[t]), int(words.first_word[t + 1]))
                value = text[start:end]
                number = int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)
                found.append({"patterns": patterns.before(word), "value": number, "start": start, "end": end, "fixed": fixed, "known": fixed or bool(_KEY.fullmatch(value))})
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
            values.append(found)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SPAN_TYPE), pa.array(values, _VALUE_TYPE)], names=["doc_id", "base", "found"])


def occurrences(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, total``: how often a word follows each of ``patterns`` (``pattern``) in all texts.

    Tasks count the patterns that a filter of fixed size lets pass, so some others are counted too.
    """
    wanted = bit_filter(patterns.select(F.shiftrightunsigned("pattern", 64 - BITS).alias("bit")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            for n in range(1, PATTERN_WORDS + 1):
                grams, at = words.grams(n)
                followed = at + n < words.first_word[1:][words.text_of[at]]
                grams = grams[followed]
                grams, counts = np.unique(grams[may_hold(wanted, (grams >> np.uint64(64 - BITS)).astype(np.int64))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["pattern", "total"])

    return documents.select("text").mapInArrow(run, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))


def confident_patterns(documents: DataFrame, values: DataFrame) -> DataFrame:
    """``pattern, confidence`` of the patterns that personal data mostly follows, from ``patterns, value, known``.

    Equal pairs of pattern and value are counted first.  Patterns that values follow too rarely
    to ever be confident are left out before the rounds.  Common words already are in the texts
    that have values, or in a part of all texts: a pattern occurs in all at least as often as in a part.
    So those counted in all texts are few, and about as rare as the values after them.
    """
    pairs = values.select(F.inline("patterns"), "value", "known").groupBy("pattern", "value").agg(
        F.count("*").alias("n"), F.sum("near").alias("near"), F.max(F.col("known").cast("double")).alias("known")
    )
    pairs = saved(pairs)
    sums = pairs.groupBy("pattern").agg(F.sum("n").alias("followed"), F.sum("near").alias("near"), F.count("*").alias("different"))
    sums = saved(sums.where((F.col("different") >= LEAST_VALUES) & (F.col("followed") >= LEAST_CONFIDENCE * F.col("near"))))
    for one_in in COUNTED_FIRST:
        part = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
        rare = F.col("followed") >= LEAST_CONFIDENCE * F.coalesce("total", F.lit(0))
        sums = saved(sums.join(occurrences(part, sums), "pattern", "left").where(rare).drop("total"))
    possible = sums.join(occurrences(documents, sums), "pattern").where(F.col("followed") >= LEAST_CONFIDENCE * F.col("total")).select("pattern", "total")
    edges = saved(pairs.join(possible, "pattern"))
    scored = edges.withColumn("score", F.col("known"))
    for k in range(ROUNDS):
        share = F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.max("total"))
        confident = saved(scored.groupBy("pattern").agg(share.alias("confidence")).where(F.col("confidence") >= LEAST_CONFIDENCE))
        if k < ROUNDS - 1:
            best = edges.join(confident, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            scored = edges.join(best, "value", "left").withColumn("score", F.greatest("known", F.coalesce("best", F.lit(0.0))))
    return confident


def identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id, base, added`` per row of ``documents`` (``doc_id, text``; other columns are ignored).

    ``base`` holds the spans (``kind, start, end``, in code points) of the fixed
    patterns by kind and start, ``added`` those of kind ``id`` found by context,
    which never overlap the others.  Null texts count as empty; an empty table gives an empty one.
    """
    found = saved(documents.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, base {_SPANS}, found {_VALUES}"))
    each = found.select("doc_id", F.explode("found").alias("v")).select("doc_id", "v.*")
    patterns = confident_patterns(documents, each).select("pattern")
    span = F.struct(F.lit("id").alias("kind"), "start", "end")
    after = each.where("NOT fixed").select("doc_id", "start", "end", F.explode("patterns.pattern").alias("pattern"))
    added = after.join(patterns, "pattern").groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("added"))
    return found.select("doc_id", "base").join(added, "doc_id", "left").withColumn("added", F.coalesce("added", F.expr(f"CAST(array() AS {_SPANS})")))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of fixed form."""
    found = identifiers(read_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{k}')) AS LONG)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined(F.concat("base", "added")).alias("spans"))


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, as in ``[EMAIL]``; ``doc_id`` must be unique."""
    own_spans = "_spans"
    while own_spans in documents.columns:
        own_spans += "_"
    spans = saved(identifiers(documents).where("size(base) + size(added) > 0").select("doc_id", F.concat("base", "added").alias(own_spans)))
    named = id_filter(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column(own_spans).to_pylist(), strict=True):
                done, parts = 0, []
                for s in sorted(own or [], key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
                    done = max(done, s["end"])
                texts.append(text if not parts else "".join([*parts, text[done:]]))
            rest = batch.drop_columns([own_spans])
            yield rest.set_column(rest.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    # Only texts that may have personal data are shuffled to meet their spans.
    touched = perhaps_listed(documents, named).join(spans, "doc_id", "left").select(*documents.columns, own_spans)
    return touched.mapInArrow(run, documents.schema).unionByName(perhaps_listed(documents, named, listed=False))
