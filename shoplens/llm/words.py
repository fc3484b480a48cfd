"""Vectorised words, n-gram hashes and batch iteration for text operators.

Operators here read whole texts in Arrow batches.  :func:`text_slices` cuts a
batch into slices of bounded text size, so memory follows the slice and one
very long text, not the batch.  :class:`Words` finds the words of all texts of
a slice at once and hashes them to 64 bits; equal words have equal hashes, and
two different words of a corpus of 10^10 words share one with a chance of a few
per cent in total, which the operators that need it exclude by comparing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; the arrays of a slice take some forty times this.
SLICE_BYTES = 500_000
#: Texts handled at once, so that a text's number in its slice fits 16 bits.
SLICE_TEXTS = 50_000

_U = np.uint64


def _mix_int(x: int) -> int:
    """One splitmix64 step, used to derive constants."""
    m = (1 << 64) - 1
    x = (x + 0x9E3779B97F4A7C15) & m
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & m
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & m
    return x ^ (x >> 31)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes all output bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_BYTE_VALUE = np.array([_mix_int(b + 1) for b in range(256)], dtype=_U)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_FACTORS = np.array([_mix_int(1000 + k) | 1 for k in range(64)], dtype=_U)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next slice."""
    if not _powers or len(_powers[0]) < n:
        factors = np.empty(max(n, SLICE_BYTES + 1), dtype=_U)
        _powers.clear()
        for base in (_BASE, _BASE_INVERSE):
            factors[0], factors[1:] = 1, base
            _powers.append(np.cumprod(factors, dtype=_U))
    return _powers[0], _powers[1]


def _char_table(separators: str) -> np.ndarray:
    """Which bytes belong to words, given the ASCII characters that do not."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _char_table(" \t\n\v\f\r")
#: Words are runs of digits, lower-case ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = _char_table("".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of several texts: byte ranges, text numbers and hashes."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
        self.bytes = _LOWER[data] if lower else data
        #: Byte offset where each text starts, and after the last one the end.
        self.offsets = offsets - offsets[0]
        self.n_texts = len(texts)
        inside = word_bytes[self.bytes]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        begins[first], ends[last] = inside[first], inside[last]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.starts, self.offsets)
        #: Words per text, and the text number of each word.
        self.counts = np.diff(self.first_word)
        self.text_of = np.repeat(np.arange(self.n_texts), self.counts)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each range."""
        if not hasattr(self, "_sums"):
            power, self._inverse = _power_tables(len(self.bytes) + 1)
            self._sums = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE_VALUE[self.bytes] * power[: len(self.bytes)], dtype=_U)])
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(_U))

    @property
    def hashes(self) -> np.ndarray:
        if not hasattr(self, "_hashes"):
            self._hashes = self.range_hashes(self.starts, self.ends)
        return self._hashes

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
        h = self.hashes
        if len(h) < n:
            return np.zeros(0, _U), np.zeros(0, np.int64)
        size = len(h) - n + 1
        total = np.zeros(size, _U)
        for k in range(n):
            total += h[k : k + size] * _GRAM_FACTORS[k % 64] ** _U(1 + k // 64)
        at = np.flatnonzero(self.text_of[:size] == self.text_of[n - 1 :])
        return mix(total[at] + _U(n)), at

    def anchored(self, n: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every window of ``n`` words with its anchor, the least ``k``-word hash inside (the first of equals).

        Returns the first word and hash of each window, and the first word and
        hash of its anchor.  Equal windows have equal anchors at equal places,
        wherever they stand, and neighbouring windows mostly share theirs.
        """
        whole, at = self.grams(n)
        grams, gram_at = self.grams(k)
        least = np.full(len(self.starts), np.iinfo(np.uint64).max, dtype=_U)
        least[gram_at] = grams
        best, where = least[at], at.copy()
        for j in range(1, n - k + 1):
            other = least[at + j]
            lower = other < best
            best[lower] = other[lower]
            where[lower] = at[lower] + j
        return at, whole, where, best


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins, in any of several sorted columns."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most :data:`SLICE_BYTES` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = min(max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right"))), at + SLICE_TEXTS)
            yield batch.slice(at, upto - at)
            at = upto


def as_lists(values: np.ndarray, text_of: np.ndarray, n_texts: int) -> pa.ListArray:
    """One list per text of values that are sorted by text; unsigned values become signed."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=n_texts))]).astype(np.int32)
    values = values.view(np.int64) if values.dtype == _U else values
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
