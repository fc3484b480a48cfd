"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is merged from single bytes: of all
neighbours whose union is a token, the pair with the least rank is joined
first.  Natural text repeats its words, so each task merges a distinct piece
once and keeps the result.  New pieces of a batch are merged side by side: every step looks up
the changed pairs of all of them in the rank table at once.  Decoding
concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.words import text_slices
from shoplens.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, letters, digits and other characters with a space before, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose ids a task keeps; when full, it starts anew.
KEPT_PIECES = 1_000_000
#: Longer pieces are not kept.
KEPT_LENGTH = 64

_NONE = np.int64(1) << 40


class BytePairs:
    """A vocabulary of byte strings with ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _union_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        open_pieces = []
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif piece:
                open_pieces.append(i)
        if not open_pieces:
            return out
        number = np.array(open_pieces)
        sizes = np.array([len(pieces[i]) for i in open_pieces])
        ids = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in open_pieces]), dtype=np.uint8)]
        # rank[i]: of the union of parts i and i + 1 of one piece.
        rank = np.append(self._union_ranks(ids[:-1], ids[1:]), _NONE)
        rank[np.cumsum(sizes) - 1] = _NONE
        while len(number):
            starts = np.cumsum(sizes) - sizes
            # The least rank, and of equals the first, in one number.
            least = np.minimum.reduceat(rank * (1 << 22) + np.minimum(np.arange(len(ids)) - np.repeat(starts, sizes), (1 << 22) - 1), starts)
            done = least >= _NONE << 22
            if done.any():
                flat = ids.astype("<u4").tobytes()
                for i, s, n in zip(number[done].tolist(), starts[done].tolist(), sizes[done].tolist(), strict=True):
                    out[i] = flat[4 * s : 4 * (s + n)]
                stay = np.repeat(~done, sizes)
                ids, rank = ids[stay], rank[stay]
                number, sizes, least = number[~done], sizes[~done], least[~done]
                if not len(number):
                    break
                starts = np.cumsum(sizes) - sizes
            at = starts + (least & ((1 << 22) - 1))
            ids[at] = least >> 22
            rank[at] = rank[at + 1]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, rank, sizes = ids[keep], rank[keep], sizes - 1
            starts = np.cumsum(sizes) - sizes
            after = at[at < starts + sizes - 1]
            rank[after] = self._union_ranks(ids[after], ids[after + 1])
            before = at[at > starts] - 1
            rank[before] = self._union_ranks(ids[before], ids[before + 1])
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = list({piece for pieces in split for piece in pieces}.difference(self.known))
        merged = dict(zip(new, self.merge([piece.encode() for piece in new]), strict=True))
        self.known.update(merged)
        get = self.known.__getitem__
        out = [b"".join(map(get, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, one after the other."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)].tobytes()


def _encoder(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        for part in text_slices(batches):
            codes = coder.encode([t or "" for t in part.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *(len(c) // 4 for c in codes)]), pa.int32()), pa.array(np.frombuffer(b"".join(codes), dtype="<u4").view(np.int32))
            )
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return run


def encoded(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` per row of ``documents`` (``doc_id, text``; other columns are ignored).  Null texts count as empty."""
    return documents.select("doc_id", "text").mapInArrow(_encoder(BytePairs.from_file(ranks_path).ranks), "doc_id long, ids array<int>")


def _decoder(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        for batch in batches:
            texts = [coder.decode(np.array(ids or [], dtype=np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "bytes"])

    return run


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, bytes`` per row of ``tokens`` (``doc_id, ids``)."""
    return tokens.select("doc_id", "ids").mapInArrow(_decoder(BytePairs.from_file(ranks_path).ranks), "doc_id long, bytes binary")


def _round_trip(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(ranks)
        for part in text_slices(batches):
            codes = coder.encode([t or "" for t in part.column("text").to_pylist()])
            back = [hashlib.sha256(coder.decode(np.frombuffer(c, dtype="<u4"))).hexdigest() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(c) // 4 for c in codes], pa.int64()), pa.array([hashlib.sha256(c).hexdigest() for c in codes], pa.string()), pa.array(back, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to.

    ``tokenizer_dir`` holds :data:`RANKS_FILE` and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    coder = BytePairs.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return documents.mapInArrow(_round_trip(coder.ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
