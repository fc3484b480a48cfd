"""Near duplicates: an exact Jaccard join of word n-grams through signature trees.

Two documents link when their sets of ``SHINGLE``-word sequences overlap by
``PERCENT`` per cent or more of their union; linked documents form groups.

1. Documents with equal sets form a class, and one member stands for it.
2. Two sets that link share one of their first ``n - 0.8 n + 1`` sequences under
   any common order.  The order puts sequences that recur within a batch last,
   so that boilerplate rarely brings documents together.  Documents that share
   such a sequence form a bucket; buckets with equal members are kept once.
3. Each member is compared with the first of its bucket, if the bitmaps of both
   allow a link.  That joins most groups of copies with one comparison per member
   instead of one per pair.
4. Buckets that still hold several groups get a signature tree each: leaves
   hold a bitmap and size of one document, nodes the OR of their bitmaps and the
   range of sizes.  A traversal of node pairs drops those whose greatest
   possible overlap is too small or that lie in one group.  Trees of small
   bitmaps first find the members with any possible partner; only these get
   trees of large bitmaps, and the document pairs left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bit_filters import BITS, bit_filter, id_filter, may_hold, perhaps_listed, without_ids
from shoplens.llm.components import connected_components
from shoplens.llm.lineage import saved
from shoplens.llm.words import SPACED, Words, as_lists, mix, runs, text_slices
from shoplens.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
#: Least bits of a signature per sequence of the set; more bits bound the overlap more closely.
SIGNATURE_BITS = 8
#: The same for the first comparison of a bucket's members.
SKETCH_BITS = 2
#: Documents of one bucket that meet in one task; larger buckets are split in blocks, compared in pairs.
BLOCK = 1024
#: Occurrences in a batch that make a sequence frequent; it only changes the order, never the result.
FREQUENT = 3

_HASH_BITS = 47
_U = np.uint64


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 47-bit hash of each distinct sequence, sorted; short texts have one."""
    found = [words.grams(SHINGLE)]
    for n in range(1, SHINGLE):
        if (words.counts == n).any():
            grams, at = words.grams(n)
            short = words.counts[words.text_of[at]] == n
            found.append((grams[short], at[short]))
    grams, at = (np.concatenate(c) for c in zip(*found, strict=True))
    keys = (words.text_of[at].astype(_U) << _U(48)) | (grams >> _U(64 - _HASH_BITS))
    keys.sort()
    keys = keys[runs(keys)]
    return (keys >> _U(48)).astype(np.int64), keys & _U((1 << _HASH_BITS) - 1)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [_shingles(Words(part.column("text"), SPACED, lower=True))[1] for part in text_slices([batch])]
        if hashes:
            all_hashes = np.sort(np.concatenate(hashes))
            often = all_hashes[FREQUENT - 1 :][all_hashes[FREQUENT - 1 :] == all_hashes[: len(all_hashes) - FREQUENT + 1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(often >> _U(_HASH_BITS - BITS)).view(np.int64))], names=["bit"])


def _sums(values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Sums by text of values that are sorted by text, modulo 2^64."""
    total = np.concatenate([np.zeros(1, _U), np.cumsum(values, dtype=_U)])
    ends = np.searchsorted(of, np.arange(size + 1))
    return total[ends[1:]] - total[ends[:-1]]


def _signatures(of: np.ndarray, hashes: np.ndarray, counts: np.ndarray, bits_each: int) -> pa.Array:
    """A bitmap per set, of a power of two of bits: ``bits_each`` per sequence or more, 64 at least."""
    widths = 1 << np.ceil(np.log2(np.maximum(bits_each * counts, 64))).astype(np.int64)
    starts = np.cumsum(widths) - widths
    bits = np.zeros(int(widths.sum()), dtype=bool)
    bits[starts[of] + (mix(hashes) & (widths[of] - 1).astype(_U)).astype(np.int64)] = True
    offsets = np.append(starts, len(bits)) // 8
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.packbits(bits))])


def _folded(signature: bytes, width: int) -> bytes:
    """The signature that the same set has with fewer bits."""
    while 8 * len(signature) > width:
        half = len(signature) // 2
        signature = (int.from_bytes(signature[:half]) | int.from_bytes(signature[half:])).to_bytes(half)
    return signature


def _sets(frequent: np.ndarray):
    """Per document: size and digest of its set, its signature, and the sequences to meet others by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            of, hashes = _shingles(Words(part.column("text"), SPACED, lower=True))
            size = part.num_rows
            counts = np.bincount(of, minlength=size)
            digest = _sums(mix(hashes), of, size)
            late = may_hold(frequent, (hashes >> _U(_HASH_BITS - BITS)).astype(np.int64)).astype(_U)
            keys = np.sort((of.astype(_U) << _U(48)) | (late << _U(47)) | hashes)
            rank = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = rank < (counts - -(-PERCENT * counts // 100) + 1)[of]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts),
                    pa.array(digest.view(np.int64)),
                    _signatures(of, hashes, counts, SIGNATURE_BITS),
                    _signatures(of, hashes, counts, SKETCH_BITS),
                    as_lists(keys[first] & _U((1 << _HASH_BITS) - 1), of[first], size),
                ],
                names=["doc_id", "n_shingles", "digest", "signature", "sketch", "keys"],
            )

    return run


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts link."""
    for part in text_slices(batches):
        sides = [_shingles(Words(part.column(c), SPACED, lower=True)) for c in ("text", "other_text")]
        left, right = ((of.astype(_U) << _U(48)) | hashes for of, hashes in sides)
        both = np.intersect1d(left, right, assume_unique=True)
        size = part.num_rows
        shared = np.bincount((both >> _U(48)).astype(np.int64), minlength=size)
        union = np.bincount(sides[0][0], minlength=size) + np.bincount(sides[1][0], minlength=size) - shared
        yield part.select(["a", "b"]).filter(pa.array(100 * shared >= PERCENT * union))


def linked_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose texts link; only texts that some pair names are shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = perhaps_listed(documents.select("doc_id", "text"), id_filter(ids))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text"))
    both = pairs.join(other, "b").join(texts.withColumnRenamed("doc_id", "a"), "a")
    return both.select("a", "b", "text", "other_text").mapInArrow(_linked, "a long, b long").distinct()


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that their sizes and signatures allow to link."""
    for batch in batches:
        keep = []
        for size, bits, other_size, other_bits in zip(*(batch.column(c).to_pylist() for c in ("n_a", "bits_a", "n_b", "bits_b")), strict=True):
            width = 8 * min(len(bits), len(other_bits))
            a, b = int.from_bytes(_folded(bits, width)), int.from_bytes(_folded(other_bits, width))
            shared = min(size - (a & ~b).bit_count(), other_size - (b & ~a).bit_count())
            keep.append(100 * shared >= PERCENT * (size + other_size - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` that may link: sizes are compared before any bitmap is moved."""

    def size(x: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"size_{x}"))

    near = F.expr(f"100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)")
    pairs = saved(pairs.join(size("b"), "b").join(size("a"), "a").where(near).select("a", "b"))
    named = perhaps_listed(sets, id_filter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))

    def side(x: str) -> DataFrame:
        return named.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"bits_{x}"))

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_similar, "a long, b long")


def _signature_pairs(sizes: np.ndarray, bits: np.ndarray, groups: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents in different groups that may link, by a dual traversal of one signature tree.

    ``sides`` is 0 or 1 for the two blocks compared, or all 2 within one block.
    The tree halves the documents in order of group and size, so that likely
    pairs share nodes.
    """
    order = np.lexsort((sizes, groups))
    sizes, bits, groups, sides = sizes[order], bits[order], groups[order], sides[order]
    spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # sequences beyond one per bit
    levels = [(bits, sizes, sizes, spare, groups, groups)]
    while len(levels[-1][0]) > 1:
        b, low, high, extra, g_low, g_high = levels[-1]
        at = np.arange(0, len(b), 2)
        levels.append((
            np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
            np.maximum.reduceat(extra, at), np.minimum.reduceat(g_low, at), np.maximum.reduceat(g_high, at),
        ))
    left = right = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        b, low, high, extra, g_low, g_high = levels[depth]
        if depth < len(levels) - 1:
            left, right = (np.concatenate(x) for x in ((2 * left, 2 * left, 2 * left + 1, 2 * left + 1), (2 * right, 2 * right + 1, 2 * right, 2 * right + 1)))
            inside = (left <= right) & (right < len(b))
            left, right = left[inside], right[inside]
        keep = ~((g_low[left] == g_high[left]) & (g_low[left] == g_low[right]) & (g_low[right] == g_high[right]))
        needed = -(-PERCENT * np.maximum(low[left], low[right]) // 100)
        keep &= np.minimum(high[left], high[right]) >= needed
        left, right, needed = left[keep], right[keep], needed[keep]
        overlap = np.bitwise_count(b[left] & b[right]).sum(axis=1, dtype=np.int64) + np.minimum(extra[left], extra[right])
        left, right = left[overlap >= needed], right[overlap >= needed]
    only_a = np.bitwise_count(bits[left] & ~bits[right]).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(bits[right] & ~bits[left]).sum(axis=1, dtype=np.int64)
    shared = np.minimum(sizes[left] - only_a, sizes[right] - only_b)
    may = (100 * shared >= PERCENT * (sizes[left] + sizes[right] - shared)) & (left != right) & ((sides[left] != sides[right]) | (sides[left] == 2))
    return order[left[may]], order[right[may]]


def _traversed(names: list[str]):
    """Traverse the tree of each bucket; its rows arrive together, at most two blocks of them.

    Returns the pairs ``a, b`` that may link, or ``key, doc_id`` of the members in such pairs.
    """

    def buckets(table: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table]:
        table = table.combine_chunks()
        key, pair, width = (np.asarray(table.column(c)) for c in ("key", "pair", "width"))
        new = np.append(runs(key, pair, width), len(key))
        upto = len(new) - (1 if last else 2)
        ids, sizes = np.asarray(table.column("doc_id")), np.asarray(table.column("n_shingles"))
        groups, sides = np.asarray(table.column("component")), np.asarray(table.column("side"))
        found = []
        for s, e in zip(new[:upto].tolist(), new[1 : upto + 1].tolist(), strict=True):
            if e - s < 2:
                continue
            same_width = [_folded(x, width[s]) for x in table.column("bits").slice(s, e - s).to_pylist()]
            bits = np.frombuffer(b"".join(same_width), dtype=_U).reshape(e - s, -1)
            a, b = _signature_pairs(sizes[s:e], bits, groups[s:e], sides[s:e])
            if names == ["a", "b"]:
                found.append(np.stack([np.minimum(ids[s + a], ids[s + b]), np.maximum(ids[s + a], ids[s + b])]))
            else:
                partners = np.unique(np.concatenate([a, b]))
                found.append(np.stack([np.full(len(partners), key[s]), ids[s + partners]]))
        out = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], names=names), table.slice(new[upto])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            out, rest = buckets(pa.concat_tables([rest, table]) if rest is not None else table, False)
            yield out
        if rest is not None and rest.num_rows:
            yield buckets(rest, True)[0]

    return run


def _trees(placed: DataFrame, sets: DataFrame, bitmap: str, bits_each: int, names: list[str]) -> DataFrame:
    """What :func:`_traversed` finds in buckets whose members lie in several groups."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (
        placed.join(mixed.select("key", blocks.alias("blocks")), "key")
        .withColumn("block", block).withColumn("other", other)
        .withColumn("pair", F.least("block", "other").cast("long") * 1_000_000 + F.greatest("block", "other"))
        .withColumn("side", F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")))
    )
    # With several blocks, a block meets itself once, in the pair of its own number.
    # A tree compares bitmaps of one width.  The smallest sets of a width may link with
    # the largest of the width below, and so appear there as well.
    full = rows.join(sets.select("doc_id", "n_shingles", F.col(bitmap).alias("bits")), "doc_id")
    own = 8 * F.length("bits")
    below = (own > 64) & (F.col("n_shingles") * 2 * bits_each * PERCENT <= 100 * own)
    width = F.explode(F.when(below, F.array(own, (own / 2).cast("int"))).otherwise(F.array(own)))
    return (
        full.select("key", "pair", width.alias("width"), "side", "doc_id", "component", "n_shingles", "bits")
        .repartition("key", "pair", "width").sortWithinPartitions("key", "pair", "width")
        .mapInArrow(_traversed(names), ", ".join(f"{c} long" for c in names)).distinct()
    )


def _across_groups(members: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that may link in buckets whose members lie in several groups."""
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    partnered = saved(_trees(placed, sets, "sketch", SKETCH_BITS, ["key", "doc_id"]))
    named = perhaps_listed(sets, id_filter(partnered.select("doc_id").distinct()))
    return _trees(placed.join(partnered, ["key", "doc_id"], "left_semi"), named, "signature", SIGNATURE_BITS, ["a", "b"])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document, with the least ``doc_id`` of its group.

    ``documents`` has ``doc_id, text``; other columns are ignored.  Texts under
    ``SHINGLE`` words have their whole sequence as one shingle; null and empty
    texts have none and stay alone.
    """
    texts = documents.select("doc_id", "text")
    frequent = bit_filter(texts.mapInArrow(_frequent, "bit long"))
    sets = saved(texts.mapInArrow(_sets(frequent), "doc_id long, n_shingles long, digest long, signature binary, sketch binary, keys array<long>"))
    equal = ["n_shingles", "digest"]
    least = sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"))
    copies = saved(sets.select("doc_id", *equal).join(least, equal).where("doc_id != first_id").select("doc_id"))
    classes = without_ids(sets.where("n_shingles > 0").select("doc_id", "keys"), copies)
    by_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (
        classes.select("doc_id", F.explode("keys").alias("key"))
        .select("key", "doc_id", F.min("doc_id").over(by_key).alias("leader"), F.lead("doc_id").over(by_key).alias("next"))
        .where("leader < doc_id OR next > doc_id").select("key", "doc_id", "leader")
    )
    shared = saved(shared)
    alike = shared.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("who"))
    members = saved(shared.join(alike.groupBy("n", "who").agg(F.min("key").alias("key")), "key").select("key", "doc_id", "leader"))
    stars = members.where("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = saved(linked_pairs(saved(_may_link(stars, sets)), texts))
    more = linked_pairs(saved(_across_groups(members, sets, connected_components(links))), texts)
    groups = connected_components(links.union(more)).withColumnsRenamed({"node": "first_id", "component": "group"})
    placed = sets.select("doc_id", *equal).join(least, equal, "left").join(groups, "first_id", "left")
    return placed.select("doc_id", "n_shingles", F.coalesce("group", "first_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
