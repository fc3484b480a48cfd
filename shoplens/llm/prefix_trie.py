"""The trie of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns and dealt to shards by range.  A node of
the trie spans two shards only if its opening is also one of a splitter, a
conversation that a shard begins with.  These few nodes are the skeleton.  It is
sent to all tasks; a shard finishes every other node by one pass over its sorted
conversations, and hands in its part of the skeleton's nodes, which are added up.
Copies of one conversation are told apart by their id, so that splitters can
fall between them too.

A turn is known by a digest of role and text and by the text's length, 40
characters; a conversation's turns in this form must fit in a task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved

#: Bytes that stand for a turn: sixteen of its digest, four of its text's length.
TURN = 20
#: Conversations that the splitters are chosen from, for each shard.
SAMPLED = 20
#: Ids listed in one row when the members of a node are put in order.
LISTED = 256

PIECES = "kind string, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, skeleton int, member long"
_NAMES = [c.split()[0] for c in PIECES.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the turns of each conversation in order, :data:`TURN` bytes each.

    ``turns`` has ``conv_id, turn, role, text``; a null turn comes first, a null
    role or text is an empty one, and turns of equal number stand in the order of
    their digests.  ``conversations`` (``conv_id``) may name some without turns.
    Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("turn"))["digest"]
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _turns(path: bytes) -> list[bytes]:
    return [path[i : i + TURN] for i in range(0, len(path), TURN)]


@dataclass
class Node:
    """An opening that some conversations share, while its subtree is being counted."""

    depth: int = 0
    n_bytes: int = 0
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    members: list[int] = field(default_factory=list)
    children: list[tuple] = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs, self.n_children = self.n_convs + n_convs, self.n_children + n_children
        self.n_leaves, self.saved = self.n_leaves + n_leaves, self.saved + saved

    def close(self) -> None:
        """Count the node itself; all below it is complete."""
        self.n_leaves += not self.n_children
        self.saved += (self.n_convs - 1) * self.n_bytes


class Skeleton:
    """The openings of all splitters, each parent before its children."""

    def __init__(self, splitters: list[bytes]):
        self.parents, self.depths, self.n_bytes = [-1], [0], [0]
        self.numbers: dict[tuple[int, bytes], int] = {}
        for path in splitters:
            at = 0
            for turn in _turns(path):
                if (at, turn) not in self.numbers:
                    self.numbers[at, turn] = len(self.parents)
                    self.parents.append(at)
                    self.depths.append(self.depths[at] + 1)
                    self.n_bytes.append(int.from_bytes(turn[16:], "big"))
                at = self.numbers[at, turn]

    def deepest(self, turns: list[bytes]) -> int:
        """The last node of the skeleton on the way along ``turns``."""
        at = 0
        for turn in turns:
            if (at, turn) not in self.numbers:
                break
            at = self.numbers[at, turn]
        return at

    def finished(self, parts: list) -> list[tuple]:
        """The skeleton's nodes, given the sums of all shards' parts: each node is added to its parent, children first."""
        nodes = [Node(d, b) for d, b in zip(self.depths, self.n_bytes)]
        for part in parts:
            nodes[part["skeleton"]].add(*part[1:])
        for at in range(len(nodes) - 1, -1, -1):
            node = nodes[at]
            node.close()
            if at:
                nodes[self.parents[at]].add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
        above = [None, *(nodes[p].conv_id for p in self.parents[1:])]
        return [(i, n.conv_id, n.depth, p, n.n_convs, n.n_children, n.n_leaves, n.saved) for i, (n, p) in enumerate(zip(nodes, above))]


def _shard_pieces(conversations: Iterator[tuple[int, bytes]], skeleton: Skeleton) -> Iterator[tuple]:
    """Finished nodes, members and parts of the skeleton, from conversations sorted by path and id."""
    parts: dict[int, Node] = {}
    stack: list[Node] = []  # open nodes below the skeleton, one depth after the other
    last: list[bytes] = []
    base = 0

    def close(keep: int) -> Iterator[tuple]:
        while len(stack) > keep:
            node = stack.pop()
            node.close()
            for child in node.children:  # they waited for their parent's least id
                yield "node", *child[:2], node.conv_id, *child[2:], None, None
            for member in node.members:
                yield "member", node.conv_id, node.depth, None, None, None, None, None, None, member
            row = node.conv_id, node.depth, node.n_convs, node.n_children, node.n_leaves, node.saved
            above = stack[-1] if stack else parts[base]
            above.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
            if stack:
                above.children.append(row)
            else:
                yield "node", *row[:2], None, *row[2:], base, None

    for conv_id, path in conversations:
        turns = _turns(path)
        common = next((i for i, (a, b) in enumerate(zip(turns, last)) if a != b), min(len(turns), len(last)))
        yield from close(max(0, common - skeleton.depths[base]))
        if not stack:
            base = skeleton.deepest(turns)
            parts.setdefault(base, Node())
        for depth in range(skeleton.depths[base] + len(stack), len(turns)):
            stack.append(Node(depth + 1, int.from_bytes(turns[depth][16:], "big")))
        end = stack[-1] if stack else parts[base]
        end.add(conv_id, 1, 0, 0, 0)
        if stack:
            end.members.append(conv_id)
        else:
            yield "member", None, None, None, None, None, None, None, base, conv_id
        last = turns
    yield from close(0)
    for at, node in parts.items():
        yield "part", node.conv_id, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved, at, None


def _record_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in PIECES.split(", ")])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


@dataclass
class PrefixTrie:
    """The trie as two tables.

    ``nodes``: ``conv_id`` (the least of the node's conversations, which with
    ``depth`` names the node), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_bytes``, the last two over the whole
    subtree.  ``members``: the node where each conversation ends, as
    ``member, conv_id, depth``.
    """

    nodes: DataFrame
    members: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> PrefixTrie:
    """The trie of the conversations that :func:`paths` reads; without any it has no node."""
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = saved(paths(turns, conversations))
    sample = sorted((r["path"], r["conv_id"]) for r in found.orderBy(F.xxhash64("conv_id")).limit(shards * SAMPLED).collect())
    splitters = [(bytes(p), c) for p, c in sample[SAMPLED::SAMPLED]]
    shared = spark.sparkContext.broadcast((splitters, Skeleton([p for p, _ in splitters])))  # one path a shard

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(shared.value[0], k) for k in keys], pa.int32()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column("conv_id").to_pylist(), b.column("path").to_pylist()))
        yield from _record_batches(_shard_pieces(rows, shared.value[1]))

    dealt = found.mapInArrow(deal, "conv_id long, path binary, shard int").repartitionById(shards, F.col("shard"))
    pieces = saved(dealt.drop("shard").sortWithinPartitions("path", "conv_id").mapInArrow(finish, PIECES))
    sums = [F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]]
    parts = pieces.where("kind = 'part'").groupBy("skeleton").agg(*sums).collect()  # one row a node of the skeleton at most
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    schema = "skeleton int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
    skeleton = spark.createDataFrame(shared.value[1].finished(parts) if parts else [], schema)
    named = F.broadcast(skeleton.select("skeleton", F.col("conv_id").alias("known_id"), F.col("depth").alias("known_depth")))
    rest = pieces.join(named, "skeleton", "left")
    nodes = rest.where("kind = 'node'").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known_id")).select(columns)
    members = rest.where("kind = 'member'").select("member", F.coalesce("conv_id", "known_id").alias("conv_id"), F.coalesce("depth", "known_depth").alias("depth"))
    return PrefixTrie(nodes.unionByName(skeleton.select(columns)), members)


def member_digests(members: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: the SHA-256 of the ids that end in each node, ascending and joined by commas.

    Ids are first joined within short ranges of ids, so that a node in which very
    many conversations end is read by the last step as a stream of such pieces.
    """
    listed = members.groupBy("conv_id", "depth", F.floor(F.col("member") / LISTED).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))))
        for (conv_id, depth), pieces in groupby(rows, key=lambda row: row[:2]):
            digest = hashlib.sha256(next(pieces)[2].encode())
            for piece in pieces:
                digest.update(b"," + piece[2].encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "depth": pa.array([depth], pa.int32()), "ends_sha256": [digest.hexdigest()]})

    in_order = listed.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return in_order.select("conv_id", "depth", "ids").mapInArrow(run, "conv_id long, depth int, ends_sha256 string")


def node_report(trie: PrefixTrie) -> DataFrame:
    """Every node with a digest of the conversations that end there; that of no text where none does."""
    ends = trie.nodes.join(member_digests(trie.members), ["conv_id", "depth"], "left")
    return ends.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
