"""The conversation trie against one built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shoplens.llm.prefix_trie import member_digests, node_report, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    rows = set()
    for node in members:
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), sum(not children[n] for n in below), saved, digest))
    return rows


def made_up(n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(4)
    turn = [("user", "hé"), ("user", "b"), ("assistant", ""), ("", "dd"), ("user b", ""), ("user", " b")]
    found = {i: [rng.choice(turn) for _ in range(rng.randint(0, 5))] for i in range(n)}
    found |= {i: [turn[0], turn[1], turn[2]] for i in range(n, 2 * n)}  # half are copies of one
    found[2 * n] = turn * 40
    return found


def frames(spark, conversations):
    rows = [(c, t, role, text, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_trie_matches_plain_python_however_it_is_dealt(spark):
    conversations = made_up(150)
    want = brute(conversations)
    for shards in (1, 4, 13):
        assert {tuple(r) for r in node_report(prefix_trie(*frames(spark, conversations), shards=shards)).collect()} == want


def test_members_name_the_node_where_they_end(spark):
    conversations = made_up(30)
    members = {r["member"]: (r["conv_id"], r["depth"]) for r in prefix_trie(*frames(spark, conversations), shards=5).members.collect()}
    assert members == {c: (min(o for o, other in conversations.items() if other[: len(t)] == t), len(t)) for c, t in conversations.items()}


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    rows = [(1, 0, "user", "a", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 1, "user", "a", ""), (None, 0, "user", "lost", "")]
    got = {(r["conv_id"], r["depth"], r["n_convs"]) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), shards=2).nodes.collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}


def test_empty_table_has_no_nodes(spark):
    assert node_report(prefix_trie(spark.createDataFrame([], SCHEMA))).count() == 0


def test_digests_of_many_ids(spark):
    ids = [*range(0, 4000, 3), 10**15]
    members = spark.createDataFrame([(i, 0, 2) for i in ids], "member long, conv_id long, depth int")
    assert member_digests(members).collect()[0]["ends_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
