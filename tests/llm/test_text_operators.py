"""Personal data, main text, URL rules, byte pairs, toxicity and perplexity."""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, identifiers, main_text, toxicity, url_rules
from tests.llm.helpers import SCHEMA, odd_documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def test_fixed_forms():
    # Made-up addresses and numbers.
    text = "to a.b@c.example, 10.0.0.1 300.1.1.1 card 4111 1111-1111 1111 or 4111111111111112, call +1 (555) 010-9999; @x a@b +12"
    assert [(k, text[s:e]) for k, s, e in identifiers.fixed_spans(text)] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert identifiers.fixed_spans("9" * 100_000 + "a" * 100_000) == []


def test_context_discovers_identifiers(spark):
    # Made-up contacts: the label is mostly followed by addresses, once by an unknown form.
    rows = [(i, f"contact: user{i}@mail.example and version: 4.{i}") for i in range(8)] + [(9, "contact: QX-77812 and version: 4.9"), (10, None), (11, "")]
    found = {r["doc_id"]: r for r in identifiers.identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], rows[8][1][s["start"] : s["end"]]) for s in found[9]["added"]] == [("id", "QX-77812")]
    assert all(not found[i]["added"] for i in found if i != 9)
    clean = identifiers.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in clean} | {10: None} == {
        **{i: f"contact: [EMAIL] and version: 4.{i}" for i in range(8)}, 9: "contact: [ID] and version: 4.9", 10: None, 11: "",
    }


def test_context_in_prose_and_long_values(spark):
    # Made-up contacts, keys and numbers; "the" comes before an address too, but mostly before other words.
    key = "0a1b2c3d" * 10
    rows = [(i, f"write to reach me under user{i}@mail.example or the user{i}@mail.example, the day the rain came, ref 20{i:02}") for i in range(6)]
    rows += [(10, "reach me under AB-1234-XYZ, the 4711th"), (11, f'token = "{key}1"'), (12, f'token = "{key}2é"'), (13, f"token={key}3"), (14, f"token: {'k9-' * 40}z"), (15, "ref 2099")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [text[s["start"] : s["end"]] for s in r["added"]] for r in identifiers.identifiers(docs).collect() for text in [dict(rows)[r["doc_id"]]]}
    assert {i: v for i, v in found.items() if v} == {10: ["AB-1234-XYZ"], 11: [f"{key}1"], 12: [f"{key}2é"], 13: [f"{key}3"], 14: ["k9-" * 40 + "z"]}
    clean = {r["doc_id"]: r["text"] for r in identifiers.redacted(docs).collect()}
    assert clean[12] == 'token = "[ID]"' and clean[15] == "ref 2099"
    assert identifiers.identifiers(docs.limit(0)).count() == 0


def test_common_words_are_not_counted_in_all_texts(spark, monkeypatch):
    # Made-up addresses; "stone" stands once in every text, and before an address in four.
    rows = [(i, f"stone user{i}@mail.example" if i < 4 else "a stone falls") for i in range(2000)]
    totals = []

    def counted(documents, patterns, count=identifiers.occurrences):
        found = count(documents, patterns)
        totals.append(found.join(patterns, "pattern").agg(F.max("total")).first()[0])
        return found

    monkeypatch.setattr(identifiers, "occurrences", counted)
    found = identifiers.identifiers(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.agg(F.sum(F.size("base")), F.sum(F.size("added"))).first() == (4, 0)
    assert (totals[-1] or 0) <= 8


def test_elements_that_close_themselves_and_empty_comments():
    for gap in ("<svg/>", "<!-->", "<!--->", "<svg viewBox='0 0 1 1' />", "<!-- x -->"):
        page = main_text.Page(f"<article><p>One</p>{gap}<p>Two</p></article>")
        assert [t for t in page.texts if t] == ["One", "Two"]


def test_main_text(spark):
    story = "<h1>Rain &amp; wind</h1><p>It  rained\nall <b>day</b>.<p>Yes.<ul><li>One</li></ul>"
    pages = [
        (1, "u", f"<html><body><nav><a href=/>Home</a></nav><article>{story}</article><script>var t='<p>no</p>'</script><footer>All rights reserved.</footer>"),
        (2, "u", None), (3, None, ""), (4, "u", "<!-- never closed <p>text"), (5, "u", "<div class='side"),
        (6, "u", f"<div class=menu><ul><li><a>Home</a></li></ul></div><div class=post-content>{story}</div><div id=comments><p>So much rain in our town this year, I say.</p></div>"),
    ]
    model = main_text.train(spark.createDataFrame([(p,) for p in main_text.LABELLED_PAGES], "html string"))
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    want = "Rain & wind\nIt rained all day.\nYes.\nOne"
    assert got == {1: want, 2: "", 3: "", 4: "", 5: "", 6: want}


def test_url_rules_nest(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("a.org", "/x/y", "allow"), (None, "/", "block"), ("b.org", "/", "block")]
    urls = {
        "http://www.a.org/x/z?q": ("a.org/x/", "block"), "http://A.org/x/y/z": ("a.org/x/y", "allow"), "https://a.org/": ("org/", "allow"), "http://za.org/x/": ("org/", "allow"),
        "http://a.org": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://b.org/x": ("b.org/", "block"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, i) for i, u in enumerate([*urls, "https://a.org/"])], "url string, page_id long")
    got = url_rules.judged_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls


def test_byte_pairs_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    peer = tiktoken.Encoding("peer", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in odd_documents()}
    tokens = byte_pairs.encoded(docs, path)
    assert {r["doc_id"]: r["ids"] for r in tokens.collect()} == {i: peer.encode_ordinary(t) for i, t in texts.items()}
    assert {r["doc_id"]: bytes(r["bytes"]).decode() for r in byte_pairs.decoded(tokens, path).collect()} == texts


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults in invented prose.
    rows = [(i, f"{sentence(i, 30)}. {'you are an idiot' if i % 4 == 0 else 'you are here'}. {sentence(i + 1000, 30)}", int(i % 4 == 0)) for i in range(400)]
    both = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(both, *toxicity.train(both, both)).join(both, "doc_id").where(toxicity.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 40
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored if r["toxic"] is not None)


def _plain_perplexity(trained: list[str], text: str) -> float:
    """The same model, word by word over dictionaries."""
    pairs = Counter(p for t in trained if t.split() for p in pairwise(["<", *t.lower().split(), ">"]))
    follows = Counter(w for _, w in pairs)

    def discounts(counts):
        n = [max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]

    own, lower = discounts(pairs.values()), discounts(follows.values())
    rest = sum(lower[min(k, 3) - 1] for k in follows.values()) / len(pairs) / (len(follows) + 1)
    total = 0.0
    for v, w in pairwise(["<", *text.lower().split(), ">"]):
        below = (follows[w] - lower[min(follows[w], 3) - 1]) / len(pairs) + rest if follows[w] else rest
        after = [n for (a, _), n in pairs.items() if a == v]
        share = sum(own[min(n, 3) - 1] for n in after) / sum(after) if after else 1.0
        seen = (pairs[v, w] - own[min(pairs[v, w], 3) - 1]) / sum(after) if pairs[v, w] else 0.0
        total += math.log(seen + share * below)
    return math.exp(-total / (len(text.split()) + 1))
