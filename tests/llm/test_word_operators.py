"""Operators on word sequences against plain Python on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import decontamination, near_duplicates, quality_rules, repeated_spans
from shoplens.llm.words import Words
from tests.llm.helpers import SCHEMA, odd_documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in odd_documents()}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(ascii_lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # labels travel one link per pass at least
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = sentence(9, 100).split()
    rows = []
    for i in range(24):
        words = list(base)
        for k in range(i % 6):  # up to five of a hundred words differ
            words[(17 * i + 19 * k) % 100] = f"w{i}x{k}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(96)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def test_repeats_match_a_dictionary_of_windows(docs, texts):
    words = {i: WORD.findall(t) for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeated_spans.without_repeats(docs).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_windows_with_half_equal_hashes_are_not_repeats(spark):
    # Made-up texts that share twelve words; the upper halves of their windows' hashes are equal.
    shared = "a passage of twelve words that many texts share before they differ"
    rows = [(1, f"{shared} w184020"), (2, f"{shared} w201190")]
    whole, _ = Words(pa.array([t for _, t in rows])).grams(13)
    assert whole[0] != whole[1] and whole[0] >> np.uint64(32) == whole[1] >> np.uint64(32)
    got = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {1: 0, 2: 0}


def test_contamination_matches_a_search_for_every_window(spark, docs, texts):
    items = [(1, sentence(1, 12)), (2, sentence(3, 10).upper()), (3, "one, two!"), (4, None), (5, "..."), (None, sentence(5, 11)), (1, sentence(1, 12)), (6, sentence(7, 15))]
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = TERM.findall(ascii_lower(text or ""))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).update([] if item is None else [str(item)])
    want = {}
    for i, text in texts.items():
        w = TERM.findall(ascii_lower(text))
        spans = {(k, k + n) for n in {len(x) for x in windows} for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows}
        want[i] = (len(w), spans, sorted(set().union(*(windows[tuple(w[a:b])] for a, b in spans))) if spans else [])
    rows = decontamination.contaminated_spans(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], {tuple(s) for s in r["spans"]}, r["item_ids"]) for r in rows} == want
    assert sum(bool(s) for _, s, _ in want.values()) >= 5


def test_quality_counts_and_verdicts(spark, docs, texts):
    want = {}
    for i, text in texts.items():
        w = WORD.findall(text)
        grams = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    got = quality_rules.quality(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got} == want
    plain = [(i, sentence(100 + i, 200), "en") for i in range(20)]
    junk = [(50, " ".join(w + "###" for w in plain[0][1].split()), "en")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(50) and all(kept.values())


def test_long_text_without_common_words_is_far_from_its_language(spark):
    def prose(i: int) -> str:
        return " ".join(f"{w} {('the', 'of', 'and', 'to')[k % 4]}" if k % 2 else w for k, w in enumerate(sentence(200 + i, 200).split()))

    rows = [(i, prose(i), "en") for i in range(20)] + [(50, sentence(300, 900), "en"), (51, f"{sentence(301, 900)} the of and", "en")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(50) and not kept.pop(51) and all(kept.values())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_spans.without_repeats(none).count() == 0
    assert quality_rules.quality(none).count() == 0
    assert decontamination.contaminated_spans(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    clean = decontamination.contaminated_spans(docs, none.withColumnRenamed("doc_id", "item_id"))
    assert clean.where("size(spans) > 0").count() == 0 and clean.count() == docs.count()
    assert hashlib.sha256(b"").hexdigest() == clean.selectExpr("sha2(concat_ws(',', item_ids), 256) AS d").first()["d"]
