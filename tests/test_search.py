"""Keyword matching, BM25, paging, shares and batch search against brute force."""

from __future__ import annotations

import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import search as s
from shoplens.operators.ranking import global_rank, rank_within_groups

NAMES = ["Red Widget", "widget red", "red bolt", "wid", "小米10 Pro 5G手机", "Kelby S3 降噪耳机", "red red widget XL"]


def docs(spark, names=NAMES, ages=None, genders=None, amounts=None):
    n = len(names)
    ages = ages or [30] * n
    genders = genders or ["M"] * n
    amounts = amounts or ["1.00"] * n
    rows = [(i + 1, names[i], ages[i], genders[i], None if amounts[i] is None else Decimal(amounts[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "detail_id bigint, sku_name string, user_age int, user_gender string, "
                                     "split_total_amount decimal(16,2)")
    return s.with_tokens(df)


def matched(spark, keyword):
    d = docs(spark)
    return sorted(r["detail_id"] for r in d.where(s.holds_all(F.col("_tokens"), s.keyword_terms(keyword))).collect())


def test_match_all_tokens_not_substrings(spark):
    assert matched(spark, "Red Widget") == [1, 2, 7]
    assert matched(spark, "  widget   RED ") == [1, 2, 7]
    assert matched(spark, "wid") == [4]
    assert matched(spark, "") == []
    assert matched(spark, None) == []
    assert matched(spark, "小米 手机") == [5]
    assert matched(spark, "降噪 耳机") == [6]


def py_tokens(text):
    return re.findall(r"[一-鿿]|[^\W一-鿿_]+", (text or "").lower())


def test_bm25_equals_brute_force(spark):
    d = docs(spark)
    terms = s.keyword_terms("red widget")
    got = {r["detail_id"]: r["score"] for r in s.relevance(d, terms).collect()}
    toks = {i + 1: py_tokens(n) for i, n in enumerate(NAMES)}
    n_docs = len(toks)
    avgdl = sum(len(t) for t in toks.values()) / n_docs
    want = {}
    for i, t in toks.items():
        if all(q in t for q in ["red", "widget"]):
            score = 0.0
            for q in ["red", "widget"]:
                n = sum(1 for x in toks.values() if q in x)
                idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
                tf = t.count(q)
                score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
            want[i] = score
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_pages_partition_the_hits(spark):
    d = spark.range(1, 6).select(F.col("id").alias("detail_id"), (F.col("id") * 10).alias("v"))
    order = [F.col("v").desc(), F.col("detail_id").asc()]
    pages = [[(r["rank"], r["detail_id"]) for r in s.ranked_page(d, order, p, 2).orderBy("rank").collect()]
             for p in (1, 2, 3, 4)]
    assert pages == [[(1, 5), (2, 4)], [(3, 3), (4, 2)], [(5, 1)], []]
    assert s.ranked_page(d, order, 0, 2).count() == 0


def test_age_bands_and_gender_shares(spark):
    h = docs(spark, names=["a", "b", "c", "d"], ages=[19, 20, 29, 30], genders=["M", "F", "U", None],
             amounts=["1.00"] * 4)
    bands = {r["name"]: r["value"] for r in s.age_band_share(h).collect()}
    assert bands == {"under_20": 25.0, "20_to_29": 50.0, "30_plus": 25.0}
    genders = {r["name"]: r["value"] for r in s.gender_share(h).collect()}
    assert genders == {"male": 33.3, "female": 66.7}
    empty = {r["name"]: r["value"] for r in s.age_band_share(h.limit(0)).collect()}
    assert empty == {"under_20": 0.0, "20_to_29": 0.0, "30_plus": 0.0}


def test_compat_shares_use_kept_age_total(spark):
    ages = [20 + i for i in range(11)] + [20]
    h = docs(spark, names=["x"] * 12, ages=ages, genders=["M"] * 6 + ["F"] * 6, amounts=["1.00"] * 12)
    out = {(r["chart"], r["name"]): r["value"] for r in s.shares_compat(h).collect()}
    # Ten of eleven ages kept (age 30 dropped, one hit); 11 of 12 amounts in the total.
    assert out[("age", "20_to_29")] == 100.0
    assert out[("gender", "male")] == round(math.floor(6 / 11 * 1000 + 0.5) / 10, 1)


def test_global_rank_is_exact_with_a_hot_value(spark):
    random.seed(3)
    data = [(i, 1.0 if i % 3 else float(random.randint(0, 5))) for i in range(500)]
    df = spark.createDataFrame(data, "detail_id long, score double")
    got = {r["detail_id"]: r["rank"] for r in global_rank(df, [F.col("score").desc(), F.col("detail_id")], partitions=7).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(data, key=lambda x: (-x[1], x[0])))}
    assert got == want


def test_rank_within_groups_is_exact_for_a_hot_group(spark):
    random.seed(5)
    data = [("hot" if i % 4 else f"g{i % 7}", i, float(random.randint(0, 20))) for i in range(600)]
    df = spark.createDataFrame(data, "g string, detail_id long, score double").withColumn("m", F.lit(25))
    got = {(r["g"], r["rank"]): r["detail_id"] for r in rank_within_groups(
        df, ["g"], [F.col("score").desc(), F.col("detail_id")], F.col("m"), ["detail_id"], 5).collect()}
    want = {}
    for g in {x[0] for x in data}:
        ordered = sorted([x for x in data if x[0] == g], key=lambda x: (-x[2], x[1]))[:25]
        for i, x in enumerate(ordered):
            want[(g, i + 1)] = x[1]
    assert got == want


def test_batch_hits_equal_brute_force(spark):
    names = NAMES * 3
    d = docs(spark, names=names).withColumn("dt", F.when(F.col("detail_id") % 2 == 0, "d1").otherwise("d2"))
    keywords = ["red", "red widget", "小米 手机", "nothing", "wid"]
    q = spark.createDataFrame([(dt, k) for dt in ("d1", "d2") for k in keywords], "dt string, keyword string")
    q = s.request_terms(q).select("dt", "q").distinct()
    got = sorted((r["dt"], tuple(r["q"]), r["detail_id"]) for r in s.batch_hits(q, d).collect())
    rows = d.collect()
    want = []
    for dt in ("d1", "d2"):
        for k in keywords:
            terms = tuple(sorted(set(py_tokens(k))))
            for r in rows:
                if r["dt"] == dt and terms and all(t in r["_tokens"] for t in terms):
                    want.append((dt, terms, r["detail_id"]))
    assert got == sorted(want)
