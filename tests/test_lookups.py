"""Looked-up users, searches for any word and the plain append, each on made-up rows or recounted in plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.text import highlight_terms
from shoplens.operators import search as s
from shoplens.plans import orders


def test_user_lookup_returns_each_named_user_once(spark, sf0001):
    named = {r["user_id"] for r in orders.order_headers(spark, sf0001).select("user_id").collect()}
    known = {r["id"] for r in orders.current_users(spark, sf0001).select("id").collect()}
    got = [r["id"] for r in orders.user_lookup(spark, sf0001).select("id").collect()]
    assert sorted(got) == sorted(named & known) and 0 < len(got) < len(known)


def test_any_word_finds_more_than_all_words(spark):
    names = ["red pen", "blue pen", "redden", "降噪 red", None, "ink"]
    docs = s.with_tokens(spark.createDataFrame(list(enumerate(names)), "detail_id long, sku_name string"))

    def found(test, keyword):
        return [r[0] for r in docs.where(test(F.col("_tokens"), s.keyword_terms(keyword))).orderBy("detail_id").select("detail_id").collect()]

    assert found(s.holds_any, "PEN red") == [0, 1, 3] and found(s.holds_all, "PEN red") == [0]
    assert found(s.holds_any, "噪") == [3] and found(s.holds_any, " ") == found(s.holds_any, None) == []


def test_highlights_mark_whole_words_only(spark):
    rows = spark.createDataFrame([("Red pen, redden; RED",)], "name string")
    marked = rows.select(highlight_terms(F.col("name"), s.keyword_terms("red"))).first()[0]
    assert marked == "<em>Red</em> pen, redden; <em>RED</em>"
