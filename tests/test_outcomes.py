"""Searches and the orders that follow, products, device summaries and the dimension check, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity as act
from shoplens.operators import products
from shoplens.operators.sweep import with_next_event
from shoplens.sinks.device_summaries import add_summaries, day_summaries, rolling_devices
from tests.helpers import log, messages, ms


def test_next_event_equals_a_search_of_all_pairs(spark):
    rng = random.Random(3)
    # One busy key, times that meet, and rows without a key.
    keys = ["busy"] * 8 + ["a", "b", None]
    starts = [(i, rng.choice(keys), rng.randint(0, 300)) for i in range(300)]
    events = [(i, rng.choice(keys), rng.randint(-20, 400)) for i in range(80)]
    got = with_next_event(
        spark.createDataFrame(starts, "n int, user string, t long"), spark.createDataFrame(events, "id long, user string, t long"), "user", "t", 25, slot_ms=10
    )
    want = {}
    for n, user, t in starts:
        after = [(u, i) for i, k, u in events if k is not None and k == user and t <= u <= t + 25]
        want[n] = min(after, default=None)
    assert {r["n"]: r["next"] and tuple(r["next"]) for r in got.collect()} == want
    assert got.columns == ["n", "user", "t", "next"]


def test_searches_need_a_text_item_and_count_once(spark):
    def search(item, item_type="keyword"):
        return log("a", 5, page={"page_id": "good_list", "item_type": item_type, "item": item})

    values = [search("tea"), search("tea"), search(""), search(7), search("7", "sku_id"), search(" Tea ")]
    found = act.keyword_searches(act.parse_page_log(messages(spark, values), products=True)).select("log_offset", "keyword").collect()
    assert {tuple(r) for r in found} == {(0, "tea"), (5, " Tea ")}


def test_product_interest_counts_items_not_messages(spark):
    shown = [{"item_type": "sku_id", "item": "3"}, {"item_type": "sku_id", "item": 3}, {"item_type": "promo", "item": "3"}, {"item_type": "sku_id", "item": "x"}, 5]
    record = {**log("a", ms("2024-03-01 10:00:00"), page={"page_id": "good_detail", "item_type": "sku_id", "item": "4"}), "displays": shown}
    start = {**log("a", ms("2024-03-01 11:00:00"), page=False), "displays": shown[:1]}
    parsed = act.parse_page_log(messages(spark, [record, record, start, log("b", 1)]), products=True)
    assert {tuple(r) for r in products.product_interest(parsed).collect()} == {("2024-03-01", 3, 3, 0), ("2024-03-01", 4, 0, 1)}


def test_pairs_of_products(spark):
    lines = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (None, 10), (4, None)]
    got = {tuple(r) for r in products.bought_together(spark.createDataFrame(lines, "order_id long, sku_id long")).collect()}
    assert got == {(10, 20, 2, 2, 2, 1.5), (10, 30, 1, 2, 2, 0.75), (20, 30, 1, 2, 2, 0.75)}


def entries(spark, days: dict[int, range]):
    rows = [(f"m{m}", day * 86_400_000 + m) for day, devices in days.items() for m in devices]
    return spark.createDataFrame(rows, "mid string, ts long")


def test_summaries_take_late_and_repeated_visits(spark, work_dir):
    first = day_summaries(entries(spark, {100: range(10), 107: range(5, 20), 130: range(3)}))
    add_summaries(first, work_dir)
    add_summaries(first, work_dir)
    add_summaries(day_summaries(entries(spark, {100: range(8, 12)})), work_dir)
    want = {("1970-04-11", 12.0, 12.0, 0.0), ("1970-04-18", 15.0, 20.0, 7.0), ("1970-05-11", 3.0, 18.0, 0.0)}
    # Day 130 sees day 107 in its month, but not day 100.
    assert {tuple(r) for r in rolling_devices(spark, work_dir).collect()} == want
    assert {tuple(r) for r in rolling_devices(spark, work_dir, ["1970-04-18", "1970-04-19"]).collect()} == {w for w in want if w[0] == "1970-04-18"}


def test_large_days_stay_within_the_error(spark, work_dir):
    days = spark.range(200_000).select(F.concat(F.lit("m"), "id").alias("mid"), (F.when(F.col("id") < 120_000, 10).otherwise(11) * 86_400_000).alias("ts"))
    again = spark.range(100_000).select(F.concat(F.lit("m"), "id").alias("mid"), F.lit(17 * 86_400_000).alias("ts"))
    add_summaries(day_summaries(days.unionByName(again)), work_dir)
    last = rolling_devices(spark, work_dir, ["1970-01-18"]).first()
    assert last["week"] == pytest.approx(180_000, rel=0.05)
    assert last["month"] == pytest.approx(200_000, rel=0.05)
    assert last["returning"] == pytest.approx(100_000, abs=0.05 * 200_000)
