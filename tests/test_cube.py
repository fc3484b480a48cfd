"""The sales cube on made-up lines, and its charts against those of the lines themselves."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import cube
from shoplens.operators.search import search_stat

WIDE = "create_date string, create_hour string, user_age int, user_gender string, province_id long, order_id long, user_id long, split_total_amount decimal(16,2)"
LINES = [
    ("d", "09", 19, "M", 1, 1, 1, 10), ("d", "09", 19, "M", 1, 1, 1, 5), ("d", "10", 19, "M", 2, 2, 1, 1),
    ("d", "10", 20, "F", None, 3, 2, 4), ("d", None, None, None, 1, 4, None, 7), ("d", "10", 30, "", 1, 5, 3, 0), ("e", "10", 40, "F", 1, 6, 2, 9),
]


def test_cells_totals_and_distinct_buyers(spark):
    rows = [(*r[:-1], Decimal(r[-1])) for r in LINES]
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.sales_cube(spark.createDataFrame(rows, WIDE)).collect()}
    assert got["d", "all", "all", "all", "all"] == (6, 5, 3, 27)
    assert got["d", "09", "under_20", "male", "1"] == (2, 1, 1, 15)
    assert got["d", "all", "under_20", "all", "all"] == (3, 2, 1, 16)
    assert got["d", "unknown", "unknown", "unknown", "1"] == (1, 1, 0, 7)
    assert got["d", "all", "all", "female", "unknown"] == (1, 1, 1, 4)
    for attribute in range(1, 5):
        alone = [v for k, v in got.items() if k[0] == "d" and k[attribute] != "all" and sum(x == "all" for x in k) == 3]
        assert [sum(v[i] for v in alone) for i in (0, 1, 3)] == [6, 5, 27]


def test_charts_equal_those_of_all_lines(spark):
    wide = spark.createDataFrame([(*r[:-1], Decimal(r[-1])) for r in LINES], WIDE)
    for day in ("d", "e", "none"):
        want = search_stat(wide.where(F.col("create_date") == day)).collect()
        assert sorted(cube.day_charts(cube.sales_cube(wide), day).collect()) == sorted(want)
    assert cube.sales_cube(wide.limit(0)).count() == 0
