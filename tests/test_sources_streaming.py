"""Ranged reads, and the streaming jobs on small landed files."""

from __future__ import annotations

import time
from shoplens.sources.ranges import id_range_predicates, read_by_id_ranges
from tests.helpers import log


def test_range_predicates_cover_every_key_once():
    preds = id_range_predicates("id", 1, 100, 4)
    assert len(preds) == 4
    assert preds[0].endswith("IS NULL") and preds[-1].startswith("id >=")


def test_ranged_read_equals_the_table(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(1, 41)] + [(None, "null key")], "id bigint, name string")
    for splits in (1, 3, 7):
        out = read_by_id_ranges(df, "id", splits)
        assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def land(spark, df, path):
    df.coalesce(1).write.mode("append").parquet(path)
    time.sleep(0.05)
