"""Physical plans: no Python evaluation, pruned scans and pruned partitions."""

from __future__ import annotations

import pytest

from shoplens.plans import activity, cdc, orders, search
from shoplens.streaming.dau import first_visit_candidates, read_dau_day, upsert_first_visits
from tests.helpers import log, messages, ms

BATCH_QUERIES = [
    activity.daily_active_devices, activity.dau_daily_series, activity.page_log_rejects, cdc.cdc_route,
    cdc.dim_user_current, orders.order_wide_build, orders.unmatched_lines, search.keyword_match_all,
    search.age_band_share, search.batch_search_totals,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(cdc.dim_rowkey(spark, sf0001))
    assert "ReadSchema: struct<id:bigint>" in text


def test_log_scan_skips_unused_columns(spark, sf0001):
    text = plan_text(activity.daily_active_devices(spark, sf0001))
    assert "kafka_time" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_day_read_prunes_partitions(spark, work_dir):
    df = messages(spark, [log("a", ms("2024-03-04 10:00:00")), log("b", ms("2024-03-05 10:00:00"))])
    upsert_first_visits(first_visit_candidates(df), work_dir)
    day = read_dau_day(spark, work_dir, "2024-03-05")
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(dt" in text and "2024-03-05" in text
    assert [r["mid"] for r in day.collect()] == ["b"]


def test_hot_device_is_combined_before_the_shuffle(spark):
    """A third of all entries from one device: the first-visit aggregate is partial on the map side."""
    from shoplens.operators import activity as act

    values = [log("hot", ms("2024-03-05 10:00:00") + i) for i in range(60)]
    values += [log(f"d{i}", ms("2024-03-05 11:00:00")) for i in range(120)]
    entries = act.entry_pages(act.valid_page_log(act.parse_page_log(messages(spark, values))))
    visits = act.first_visits(entries)
    text = plan_text(visits)
    assert "partial_min" in text
    hot = [r for r in visits.collect() if r["mid"] == "hot"]
    assert len(hot) == 1 and hot[0]["ts"] == ms("2024-03-05 10:00:00")


def test_small_province_side_is_broadcast_at_run_time(spark, sf0001):
    """No hint is given; adaptive execution broadcasts the province rows once their size is measured."""
    wide = orders.order_wide_build(spark, sf0001)
    wide.write.format("noop").mode("overwrite").save()
    final = plan_text(wide)
    lines = [l for l in final.split("\n") if "BroadcastHashJoin" in l and "province_key" in l]
    assert lines, final[:2000]
