"""Visits, retention, dimension history, order progress and the shop report on hand-made rows."""

from __future__ import annotations

from shoplens.operators import activity as act
from shoplens.operators import cdc
from shoplens.operators import orders as ops
from shoplens.operators import search
from tests.helpers import envelope, log, messages, ms


def rows_of(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_visits_cross_hours_and_midnight(spark):
    # Made-up page views of two devices.
    t = ms("2024-03-01 23:10:00")
    hour = 3_600_000
    home = {"page_id": "home"}
    values = [
        log("a", t - 5, last="x"),                                    # before the first entry page: in no visit
        log("a", t, page=home),
        log("a", t + 2 * hour, page={"page_id": "cart", "last_page_id": ""}),
        log("a", t, page=home),                                       # sent again
        log("a", t + 2 * hour + 1, page={}),                          # opens the next visit, without a name
        log("a", t + 5 * hour, page={"page_id": "pay", "last_page_id": "cart"}),
        log("b", t + 9, page={"page_id": "list", "last_page_id": "x"}),
    ]
    got = rows_of(act.visits(act.page_views(act.parse_page_log(messages(spark, values)))))
    assert got == {
        (0, 1, "a", t, t + 2 * hour, 2, "home", "cart"),
        (0, 4, "a", t + 2 * hour + 1, t + 5 * hour, 2, None, "pay"),
    }


def test_visit_steps_in_turn(spark):
    # Made-up visits: pages out of turn, steps in different hours, and a page shown twice on the path.
    t = ms("2024-03-01 23:10:00")
    hour = 3_600_000
    seen = {"a": "x y x z", "b": "y x", "c": "x q x y z", "d": "q q"}
    views = [
        (mid, t + k * hour // 2, page, k == 0, 0, 10 * i + k) for i, (mid, pages) in enumerate(seen.items()) for k, page in enumerate(pages.split())
    ] + [("e", t, None, True, 0, 90)]
    views = spark.createDataFrame(views, "mid string, ts long, page_id string, opens boolean, log_partition int, log_offset long")
    steps = act.visit_steps(views, ["x", "y", "x", "z"])
    assert sorted(r["step"] for r in steps.collect()) == [0, 0, 1, 2, 4]
    assert rows_of(act.visit_funnel(steps, ["x", "y", "x", "z"])) == {
        ("2024-03-01", 0, None, 5), ("2024-03-01", 1, "x", 3), ("2024-03-01", 2, "y", 2), ("2024-03-01", 3, "x", 1), ("2024-03-01", 4, "z", 1),
    }


def test_repeated_keys_keep_the_last_value(spark):
    text = '{"common":{"mid":"a","mid":"b"},"ts":1,"ts":2}'
    assert [(r["mid"], r["ts"], r["reject_reason"]) for r in act.parse_page_log(messages(spark, [text])).collect()] == [("b", 2, None)]


def test_retention_counts_a_device_once_a_day(spark):
    days = [("a", 1), ("a", 1), ("a", 3), ("b", 1), ("c", 3)]
    entries = spark.createDataFrame([(m, ms(f"2024-03-0{d} 10:00:00")) for m, d in days], "mid string, ts long")
    assert rows_of(act.retention(entries)) == {
        ("2024-03-01", 0, 2, 2, 1.0), ("2024-03-01", 2, 1, 2, 0.5), ("2024-03-03", 0, 1, 1, 1.0),
    }


def change_rows(spark, values, **kw):
    return cdc.change_rows(cdc.valid_envelopes(cdc.parse_cdc(messages(spark, values, **kw))))


def test_history_lists_only_real_changes(spark):
    # Made-up user changes: a blank and an equal value change nothing; commit order counts, not arrival.
    values = [
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "M"}], es=30),
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "F", "birthday": ""}], es=20),
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "F"}], es=25),
        envelope("user_info", "INSERT", [{"id": "2", "birthday": "2000-01-01"}], es=5),
    ]
    snapshot = cdc.snapshot_updates(spark.createDataFrame([(1, "M")], "id long, gender string"))
    changes = cdc.cell_updates(change_rows(spark, values), "user_info")
    got = rows_of(cdc.field_history(snapshot.unionByName(changes.union(changes)), ["gender", "birthday"]))
    assert got == {
        (1, "gender", 0, 1, 0, "UPDATE", 20, "M", "F"), (1, "gender", 0, 0, 0, "UPDATE", 30, "F", "M"),
        (2, "birthday", 0, 3, 0, "INSERT", 5, None, "2000-01-01"),
    }


def test_late_facts_and_status_progress(spark):
    start = ms("2024-03-01 00:00:00")
    order = {"id": "1", "create_time": "2024-02-29 23:00:00", "order_status": "1001"}
    values = [
        envelope("order_info", "INSERT", [order], es=start - 3_600_000 + 500),
        envelope("order_info", "UPDATE", [{**order, "order_status": "1002"}, {"id": "9", "order_status": "1002"}], es=start + 1000),
        envelope("order_info", "UPDATE", [{**order, "order_status": "1002"}], es=start + 9000),
        envelope("order_info", "DELETE", [{**order, "order_status": "1005"}], es=None),
    ]
    rows = change_rows(spark, values)
    assert rows_of(cdc.late_facts(rows.union(rows), 600)) == {("DWD_ORDER_INFO_I", "2024-02-29", 1, 1, 3_599_500)}
    assert rows_of(ops.status_progress(ops.order_headers(rows), rows)) == {
        ("2024-02-29", "1001", 1, 0.5), ("2024-02-29", "1002", 1, 3601.0),
    }


def test_search_stat_divides_each_chart_by_its_own_hits(spark):
    schema = "user_age int, user_gender string, split_total_amount decimal(16,2)"
    from decimal import Decimal

    hits = spark.createDataFrame([(19, None, Decimal(1)), (30, "M", Decimal(3)), (None, "F", Decimal(1)), (None, None, Decimal(9))], schema)
    got = {(r["chart"], r["name"]): (r["value"], r["total"]) for r in search.search_stat(hits).collect()}
    assert got == {("age", "under_20"): (25.0, 4), ("age", "20_to_29"): (0.0, 4), ("age", "30_plus"): (75.0, 4),
                   ("gender", "male"): (75.0, 4), ("gender", "female"): (25.0, 4)}
    assert {(r["value"], r["total"]) for r in search.search_stat(hits.limit(0)).collect()} == {(0.0, 0)}
