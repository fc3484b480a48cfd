"""Header-line joins, wide rows and enrichment on hand-made change rows."""

from __future__ import annotations

from decimal import Decimal

from shoplens.operators import cdc
from shoplens.operators import orders as ops
from tests.helpers import envelope, messages


def rows_of(spark, values):
    return cdc.change_rows(cdc.valid_envelopes(cdc.parse_cdc(messages(spark, values))))


def header(i, t, **kw):
    return {"id": str(i), "user_id": kw.pop("user_id", "1"), "province_id": kw.pop("province_id", "1"),
            "create_time": t, "total_amount": kw.pop("total_amount", "10.00"), **kw}


def line(i, order, t, **kw):
    return {"id": str(i), "order_id": str(order), "sku_name": kw.pop("sku_name", "Red Widget"), "create_time": t,
            "split_total_amount": kw.pop("split_total_amount", "5.00"), **kw}


def test_typed_binding_and_missing_amounts(spark):
    values = [envelope("order_info", "INSERT", [header(7, "2024-03-05 10:00:00", total_amount="1.5",
                                                      feight_fee=None, user_id="x")])]
    h = ops.order_headers(rows_of(spark, values)).first()
    assert (h["id"], h["total_amount"], h["feight_fee"], h["user_id"]) == (7, Decimal("1.50"), Decimal("0.00"), None)
    assert (h["create_date"], h["create_hour"]) == ("2024-03-05", "10")


def test_latest_message_of_an_id_wins_and_updates_are_ignored(spark):
    values = [
        envelope("order_info", "INSERT", [header(1, "2024-03-05 10:00:00", order_status="old")]),
        envelope("order_info", "INSERT", [header(1, "2024-03-05 10:00:00", order_status="new")]),
        envelope("order_info", "UPDATE", [header(1, "2024-03-05 10:00:00", order_status="paid")]),
    ]
    assert [r["order_status"] for r in ops.order_headers(rows_of(spark, values)).collect()] == ["new"]


def test_window_bounds_are_inclusive(spark):
    values = [
        envelope("order_info", "INSERT", [header(1, "2024-03-05 10:00:00")]),
        envelope("order_detail", "INSERT", [
            line(11, 1, "2024-03-05 09:58:20"),   # line before header: -100 s
            line(12, 1, "2024-03-05 10:10:00"),   # +600 s
            line(13, 1, "2024-03-05 10:10:01"),   # +601 s
            line(14, 2, "2024-03-05 10:00:00"),   # no header
            line(15, 1, "bad"),                   # not a time
        ]),
    ]
    rows = rows_of(spark, values)
    lines, headers = ops.order_lines(rows), ops.order_headers(rows)
    pairs = ops.join_orders(lines, headers).where(ops.within_window())
    assert sorted((r["l_id"], r["gap_seconds"]) for r in pairs.collect()) == [(11, -100), (12, 600)]
    missing = {r["detail_id"]: (r["reason"], r["gap_seconds"]) for r in ops.unmatched_lines(lines, headers).collect()}
    assert missing == {13: ("outside_window", 601), 14: ("no_header", None), 15: ("bad_time", None)}
    states = sorted((r["order_id"], r["detail_id"], r["match_state"]) for r in ops.match_states(lines, headers).collect())
    assert (2, 14, "line_only") in states and (1, 11, "matched") in states


def test_wide_row_takes_line_time_and_header_day(spark):
    values = [
        envelope("order_info", "INSERT", [header(1, "2024-03-05 23:59:58", user_id="5", province_id="99")]),
        envelope("order_detail", "INSERT", [line(11, 1, "2024-03-06 00:00:03")]),
    ]
    rows = rows_of(spark, values)
    pairs = ops.join_orders(ops.order_lines(rows), ops.order_headers(rows)).where(ops.within_window())
    users = spark.createDataFrame([(5, "M", "2000-03-15")], "id bigint, gender string, birthday string")
    provinces = spark.createDataFrame([(1, "P", "a", "i", "s")],
                                      "id bigint, name string, area_code string, iso_code string, iso_3166_2 string")
    w = ops.wide_rows(pairs, users, provinces, "2024-03-15 00:00:00").first()
    assert (w["detail_id"], w["order_id"], w["create_time"], w["create_date"], w["create_hour"]) == (
        11, 1, "2024-03-06 00:00:03", "2024-03-05", "23")
    assert (w["user_age"], w["user_gender"]) == (24, "M")
    assert w["province_name"] is None  # unknown province keeps the row
    assert ops.wide_rows(pairs, users.limit(0), provinces, "2024-03-15 00:00:00").first()["user_gender"] is None
