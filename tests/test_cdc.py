"""Change envelopes: rejects, exploding, routing and the column-wise dimension merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import cdc
from tests.helpers import envelope, messages


def parsed(spark, values):
    return cdc.parse_cdc(messages(spark, values))


def test_reject_reasons(spark):
    # Made-up envelopes for the test; several are deliberately broken.
    values = [
        "{oops",                                                  # malformed
        {"table": 5, "type": "INSERT", "data": []},               # table not a string
        envelope("order_info", "ALTER", None),                    # unknown_type
        envelope("order_info", "insert", [{"id": "1"}]),          # case matters: unknown_type
        envelope("order_detail", "INSERT", None),                 # no_data
        envelope("user_info", "ALTER", None),                     # no_data
        envelope("cart_info", "ALTER", None),                     # not applied here: absent
        envelope("order_info", "INSERT", [{"id": "1"}]),          # fine
    ]
    got = {r["log_offset"]: r["reason"] for r in cdc.cdc_rejects(parsed(spark, values)).collect()}
    assert got == {0: "malformed", 1: "malformed", 2: "unknown_type", 3: "unknown_type", 4: "no_data", 5: "no_data"}


def test_change_rows_skip_non_objects_and_keep_positions(spark):
    values = [envelope("order_detail", "INSERT", [{"id": "1", "x": None}, 5, {"id": "2", "sku_name": "A b"}])]
    rows = cdc.change_rows(cdc.valid_envelopes(parsed(spark, values))).orderBy("pos").collect()
    assert [(r["pos"], r["row"]) for r in rows] == [(0, {"id": "1"}), (2, {"id": "2", "sku_name": "A b"})]
    env = cdc.valid_envelopes(parsed(spark, values)).first()
    assert env["n_rows"] == 3


def test_routing_topics(spark):
    values = [
        envelope("order_info", "INSERT", [{"id": "1"}, {"id": "2"}]),
        envelope("order_detail", "DELETE", [{"id": "x9"}]),
        envelope("user_info", "UPDATE", [{"id": "4"}]),
    ]
    rows = cdc.change_rows(cdc.valid_envelopes(parsed(spark, values)))
    facts = sorted([(r["topic"], r["row_id"]) for r in cdc.route_facts(rows).collect()], key=str)
    assert facts == sorted([("DWD_ORDER_INFO_I", 1), ("DWD_ORDER_INFO_I", 2), ("DWD_ORDER_DETAIL_D", None)], key=str)
    dims = cdc.dim_changes(rows).collect()
    assert [(d["target"], d["key_value"], d["rowkey"], d["op"]) for d in dims] == [
        ("DIM_USER_INFO", "4", "4000000000", "UPDATE")
    ]


def merged(spark, values, snapshot=None, deletes=False):
    rows = cdc.change_rows(cdc.valid_envelopes(parsed(spark, values)))
    updates = cdc.cell_updates(rows, "user_info")
    if snapshot is not None:
        updates = cdc.snapshot_updates(snapshot).unionByName(updates)
    return {r["id"]: r["cells"] for r in cdc.merge_dimension(updates, apply_deletes=deletes).collect()}


def test_blank_values_never_clear_a_cell(spark):
    values = [
        envelope("user_info", "INSERT", [{"id": "1", "gender": "M", "birthday": "2000-01-01"}], es=1),
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "F", "birthday": ""}], es=2),
    ]
    assert merged(spark, values)[1] == {"id": "1", "gender": "F", "birthday": "2000-01-01"}


def test_changes_apply_in_commit_order_not_arrival(spark):
    values = [
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "F"}], es=20),
        envelope("user_info", "UPDATE", [{"id": "1", "gender": "M"}], es=10),
    ]
    assert merged(spark, values)[1]["gender"] == "F"


def test_deletes_are_ignored_unless_applied(spark):
    values = [
        envelope("user_info", "INSERT", [{"id": "1", "gender": "M"}], es=1),
        envelope("user_info", "DELETE", [{"id": "1", "gender": "M"}], es=2),
        envelope("user_info", "INSERT", [{"id": "2", "gender": "F"}], es=3),
    ]
    assert set(merged(spark, values)) == {1, 2}
    assert set(merged(spark, values, deletes=True)) == {2}


def test_snapshot_comes_first_and_is_text(spark):
    import datetime as dt

    # A made-up user row for the test.
    snap = spark.createDataFrame(
        [(1, " Nick 😀 ", dt.date(2001, 2, 3), dt.datetime(2024, 3, 1, 4, 5, 6), None, "")],
        "id bigint, nick_name string, birthday date, create_time timestamp, email string, status string",
    )
    values = [envelope("user_info", "UPDATE", [{"id": "1", "nick_name": "new"}], es=5)]
    assert merged(spark, values, snapshot=snap)[1] == {
        "id": "1", "nick_name": "new", "birthday": "2001-02-03", "create_time": "2024-03-01 04:05:06"
    }
    assert merged(spark, [], snapshot=snap)[1]["nick_name"] == " Nick 😀 "


def test_bootstrap_envelopes_round_trip(spark):
    snap = spark.createDataFrame([(7, "a", None), (8, "", "x")], "id bigint, gender string, status string")
    env = cdc.snapshot_envelopes(snap, "user_info")
    text = env.select(F.lit(0).alias("log_partition"), F.col("row_id").alias("log_offset"),
                      F.current_timestamp().alias("kafka_time"), cdc.envelope_json(env).alias("value"))
    rows = cdc.change_rows(cdc.valid_envelopes(cdc.parse_cdc(text)))
    back = {r["id"]: r["cells"] for r in cdc.merge_dimension(cdc.cell_updates(rows, "user_info")).collect()}
    assert back == {7: {"id": "7", "gender": "a"}, 8: {"id": "8", "status": "x"}}
