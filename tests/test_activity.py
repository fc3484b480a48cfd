"""App log parsing, entry pages and first visits on hand-made messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import activity as act
from shoplens.operators.messages import distinct_messages
from tests.helpers import log, messages, ms


def parsed(spark, values):
    return act.parse_page_log(messages(spark, values))


def test_reject_reasons(spark):
    # Made-up messages for the test; several are deliberately broken.
    values = [
        "{oops",                                   # cut off: not JSON
        "[1, 2]",                                  # JSON, not an object
        {"common": {"uid": "3"}, "ts": 5},         # no mid
        {"common": {"mid": 7}, "ts": 5},           # mid is a number
        {"common": {"mid": ""}, "ts": 5},          # empty mid
        {"common": {"mid": "a"}},                  # no ts
        {"common": {"mid": "a"}, "ts": 1.5},       # ts not an integer
        {"common": {"mid": "a"}, "ts": "12a"},     # ts not digits
        {"common": {"mid": "a"}, "ts": "1709258047024"},  # digit string: valid
        {"common": {"mid": "a"}, "ts": 1709258047024},    # integer: valid
    ]
    rows = {r["log_offset"]: r["reason"] for r in act.page_log_rejects(parsed(spark, values)).collect()}
    assert rows == {0: "malformed", 1: "malformed", 2: "no_mid", 3: "no_mid", 4: "no_mid", 5: "no_ts",
                    6: "no_ts", 7: "no_ts"}
    valid = act.valid_page_log(parsed(spark, values)).collect()
    assert sorted(r["log_offset"] for r in valid) == [8, 9]
    assert {r["ts"] for r in valid} == {1709258047024}
    assert {r["dt"] for r in valid} == {"2024-03-01"}


def test_entry_rule_distinguishes_null_from_empty(spark):
    t = ms("2024-03-01 10:00:00")
    values = [
        log("a", t, page={}),                          # keep
        log("b", t, page={"last_page_id": None}),      # keep
        log("c", t, page={"last_page_id": ""}),        # drop
        log("d", t, page=False),                       # start-up log: drop
        log("e", t, last="home"),                      # drop
    ]
    kept = act.entry_pages(act.valid_page_log(parsed(spark, values))).select("mid").collect()
    assert sorted(r["mid"] for r in kept) == ["a", "b"]


def test_earliest_entry_wins_whatever_the_arrival(spark):
    values = [log("m1", ms("2024-03-01 10:00:00"), uid="u"), log("m1", ms("2024-03-01 09:00:00"), uid="v")]
    entries = act.entry_pages(act.valid_page_log(parsed(spark, values)))
    first = act.first_visits(entries).collect()
    assert [(r["hr"], r["uid"]) for r in first] == [("09", "v")]
    by_arrival = act.first_visits_by_arrival(entries).collect()
    assert [r["hr"] for r in by_arrival] == ["10"]


def test_ties_break_by_partition_and_offset(spark):
    t = ms("2024-03-01 10:00:00")
    df = messages(spark, [log("m", t, ch="late")], partition=1).unionByName(
        messages(spark, [log("m", t, ch="x"), log("m", t, ch="y")], partition=0, start_offset=5))
    entries = act.entry_pages(act.valid_page_log(act.parse_page_log(df)))
    assert [r["ch"] for r in act.first_visits(entries).collect()] == ["x"]


def test_days_and_devices_are_separate_keys(spark):
    values = [
        log("m1", ms("2024-03-01 23:59:00")),
        log("m1", ms("2024-03-02 00:01:00")),
        log("m2", ms("2024-03-01 08:00:00"), uid="same"),
        log("m3", ms("2024-03-01 08:00:00"), uid="same"),
    ]
    entries = act.entry_pages(act.valid_page_log(parsed(spark, values)))
    keys = sorted((r["dt"], r["mid"]) for r in act.first_visits(entries).collect())
    assert keys == [("2024-03-01", "m1"), ("2024-03-01", "m2"), ("2024-03-01", "m3"), ("2024-03-02", "m1")]


def test_copies_of_a_message_count_once(spark):
    one = messages(spark, [log("m", ms("2024-03-01 10:00:00"))])
    twice = one.unionByName(one)
    entries = distinct_messages(act.entry_pages(act.valid_page_log(act.parse_page_log(twice))))
    assert entries.count() == 1


def test_device_first_seen_counts_late_messages_by_event_time(spark):
    values = [log("m", ms("2024-03-05 10:00:00")), log("m", ms("2024-03-02 07:30:00"))]
    entries = act.entry_pages(act.valid_page_log(parsed(spark, values)))
    row = act.device_first_seen(entries).first()
    assert (row["first_dt"], row["first_hr"]) == ("2024-03-02", "07")


def test_late_entry_rule(spark):
    import datetime as dt

    times = [dt.datetime(2024, 3, 2, 23, 0), dt.datetime(2024, 3, 3, 1, 0)]
    df = messages(spark, [log("m", ms("2024-03-01 10:00:00"))] * 2, times=times)
    entries = act.entry_pages(act.valid_page_log(act.parse_page_log(df)))
    late = [r["late"] for r in entries.select(act.is_late_entry(24).alias("late")).orderBy("log_offset").collect()]
    assert late == [False, True]


def test_parse_has_no_python_evaluation(spark):
    plan = act.parse_page_log(messages(spark, [log("m", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert F is not None
