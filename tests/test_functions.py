"""Column functions on single values."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions import (
    age_years,
    day_keys,
    epoch_ms_day,
    epoch_ms_hour,
    highlight_terms,
    percent,
    split_create_date,
    split_create_hour,
    text_time_seconds,
    timestamp_text_utc,
    tokens,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_age_uses_365_day_years(spark):
    assert one(spark, age_years(F.lit("2001-01-01"), "2020-12-28 00:00:00")) == 20
    assert one(spark, age_years(F.lit("2001-01-01"), "2001-12-31 23:59:59")) == 0
    assert one(spark, age_years(F.lit(""), "2020-12-28 00:00:00")) is None
    assert one(spark, age_years(F.lit("2001-13-01"), "2020-12-28 00:00:00")) is None
    assert one(spark, age_years(F.lit(None).cast("string"), "2020-12-28 00:00:00")) is None


def test_percent_rounds_halves_up_and_zero_total(spark):
    assert one(spark, percent(F.lit(1), F.lit(16))) == 6.3
    assert one(spark, percent(F.lit(0), F.lit(0))) == 0.0
    assert one(spark, percent(F.lit(1), F.lit(8))) == 12.5


def test_day_and_hour_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert one(spark, epoch_ms_day(F.lit(1613001600000))) == "2021-02-11"
        assert one(spark, epoch_ms_hour(F.lit(1613001600000))) == "00"
        assert one(spark, timestamp_text_utc(F.timestamp_seconds(F.lit(1613001600)))) == "2021-02-11 00:00:00"
        assert one(spark, text_time_seconds(F.lit("2021-02-11 00:00:00"))) == 1613001600
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_time_rejects_bad_text(spark):
    assert one(spark, text_time_seconds(F.lit("2024-02-30 10:00:00"))) is None
    assert one(spark, text_time_seconds(F.lit("soon"))) is None


def test_create_date_and_hour_split_without_zone_change(spark):
    assert one(spark, split_create_date(F.lit("2024-03-05 23:59:58"))) == "2024-03-05"
    assert one(spark, split_create_hour(F.lit("2024-03-05 23:59:58"))) == "23"
    assert one(spark, split_create_hour(F.lit(None).cast("string"))) is None


def test_tokens(spark):
    assert one(spark, tokens(F.lit("  VANTOR   5G手机 "))) == ["vantor", "5g", "手", "机"]
    assert one(spark, tokens(F.lit("Kelby S3 降噪耳机"))) == ["kelby", "s3", "降", "噪", "耳", "机"]
    assert one(spark, tokens(F.lit(None).cast("string"))) == []
    assert one(spark, tokens(F.lit("  -- "))) == []


def test_highlight_keeps_case_and_text(spark):
    terms = F.array(F.lit("red"), F.lit("色"))
    out = one(spark, highlight_terms(F.lit("Red Widget, 红色 red-x"), terms))
    assert out == "<em>Red</em> Widget, 红<em>色</em> <em>red</em>-x"
    assert out.replace("<em>", "").replace("</em>", "") == "Red Widget, 红色 red-x"


def test_day_keys():
    assert day_keys("2021-03-01") == ("2021-03-01", "20210301", "2021-02-28")


def test_time_beyond_the_calendar_is_set_aside(spark):
    from shoplens.operators.activity import parse_page_log

    value = '{{"common":{{"mid":"m"}},"page":{{"page_id":"home"}},"ts":{}}}'
    rows = [(1, 0, None, value.format(1_709_596_800_000)), (2, 0, None, value.format(1_709_596_800_000_000_000))]
    messages = spark.createDataFrame(rows, "log_offset long, log_partition int, kafka_time timestamp, value string")
    got = {r["log_offset"]: (r["dt"], r["reject_reason"]) for r in parse_page_log(messages).collect()}
    assert got == {1: ("2024-03-05", None), 2: (None, "no_ts")}
