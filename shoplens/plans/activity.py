"""Daily active device queries over the app log topic."""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.time import day_keys
from shoplens.operators import activity as act
from shoplens.operators.messages import distinct_messages
from shoplens.session import scratch_dir
from shoplens.sinks.device_summaries import add_summaries, day_summaries, rolling_devices
from shoplens.sources.tables import read_messages

#: Pages from a product to its payment.
PURCHASE_PATH = ("good_detail", "cart", "trade", "payment")
DEFAULT_DAY = "2024-03-05"
# How long after its day ends a day's dedup state is kept by the bounded job.
DEFAULT_LATENESS_HOURS = 24


def parsed_log(spark: SparkSession, tables_dir: str, products: bool = False) -> DataFrame:
    """Every app log message, parsed; with ``products`` also the items it names."""
    return act.parse_page_log(read_messages(spark, tables_dir, "page_log"), products)


def valid_log(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Valid app log messages, one per message when ``distinct``."""
    valid = act.valid_page_log(parsed_log(spark, tables_dir))
    return distinct_messages(valid) if distinct else valid


def entries(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Entry pages; ``distinct=False`` skips the message dedup where copies cannot change the answer."""
    return act.entry_pages(valid_log(spark, tables_dir, distinct))


def page_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid app log message as typed, flattened fields."""
    return valid_log(spark, tables_dir)


def page_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App log messages that cannot be used, with the reason."""
    rejects = act.page_log_rejects(parsed_log(spark, tables_dir))
    return distinct_messages(rejects)


def entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that open a visit."""
    return entries(spark, tables_dir).select(
        "log_partition", "log_offset", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"
    )


def entry_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry pages and distinct devices per (dt, hr), before any first-visit dedup."""
    e = entries(spark, tables_dir, distinct=False).select("dt", "hr", "mid", "log_partition", "log_offset")
    return distinct_messages(e).groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("mid").alias("devices")
    )


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily active device table: one row per (dt, mid) from its first entry that day."""
    return act.first_visits(entries(spark, tables_dir, distinct=False))


def first_visits_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices where the first entry to arrive wins."""
    return act.first_visits_by_arrival(entries(spark, tables_dir, distinct=False))


def _day_visits(spark: SparkSession, tables_dir: str, days: list[str]) -> DataFrame:
    return daily_active_devices(spark, tables_dir).where(F.col("dt").isin(days))


def dau_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Distinct active devices of one day; one row, 0 when there are none."""
    day, _, _ = day_keys(date)
    visits = entries(spark, tables_dir, distinct=False).where(F.col("dt") == day)
    return visits.agg(F.countDistinct("mid").alias("devices")).select(F.lit(day).alias("dt"), "devices")


def dau_by_hour(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Devices per hour of their first entry on one day; empty hours are absent."""
    day, _, _ = day_keys(date)
    return _day_visits(spark, tables_dir, [day]).groupBy("hr").agg(F.count(F.lit(1)).alias("devices"))


def dau_vs_yesterday(spark: SparkSession, tables_dir: str, metric: str = "dau", date: str = DEFAULT_DAY) -> DataFrame:
    """Hourly first-visit counts of a day (``today``) and the day before (``yesterday``).

    ``dau`` is the only metric; any other id gives no rows.  Both days come
    from one scan.
    """
    day, _, prev = day_keys(date)
    visits = _day_visits(spark, tables_dir, [day, prev])
    if metric != "dau":
        visits = visits.limit(0)
    label = F.when(F.col("dt") == day, F.lit("today")).otherwise(F.lit("yesterday"))
    return visits.groupBy(label.alias("day_label"), "hr").agg(F.count(F.lit(1)).alias("devices"))


def dau_hourly_vs_week(spark: SparkSession, tables_dir: str, date: str = "2024-03-12") -> DataFrame:
    """Hourly first-visit counts of a day (``today``) and of the same weekday a week earlier (``week_ago``)."""
    day = dt.date.fromisoformat(date)
    before = (day - dt.timedelta(days=7)).isoformat()
    label = F.when(F.col("dt") == before, F.lit("week_ago")).otherwise(F.lit("today"))
    visits = _day_visits(spark, tables_dir, [day.isoformat(), before])
    return visits.groupBy(label.alias("day_label"), "hr").agg(F.count(F.lit(1)).alias("devices"))


def device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with their length, duration, entry page and exit page, for bounce and path reports."""
    return act.visits(act.page_views(parsed_log(spark, tables_dir)))


def visit_funnel(spark: SparkSession, tables_dir: str, path: Sequence[str] = PURCHASE_PATH) -> DataFrame:
    """How many of each day's visits get from a product page through cart and checkout to payment."""
    views = act.page_views(parsed_log(spark, tables_dir))
    return act.visit_funnel(act.visit_steps(views, list(path)), list(path))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new devices come back one, two and more days later."""
    return act.retention(entries(spark, tables_dir, distinct=False))


def device_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day, hour and time of every device's earliest entry."""
    return act.device_first_seen(entries(spark, tables_dir, distinct=False))


def new_devices(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """Devices whose first entry ever falls on ``date``; one row."""
    day, _, _ = day_keys(date)
    first = device_first_seen(spark, tables_dir).where(F.col("first_dt") == day)
    return first.agg(F.count(F.lit(1)).alias("new_devices")).select(F.lit(day).alias("dt"), "new_devices")


def realtime_total(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """The day's totals report: active devices (``dau``) and new devices (``new_mid``).

    Both figures come from one aggregate per device: whether it was active on
    ``date`` and its first day ever.
    """
    day, _, _ = day_keys(date)
    per_device = entries(spark, tables_dir, distinct=False).groupBy("mid").agg(
        F.max((F.col("dt") == day).cast("int")).alias("active"), F.min("dt").alias("first_dt")
    )
    totals = per_device.agg(
        F.coalesce(F.sum("active"), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.sum((F.col("first_dt") == day).cast("int")), F.lit(0)).cast("bigint").alias("new_mid"),
    )
    rows = F.array(
        F.struct(F.lit("dau").alias("id"), F.lit("Active devices").alias("name"), F.col("dau").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit("New devices").alias("name"), F.col("new_mid").alias("value")),
    )
    return totals.select(F.inline(rows))


def dau_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active devices, devices first seen that day, and entry pages.

    One pass: distinct entry messages are counted per (dt, mid); a window over
    each device's few day rows marks its first day (a busy device has one row
    per day here, not one per message); one more aggregate gives the series.
    """
    e = entries(spark, tables_dir, distinct=False).select("dt", "mid", "log_partition", "log_offset")
    per_device_day = distinct_messages(e).groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    first_day = F.min("dt").over(Window.partitionBy("mid"))
    marked = per_device_day.withColumn("is_first", (F.col("dt") == first_day).cast("long"))
    return marked.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("is_first").cast("bigint").alias("new_devices"),
        F.sum("n").cast("bigint").alias("entries"),
    )


def dau_hourly_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-visit counts for every (dt, hr) of the log."""
    return daily_active_devices(spark, tables_dir).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def approx_daily_devices(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct active devices per day.

    Copies of a message or repeated entries of a device hash to the same
    register, so no dedup shuffle is needed; at ``relative_sd = 0.01`` the 5 %
    bound is five standard errors.
    """
    e = entries(spark, tables_dir, distinct=False)
    return e.groupBy("dt").agg(F.approx_count_distinct("mid", relative_sd).cast("double").alias("approx_devices"))


def active_devices_rolling(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Weekly, monthly and returning active devices per day, estimated from stored daily summaries.

    Visits that arrived after their day had ended are added to the stored summary of that day.
    """
    path = scratch_dir(spark, "device-summaries")
    found = entries(spark, tables_dir, distinct=False).withColumn("late", act.is_late_entry(0))
    day_summaries(found, "late").write.parquet(f"{path}/arrived")
    arrived = spark.read.parquet(f"{path}/arrived")
    for late in (False, True):
        add_summaries(arrived.where(F.col("late") == late).drop("late"), f"{path}/stored")
    return rolling_devices(spark, f"{path}/stored", days)


def dau_read_day(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """One day's rows of the daily active device table."""
    day, _, _ = day_keys(date)
    return _day_visits(spark, tables_dir, [day])


def dau_late_bound(
    spark: SparkSession, tables_dir: str, allowed_lateness_hours: int = DEFAULT_LATENESS_HOURS
) -> DataFrame:
    """Daily active devices when a day's state expires ``allowed_lateness_hours`` after the day ends.

    Entries arriving after that are dropped.  One row per day: ``devices``
    counted from timely entries, ``late_entries`` dropped, and
    ``late_only_devices`` that only late entries would have added.
    """
    e = entries(spark, tables_dir).withColumn("late", act.is_late_entry(allowed_lateness_hours))
    per_device = e.groupBy("dt", "mid").agg(
        F.max((~F.col("late")).cast("int")).alias("timely"), F.sum(F.col("late").cast("int")).alias("late_n")
    )
    return per_device.groupBy("dt").agg(
        F.sum("timely").cast("bigint").alias("devices"),
        F.sum("late_n").cast("bigint").alias("late_entries"),
        F.sum(1 - F.col("timely")).cast("bigint").alias("late_only_devices"),
    )


DAU_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "ts" else T.StringType()) for c in act.DAU_COLUMNS]
)


# DuckDB SQL over a view ``page_log``: every message parsed, with its reject reason; then the valid
# ones, their entry pages and first visits.
VALID_PAGE_LOG_SQL = """
WITH m AS (
  SELECT DISTINCT log_partition, log_offset, kafka_time, value FROM page_log
), j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM m
), f AS (
  SELECT log_partition, log_offset, kafka_time, value, v,
         json_type(v, '$.common.mid') AS mid_t,
         json_extract_string(v, '$.common.mid') AS mid,
         json_extract_string(v, '$.common.uid') AS uid,
         json_extract_string(v, '$.common.ar') AS ar,
         json_extract_string(v, '$.common.ch') AS ch,
         json_extract_string(v, '$.common.vc') AS vc,
         json_type(v, '$.ts') AS ts_t,
         json_extract_string(v, '$.ts') AS ts_s,
         json_type(v, '$.page') AS page_t,
         json_type(v, '$.page.last_page_id') AS last_t,
         json_extract_string(v, '$.page.last_page_id') AS last_s,
         json_extract_string(v, '$.page.page_id') AS page_id
  FROM j
), t AS (
  SELECT *, CASE
      WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_s AS BIGINT)
      WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_s, '[0-9]+') THEN TRY_CAST(ts_s AS BIGINT)
    END AS ts
  FROM f
), parsed AS (
  SELECT *,
         CASE WHEN v IS NULL THEN 'malformed'
              WHEN mid_t IS DISTINCT FROM 'VARCHAR' OR length(mid) = 0 THEN 'no_mid'
              WHEN ts IS NULL THEN 'no_ts' END AS reason,
         CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS VARCHAR) AS dt,
         lpad(CAST(CAST(floor(ts / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS hr,
         coalesce(page_t = 'OBJECT', false) AS has_page,
         CASE WHEN last_t IS NULL OR last_t = 'NULL' THEN NULL ELSE last_s END AS last_page_id
  FROM t
), valid AS (
  SELECT *, has_page AND last_page_id IS NULL AS is_entry FROM parsed WHERE reason IS NULL
), entries AS (
  SELECT * FROM valid WHERE is_entry
), firsts AS (
  SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, log_partition, log_offset) AS rn FROM entries
  ) WHERE rn = 1
)
"""

# DuckDB SQL: every valid message as typed fields.
PAGE_LOG_PARSE_SQL = VALID_PAGE_LOG_SQL + """
SELECT log_partition, log_offset, kafka_time, mid, uid, ar, ch, vc, has_page, last_page_id, page_id, ts, dt, hr
FROM valid
"""

# DuckDB SQL: unusable messages with their reason.
PAGE_LOG_REJECTS_SQL = VALID_PAGE_LOG_SQL + """
SELECT log_partition, log_offset, kafka_time, value, reason FROM parsed WHERE reason IS NOT NULL
"""

# DuckDB SQL: entry pages.
ENTRY_PAGES_SQL = VALID_PAGE_LOG_SQL + """
SELECT log_partition, log_offset, mid, uid, ar, ch, vc, dt, hr, ts FROM entries
"""

# DuckDB SQL: first visits where the first entry to arrive wins.
FIRST_VISITS_BY_ARRIVAL_SQL = VALID_PAGE_LOG_SQL + """
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY kafka_time, log_partition, log_offset) AS rn
  FROM entries
) WHERE rn = 1
"""

# DuckDB SQL: first visits per day and hour over the whole log.
DAU_HOURLY_ALL_DAYS_SQL = VALID_PAGE_LOG_SQL + """
SELECT dt, hr, count(*) AS devices FROM firsts GROUP BY dt, hr
"""

# DuckDB SQL: hourly first visits of the default day and the day before.
DAU_VS_YESTERDAY_SQL = VALID_PAGE_LOG_SQL + f"""
SELECT CASE WHEN dt = '{DEFAULT_DAY}' THEN 'today' ELSE 'yesterday' END AS day_label, hr, count(*) AS devices
FROM firsts
WHERE dt IN ('{DEFAULT_DAY}', CAST(DATE '{DEFAULT_DAY}' - INTERVAL 1 DAY AS DATE)::VARCHAR)
GROUP BY 1, 2
"""

# DuckDB SQL: one day of the device table.
DAU_READ_DAY_SQL = VALID_PAGE_LOG_SQL + f"""
SELECT * FROM firsts WHERE dt = '{DEFAULT_DAY}'
"""

# DuckDB SQL: the day's totals report.
REALTIME_TOTAL_SQL = VALID_PAGE_LOG_SQL + f"""
, d AS (SELECT mid, max(CASE WHEN dt = '{DEFAULT_DAY}' THEN 1 ELSE 0 END) AS active, min(dt) AS first_dt
        FROM entries GROUP BY mid)
SELECT 'dau' AS id, 'Active devices' AS name, CAST(coalesce(sum(active), 0) AS BIGINT) AS value FROM d
UNION ALL
SELECT 'new_mid', 'New devices', CAST(count(*) FILTER (WHERE first_dt = '{DEFAULT_DAY}') AS BIGINT) FROM d
"""

# DuckDB SQL: the daily active device table.
DAILY_ACTIVE_DEVICES_SQL = VALID_PAGE_LOG_SQL + "SELECT * FROM firsts"

# DuckDB SQL: entry pages and distinct devices per (dt, hr).
ENTRY_PAGE_COUNTS_SQL = VALID_PAGE_LOG_SQL + """
SELECT dt, hr, count(*) AS entries, count(DISTINCT mid) AS devices FROM entries GROUP BY dt, hr
"""

# DuckDB SQL: active devices on the default day.
DAU_TOTAL_SQL = VALID_PAGE_LOG_SQL + f"""
SELECT '{DEFAULT_DAY}' AS dt, count(*) AS devices FROM firsts WHERE dt = '{DEFAULT_DAY}'
"""

# DuckDB SQL: devices by hour of first visit on the default day.
DAU_BY_HOUR_SQL = VALID_PAGE_LOG_SQL + f"""
SELECT hr, count(*) AS devices FROM firsts WHERE dt = '{DEFAULT_DAY}' GROUP BY hr
"""

# DuckDB SQL: first sighting of every device.
DEVICE_FIRST_SEEN_SQL = VALID_PAGE_LOG_SQL + """
SELECT mid, min(dt) AS first_dt,
       lpad(CAST(CAST(floor(min(ts) / 3600000) AS BIGINT) % 24 AS VARCHAR), 2, '0') AS first_hr,
       min(ts) AS first_ts
FROM entries GROUP BY mid
"""

# DuckDB SQL: devices first seen on the default day.
NEW_DEVICES_SQL = VALID_PAGE_LOG_SQL + f"""
SELECT '{DEFAULT_DAY}' AS dt, count(*) AS new_devices
FROM (SELECT mid, min(dt) AS first_dt FROM entries GROUP BY mid) WHERE first_dt = '{DEFAULT_DAY}'
"""

# DuckDB SQL: the daily activity series.
DAU_DAILY_SERIES_SQL = VALID_PAGE_LOG_SQL + """
, daily AS (SELECT dt, count(DISTINCT mid) AS devices, count(*) AS entries FROM entries GROUP BY dt)
, fresh AS (SELECT first_dt AS dt, count(*) AS n FROM (SELECT mid, min(dt) AS first_dt FROM entries GROUP BY mid) GROUP BY 1)
SELECT daily.dt, devices, coalesce(n, 0) AS new_devices, entries FROM daily LEFT JOIN fresh USING (dt)
"""

# DuckDB SQL: visits per day and step of the default path, with a letter for each of its pages.
VISIT_FUNNEL_SQL = VALID_PAGE_LOG_SQL + """
, views AS (
  SELECT * FROM valid WHERE has_page QUALIFY row_number() OVER (PARTITION BY value ORDER BY log_partition, log_offset) = 1
), placed AS (
  SELECT *, sum(CAST(is_entry AS INTEGER)) OVER (PARTITION BY mid ORDER BY ts, log_partition, log_offset) AS visit FROM views
), visits AS (
  SELECT arg_min(dt, ts) AS dt,
         string_agg(CASE page_id WHEN 'good_detail' THEN 'a' WHEN 'cart' THEN 'b' WHEN 'trade' THEN 'c' WHEN 'payment' THEN 'd' ELSE '-' END, ''
                    ORDER BY ts, log_partition, log_offset) AS shown
  FROM placed WHERE visit > 0 GROUP BY mid, visit
), steps AS (
  SELECT * FROM (VALUES (0, NULL, '%'), (1, 'good_detail', '%a%'), (2, 'cart', '%a%b%'), (3, 'trade', '%a%b%c%'), (4, 'payment', '%a%b%c%d%')) s(step, page_id, form)
)
SELECT dt, step, steps.page_id, count(*) FILTER (WHERE shown LIKE form) AS visits FROM visits, steps GROUP BY ALL
"""
