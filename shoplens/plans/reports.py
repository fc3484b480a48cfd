"""Reports that put the app's traffic next to the shop's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import orders as ops
from shoplens.plans import activity, cdc, orders
from shoplens.session import scratch_dir
from shoplens.sinks.tables import stored_by_day


def shop_days(devices: DataFrame, wide: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Devices, users, orders, buyers and sales per day of a device table and a wide order-line table.

    With ``days`` only their partitions of the two tables are read.
    """
    wide = wide.withColumnRenamed("create_date", "dt")
    if days is not None:
        devices, wide = devices.where(F.col("dt").isin(days)), wide.where(F.col("dt").isin(days))
    users = devices.where("uid != ''").select("dt", "uid").distinct()
    buyers = wide.where("user_id IS NOT NULL").select("dt", F.col("user_id").cast("string").alias("uid")).distinct()
    parts = [
        devices.groupBy("dt").agg(F.count("*").alias("devices")),
        users.groupBy("dt").agg(F.count("*").alias("users")),
        wide.groupBy("dt").agg(F.countDistinct("order_id").alias("orders"), F.sum("split_total_amount").alias("amount")),
        buyers.groupBy("dt").agg(F.count("*").alias("buyers")),
        buyers.join(users, ["dt", "uid"], "left_semi").groupBy("dt").agg(F.count("*").alias("active_buyers")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.join(part, "dt", "full")
    counts = ["devices", "users", "orders", "buyers", "active_buyers"]
    return together.where("dt IS NOT NULL").select(
        "dt", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("amount", F.lit(0)).cast("decimal(16,2)").alias("amount")
    )


def daily_shop_report(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Each day's traffic next to its sales, with the buyers who were also active in the app."""
    devices = stored_by_day(activity.daily_active_devices(spark, tables_dir), scratch_dir(spark, "devices"), "dt")
    return shop_days(devices, orders.stored_wide(spark, tables_dir), days)


def report_revisions(devices: DataFrame, lines: DataFrame) -> DataFrame:
    """What was known of each day's devices and sales by the end of each later day on which some became known.

    ``devices`` (``dt, known_at``) has a row per active device, ``lines``
    (``dt, known_at, amount``) one per order line.  They are summed per pair of
    days first, so the running totals cover a few rows a day.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    events = devices.select("dt", "known_at", one.alias("devices"), none.alias("lines"), F.lit(0).cast("decimal(16,2)").alias("amount")).unionByName(
        lines.select("dt", "known_at", none.alias("devices"), one.alias("lines"), "amount")
    )
    totals = ["devices", "lines", "amount"]
    per_day = events.where("dt IS NOT NULL").groupBy("dt", F.to_date("known_at").cast("string").alias("known_dt")).agg(*[F.sum(c).alias(c) for c in totals])
    so_far = Window.partitionBy("dt").orderBy("known_dt")
    sums = [F.sum(c).over(so_far).alias(c) for c in totals[:2]]
    return per_day.select("dt", "known_dt", *sums, F.sum("amount").over(so_far).cast("decimal(16,2)").alias("amount"))


def daily_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's traffic and sales still changed as late messages arrived, to tell when its report is final."""
    devices = activity.entries(spark, tables_dir, distinct=False).groupBy("dt", "mid").agg(F.min("kafka_time").alias("known_at"))
    headers = ops.order_headers(cdc.change_rows(spark, tables_dir, tables=["order_info"]), keep=["first_arrival"])
    lines = ops.order_lines(cdc.change_rows(spark, tables_dir, tables=["order_detail"]), keep=["first_arrival"])
    sold = ops.join_orders(lines, headers).where(ops.within_window()).select(
        F.col("h_create_date").alias("dt"), F.greatest("l_first_arrival", "h_first_arrival").alias("known_at"), F.col("l_split_total_amount").alias("amount")
    )
    return report_revisions(devices, sold)


# DuckDB SQL: what was known of each day by the end of each later day.
DAILY_REPORT_REVISIONS_SQL = activity.VALID_PAGE_LOG_SQL + f"""
, sold AS (
  {orders.HEADERS_AND_LINES_SQL}
  , first_rows AS (
    SELECT tbl, TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) AS id, min(kafka_time) AS known_at
    FROM change_rows WHERE typ = 'INSERT' AND tbl IN ('order_info', 'order_detail') GROUP BY 1, 2
  )
  SELECT ht.create_date AS dt, greatest(a.known_at, b.known_at) AS known_at, lt.split_total_amount AS amount
  FROM lt JOIN ht ON lt.order_id = ht.id
  JOIN first_rows a ON a.tbl = 'order_detail' AND a.id = lt.id JOIN first_rows b ON b.tbl = 'order_info' AND b.id = ht.id
  WHERE abs(lt.secs - ht.secs) <= 600
), known AS (
  SELECT dt, min(kafka_time) AS known_at, 1 AS devices, 0 AS lines, 0 AS amount FROM entries GROUP BY dt, mid
  UNION ALL SELECT dt, known_at, 0, 1, amount FROM sold
), days AS (SELECT DISTINCT dt, CAST(CAST(known_at AS DATE) AS VARCHAR) AS known_dt FROM known)
SELECT d.dt, d.known_dt, CAST(sum(devices) AS BIGINT) AS devices, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(amount) AS DECIMAL(16,2)) AS amount
FROM days d JOIN known k ON k.dt = d.dt AND CAST(CAST(k.known_at AS DATE) AS VARCHAR) <= d.known_dt GROUP BY 1, 2
"""
