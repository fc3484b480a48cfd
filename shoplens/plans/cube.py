"""The sales cube and the charts read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cube as ops
from shoplens.plans.orders import DEFAULT_DAY, WIDE_CTE_SQL, order_wide_build
from shoplens.session import scratch_dir
from shoplens.sinks.tables import stored_by_day


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's sales for every mix of hour, age band, gender and province, stored by day."""
    return stored_by_day(ops.sales_cube(order_wide_build(spark, tables_dir)), scratch_dir(spark, "sales-cube"), "create_date")


def day_sales_charts(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY) -> DataFrame:
    """A day's sales by age and gender without a keyword, read from the day's stored sums."""
    return ops.day_charts(sales_cube(spark, tables_dir), date)


# DuckDB SQL: lines, orders, buyers and amount for every mix of attributes.
SALES_CUBE_SQL = WIDE_CTE_SQL + """
, named AS (
  SELECT *, coalesce(create_hour, 'unknown') AS hour, coalesce(CAST(province_id AS VARCHAR), 'unknown') AS province,
         CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_to_29' WHEN user_age >= 30 THEN '30_plus' ELSE 'unknown' END AS age_band,
         CASE WHEN user_gender = 'M' THEN 'male' WHEN user_gender IS NOT NULL THEN 'female' ELSE 'unknown' END AS gender
  FROM wide
)
SELECT create_date, coalesce(hour, 'all') AS hour, coalesce(age_band, 'all') AS age_band, coalesce(gender, 'all') AS gender,
       coalesce(province, 'all') AS province, count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       sum(split_total_amount) AS amount
FROM named GROUP BY create_date, CUBE(hour, age_band, gender, province)
"""
