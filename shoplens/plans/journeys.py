"""From searches and product pages to orders: queries over the app log and the change topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import text_time_seconds
from shoplens.operators import activity as act
from shoplens.operators import products
from shoplens.operators.sweep import with_next_event
from shoplens.plans import activity, orders

DAY_MS = 86_400_000


def search_outcomes(spark: SparkSession, tables_dir: str, within_ms: int = DAY_MS) -> DataFrame:
    """Every keyword search made in the app, with its user's first order of the next 24 hours."""
    searches = act.keyword_searches(activity.parsed_log(spark, tables_dir, products=True))
    placed = orders.order_headers(spark, tables_dir).select(
        F.col("user_id").cast("string").alias("uid"), (text_time_seconds(F.col("create_time")) * 1000).alias("ts"), "id"
    )
    found = with_next_event(searches, placed, "uid", "ts", within_ms)
    return found.select(
        "log_partition", "log_offset", "mid", "uid", "ts", "keyword", F.col("next.id").alias("order_id"), (F.col("next.at") - F.col("ts")).alias("ms_to_order")
    )


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each product was displayed, viewed and sold on each day."""
    return products.product_funnel(activity.parsed_log(spark, tables_dir, products=True), orders.matched_pairs(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every pair of products is ordered together, against chance."""
    return products.bought_together(orders.order_lines(spark, tables_dir))


# DuckDB CTEs: messages of equal text once, at their least position.
_ONCE_SQL = """
, once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY log_partition, log_offset) AS copy FROM valid) WHERE copy = 1
)
"""

# DuckDB SQL: order lines within 600 s of their header, with the header's creation day.
_SOLD_LINES_SQL = orders.HEADERS_AND_LINES_SQL + """
SELECT ht.create_date, ht.id AS order_id, lt.sku_id, lt.sku_num, lt.split_total_amount
FROM lt JOIN ht ON lt.order_id = ht.id WHERE abs(lt.secs - ht.secs) <= 600
"""

# DuckDB SQL: keyword searches with the first order that followed within a day.
SEARCH_OUTCOMES_SQL = activity.VALID_PAGE_LOG_SQL + _ONCE_SQL + f"""
, searches AS (
  SELECT log_partition, log_offset, mid, uid, ts, json_extract_string(v, '$.page.item') AS keyword FROM once
  WHERE has_page AND json_extract_string(v, '$.page.item_type') = 'keyword'
    AND json_type(v, '$.page.item') = 'VARCHAR' AND json_extract_string(v, '$.page.item') <> ''
), placed AS (
  SELECT id, CAST(user_id AS VARCHAR) AS uid, CAST(1000 * epoch(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS at
  FROM ({orders.ORDER_HEADERS_SQL}) o
), followed AS (
  SELECT s.*, p.id AS order_id, p.at - s.ts AS ms_to_order,
         row_number() OVER (PARTITION BY log_partition, log_offset ORDER BY p.at, p.id) AS rn
  FROM searches s LEFT JOIN placed p ON p.uid = s.uid AND p.at BETWEEN s.ts AND s.ts + 86400000
)
SELECT log_partition, log_offset, mid, uid, ts, keyword, order_id, ms_to_order FROM followed WHERE rn = 1
"""

# DuckDB SQL: displays, views and sales per day and product.
PRODUCT_FUNNEL_SQL = activity.VALID_PAGE_LOG_SQL + _ONCE_SQL + f"""
, shown AS (
  SELECT dt, TRY_CAST(json_extract_string(d, '$.item') AS BIGINT) AS sku_id, 1 AS displays, 0 AS views
  FROM (SELECT dt, unnest(json_extract(v, '$.displays[*]')) AS d FROM once WHERE json_type(v, '$.displays') = 'ARRAY')
  WHERE json_extract_string(d, '$.item_type') = 'sku_id'
  UNION ALL
  SELECT dt, TRY_CAST(json_extract_string(v, '$.page.item') AS BIGINT), 0, 1 FROM once
  WHERE has_page AND json_extract_string(v, '$.page.item_type') = 'sku_id'
), sold AS (
  SELECT create_date AS dt, sku_id, count(DISTINCT order_id) AS orders, sum(coalesce(sku_num, 0)) AS units, sum(split_total_amount) AS amount
  FROM ({_SOLD_LINES_SQL}) l WHERE sku_id IS NOT NULL GROUP BY ALL
), seen AS (
  SELECT dt, sku_id, sum(displays) AS displays, sum(views) AS views FROM shown WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT dt, sku_id, coalesce(displays, 0) AS displays, coalesce(views, 0) AS views, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       coalesce(amount, 0) AS amount
FROM seen FULL JOIN sold USING (dt, sku_id)
"""

# DuckDB SQL: every pair of products bought together, with its lift.
PRODUCTS_BOUGHT_TOGETHER_SQL = orders.HEADERS_AND_LINES_SQL + """
, items AS (SELECT DISTINCT order_id, sku_id FROM lt WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
, sold AS (SELECT sku_id, count(*) AS n FROM items GROUP BY 1)
, pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders, x.n AS orders_a, y.n AS orders_b,
       orders * CAST((SELECT count(DISTINCT order_id) FROM items) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.sku_id = sku_a JOIN sold y ON y.sku_id = sku_b
"""
