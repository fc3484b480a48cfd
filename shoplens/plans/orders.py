"""Order queries: typed facts, header-line joins, enrichment and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import orders as ops
from shoplens.operators.cdc import as_bigint
from shoplens.plans import cdc as cdc_plans
from shoplens.session import scratch_dir
from shoplens.sinks.tables import stored_by_day

DEFAULT_DAY = "2024-03-05"
# The moment ages are measured at.
DEFAULT_AS_OF = "2024-03-15 00:00:00"


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed header per order id from the INSERT facts."""
    return ops.order_headers(cdc_plans.change_rows(spark, tables_dir, tables=["order_info"]))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed line per line id from the INSERT facts."""
    return ops.order_lines(cdc_plans.change_rows(spark, tables_dir, tables=["order_detail"]))


def _headers_and_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return order_lines(spark, tables_dir), order_headers(spark, tables_dir)


def order_join_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line joined to its header, whatever the time between them."""
    lines, headers = _headers_and_lines(spark, tables_dir)
    j = ops.join_orders(lines, headers)
    return j.select(
        F.col("l_id").alias("detail_id"),
        F.col("h_id").alias("order_id"),
        F.col("h_user_id").alias("user_id"),
        F.col("h_create_time").alias("header_time"),
        F.col("l_create_time").alias("line_time"),
        "gap_seconds",
    )


def order_match_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and headers labelled matched, line-only or header-only."""
    lines, headers = _headers_and_lines(spark, tables_dir)
    return ops.match_states(lines, headers)


def matched_pairs(spark: SparkSession, tables_dir: str, window_seconds: int = ops.JOIN_WINDOW_SECONDS) -> DataFrame:
    """Header-line pairs whose times lie within the join window."""
    lines, headers = _headers_and_lines(spark, tables_dir)
    return ops.join_orders(lines, headers).where(ops.within_window(window_seconds))


def order_pairs_within_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paired with their header within 600 s, with the time gap."""
    return matched_pairs(spark, tables_dir).select(
        F.col("l_id").alias("detail_id"), F.col("h_id").alias("order_id"), "gap_seconds"
    )


def unmatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that never reach the wide table, with the reason."""
    lines, headers = _headers_and_lines(spark, tables_dir)
    return ops.unmatched_lines(lines, headers)


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user dimension rows."""
    return cdc_plans.dim_user_current(spark, tables_dir)


def current_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current province dimension rows."""
    return cdc_plans.dim_province_current(spark, tables_dir)


def order_enrich_user(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every header with its buyer's age and gender."""
    headers = order_headers(spark, tables_dir).select("id", "user_id")
    return ops.enrich_user(headers, current_users(spark, tables_dir), as_of)


def order_enrich_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header with its province's name and codes."""
    headers = order_headers(spark, tables_dir).select("id", "province_id")
    return ops.enrich_province(headers, current_provinces(spark, tables_dir))


def user_age(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every current user's age in 365-day years at ``as_of``."""
    from shoplens.functions.time import age_years

    users = current_users(spark, tables_dir)
    return users.select("id", "birthday", age_years(F.col("birthday"), as_of).alias("user_age"))


def user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user rows of the users that order headers name."""
    keys = order_headers(spark, tables_dir).select(F.col("user_id").alias("id")).where(F.col("id").isNotNull())
    return current_users(spark, tables_dir).join(keys, "id", "left_semi")


def order_wide_build(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The wide order-line table: pairs within 600 s, enriched with user and province."""
    pairs = matched_pairs(spark, tables_dir)
    return ops.wide_rows(pairs, current_users(spark, tables_dir), current_provinces(spark, tables_dir), as_of)


def order_wide_day(spark: SparkSession, tables_dir: str, date: str = DEFAULT_DAY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One day's rows of the wide table, by the header's creation date."""
    return order_wide_build(spark, tables_dir, as_of).where(F.col("create_date") == date)


def order_status_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's orders reached each status, and how long after their creation."""
    rows = cdc_plans.change_rows(spark, tables_dir, tables=["order_info"])
    return ops.status_progress(order_headers(spark, tables_dir), rows)


def stored_wide(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The wide table, written by creation day and read back."""
    return stored_by_day(order_wide_build(spark, tables_dir, as_of), scratch_dir(spark, "order-wide"), "create_date")


def order_wide_dim_gaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Wide lines whose user or province is not in the current dimensions."""
    wide = order_wide_build(spark, tables_dir, as_of).select("detail_id", "order_id", "user_id", "province_id")
    users = current_users(spark, tables_dir).select(F.col("id").alias("_u"), F.lit(True).alias("_uf"))
    provs = current_provinces(spark, tables_dir).select(F.col("id").alias("_p"), F.lit(True).alias("_pf"))
    flagged = wide.join(users, wide["user_id"] == users["_u"], "left").join(
        provs, wide["province_id"] == provs["_p"], "left"
    )
    out = flagged.select(
        "detail_id", "order_id", "user_id", "province_id",
        F.col("_uf").isNull().alias("missing_user"), F.col("_pf").isNull().alias("missing_province"),
    )
    return out.where(F.col("missing_user") | F.col("missing_province"))


def _latest_insert_sql(table: str, name: str) -> str:
    return f"""
, {name}_rows AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(elem, '$.id'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) END AS rid
  FROM change_rows WHERE tbl = '{table}' AND typ = 'INSERT'
), {name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY kafka_time DESC, log_partition DESC,
                                 log_offset DESC, pos DESC) AS rn
    FROM {name}_rows WHERE rid IS NOT NULL
  ) WHERE rn = 1
)
"""


def _int_sql(field: str) -> str:
    x = f"json_extract_string(elem, '$.{field}')"
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _money_sql(field: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string(elem, '$.{field}') AS DECIMAL(16,2)), 0)"


# DuckDB SQL over ``db_changes``: one typed header per order id.
ORDER_HEADERS_SQL = cdc_plans.CHANGE_ROWS_SQL + _latest_insert_sql("order_info", "h") + f"""
SELECT rid AS id, {_int_sql('province_id')} AS province_id,
       json_extract_string(elem, '$.order_status') AS order_status, {_int_sql('user_id')} AS user_id,
       {', '.join(f"{_money_sql(a)} AS {a}" for a in ops.HEADER_AMOUNTS)},
       json_extract_string(elem, '$.expire_time') AS expire_time,
       json_extract_string(elem, '$.refundable_time') AS refundable_time,
       json_extract_string(elem, '$.create_time') AS create_time,
       json_extract_string(elem, '$.operate_time') AS operate_time,
       split_part(json_extract_string(elem, '$.create_time'), ' ', 1) AS create_date,
       substr(split_part(json_extract_string(elem, '$.create_time'), ' ', 2), 1, 2) AS create_hour
FROM h
"""

# DuckDB SQL over ``db_changes``: lines paired with their header within 600 s.
ORDER_PAIRS_WITHIN_WINDOW_SQL = (
    cdc_plans.CHANGE_ROWS_SQL
    + _latest_insert_sql("order_info", "h")
    + _latest_insert_sql("order_detail", "l")
    + f"""
, lt AS (SELECT rid AS detail_id, {_int_sql('order_id')} AS order_id,
                epoch(try_strptime(json_extract_string(elem, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS secs FROM l)
, ht AS (SELECT rid AS id,
                epoch(try_strptime(json_extract_string(elem, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS secs FROM h)
SELECT detail_id, order_id, CAST(lt.secs - ht.secs AS BIGINT) AS gap_seconds
FROM lt JOIN ht ON lt.order_id = ht.id
WHERE abs(lt.secs - ht.secs) <= 600
"""
)


def order_status_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every order from its INSERT, UPDATE and DELETE facts, in commit order.

    One row per order id: the status of its latest fact (by es, partition,
    offset, position), that fact's operation, the number of facts, and whether
    the order was deleted.  Busy accounts do not matter: the latest fact is
    picked with a partial aggregate per order id.
    """
    from shoplens.operators.cdc import FACT_OPS

    rows = cdc_plans.change_rows(spark, tables_dir, distinct=True, tables=["order_info"])
    facts = rows.where((F.col("table") == "order_info") & F.col("type").isin(list(FACT_OPS)))
    facts = facts.withColumn("id", as_bigint(F.try_element_at("row", F.lit("id")))).where(F.col("id").isNotNull())
    order = F.struct("es", "log_partition", "log_offset", "pos")
    latest = facts.groupBy("id").agg(
        F.max_by(F.struct(F.try_element_at("row", F.lit("order_status")).alias("status"), F.col("type").alias("op")),
                 order).alias("w"),
        F.count(F.lit(1)).alias("changes"),
    )
    return latest.select(
        "id", F.col("w.status").alias("order_status"), F.col("w.op").alias("last_op"), "changes",
        (F.col("w.op") == "DELETE").alias("deleted"),
    )


def order_wide_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the wide table per creation day and hour: lines, orders and amount."""
    wide = order_wide_build(spark, tables_dir)
    return wide.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.coalesce("split_total_amount", F.lit(0).cast(ops.MONEY))).cast("decimal(18,2)").alias("amount"),
    )


# DuckDB SQL over ``db_changes``: the current status of every order.
ORDER_STATUS_CURRENT_SQL = cdc_plans.CHANGE_ROWS_SQL + """
, f AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(elem, '$.id'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) END AS rid
  FROM change_rows WHERE tbl = 'order_info' AND typ IN ('INSERT', 'UPDATE', 'DELETE')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY es DESC NULLS LAST, log_partition DESC,
                               log_offset DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY rid) AS changes
  FROM f WHERE rid IS NOT NULL
)
SELECT rid AS id, json_extract_string(elem, '$.order_status') AS order_status, typ AS last_op, changes,
       typ = 'DELETE' AS deleted
FROM r WHERE rn = 1
"""


# DuckDB SQL over ``db_changes``: latest typed headers ``ht`` and lines ``lt`` with their times in seconds.
HEADERS_AND_LINES_SQL = (
    cdc_plans.CHANGE_ROWS_SQL
    + _latest_insert_sql("order_info", "h")
    + _latest_insert_sql("order_detail", "l")
    + f"""
, lt AS (SELECT rid AS id, {_int_sql('order_id')} AS order_id, {_int_sql('sku_id')} AS sku_id,
                {_money_sql('order_price')} AS order_price, {_int_sql('sku_num')} AS sku_num,
                json_extract_string(elem, '$.sku_name') AS sku_name,
                json_extract_string(elem, '$.create_time') AS create_time,
                {', '.join(f"{_money_sql(a)} AS {a}" for a in ops.LINE_AMOUNTS[1:])},
                epoch(try_strptime(json_extract_string(elem, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS secs
         FROM l)
, ht AS (SELECT rid AS id, {_int_sql('province_id')} AS province_id,
                json_extract_string(elem, '$.order_status') AS order_status, {_int_sql('user_id')} AS user_id,
                {', '.join(f"{_money_sql(a)} AS {a}" for a in ops.HEADER_AMOUNTS)},
                json_extract_string(elem, '$.expire_time') AS expire_time,
                json_extract_string(elem, '$.refundable_time') AS refundable_time,
                json_extract_string(elem, '$.create_time') AS create_time,
                json_extract_string(elem, '$.operate_time') AS operate_time,
                split_part(json_extract_string(elem, '$.create_time'), ' ', 1) AS create_date,
                substr(split_part(json_extract_string(elem, '$.create_time'), ' ', 2), 1, 2) AS create_hour,
                epoch(try_strptime(json_extract_string(elem, '$.create_time'), '%Y-%m-%d %H:%M:%S')) AS secs
         FROM h)
"""
)

# DuckDB SQL: one typed line per line id.
ORDER_LINES_SQL = HEADERS_AND_LINES_SQL + """
SELECT id, order_id, sku_id, order_price, sku_num, sku_name, create_time, split_total_amount,
       split_activity_amount, split_coupon_amount
FROM lt
"""

# DuckDB SQL: every line with its header, whatever the gap.
ORDER_JOIN_BACKFILL_SQL = HEADERS_AND_LINES_SQL + """
SELECT lt.id AS detail_id, ht.id AS order_id, ht.user_id, ht.create_time AS header_time,
       lt.create_time AS line_time, CAST(lt.secs - ht.secs AS BIGINT) AS gap_seconds
FROM lt JOIN ht ON lt.order_id = ht.id
"""

# DuckDB SQL: lines that find no header within 600 s, with the reason.
UNMATCHED_LINES_SQL = HEADERS_AND_LINES_SQL + """
SELECT detail_id, order_id, reason, CASE WHEN reason = 'outside_window' THEN gap END AS gap_seconds FROM (
  SELECT lt.id AS detail_id, lt.order_id, CAST(lt.secs - ht.secs AS BIGINT) AS gap,
         CASE WHEN ht.id IS NULL THEN 'no_header'
              WHEN lt.secs IS NULL OR ht.secs IS NULL THEN 'bad_time'
              WHEN abs(lt.secs - ht.secs) > 600 THEN 'outside_window' END AS reason
  FROM lt LEFT JOIN ht ON lt.order_id = ht.id
) WHERE reason IS NOT NULL
"""

# DuckDB SQL: lines and headers labelled matched, line-only or header-only.
ORDER_MATCH_STATES_SQL = HEADERS_AND_LINES_SQL + """
SELECT lt.order_id, lt.id AS detail_id, CASE WHEN ht.id IS NULL THEN 'line_only' ELSE 'matched' END AS match_state
FROM lt LEFT JOIN ht ON lt.order_id = ht.id
UNION ALL
SELECT ht.id, NULL, 'header_only' FROM ht WHERE NOT EXISTS (SELECT 1 FROM lt WHERE lt.order_id = ht.id)
"""


def _age_sql(birthday: str) -> str:
    as_of_ms = f"epoch_ms(TIMESTAMP '{DEFAULT_AS_OF}')"
    return (f"CASE WHEN regexp_full_match({birthday}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({birthday}, '%Y-%m-%d') IS NOT NULL THEN CAST(trunc(({as_of_ms} - "
            f"epoch_ms(CAST(try_strptime({birthday}, '%Y-%m-%d') AS TIMESTAMP))) / 31536000000.0) AS INTEGER) END")


# DuckDB SQL: every current user's age in 365-day years.
USER_AGE_SQL = cdc_plans.CHANGE_ROWS_SQL + cdc_plans.USER_DIM_SQL + f"""
SELECT id, birthday, {_age_sql('birthday')} AS user_age FROM usr
"""

# DuckDB SQL: every header with its buyer's age and gender.
ORDER_ENRICH_USER_SQL = HEADERS_AND_LINES_SQL + cdc_plans.USER_DIM_SQL + f"""
SELECT ht.id, ht.user_id, {_age_sql('usr.birthday')} AS user_age, usr.gender AS user_gender
FROM ht LEFT JOIN usr ON ht.user_id = usr.id
"""

# DuckDB SQL: every header with its province's name and codes.
ORDER_ENRICH_PROVINCE_SQL = HEADERS_AND_LINES_SQL + cdc_plans.PROVINCE_DIM_SQL + """
SELECT ht.id, ht.province_id, prov.name AS province_name, prov.area_code AS province_area_code,
       prov.iso_code AS province_iso_code, prov.iso_3166_2 AS province_3166_2_code
FROM ht LEFT JOIN prov ON ht.province_id = prov.id
"""

# DuckDB CTEs ending in ``wide``, the wide order-line table.
WIDE_CTE_SQL = HEADERS_AND_LINES_SQL + cdc_plans.USER_DIM_SQL + cdc_plans.PROVINCE_DIM_SQL + f"""
, wide AS (
SELECT lt.id AS detail_id, ht.id AS order_id, lt.sku_id, lt.order_price, lt.sku_num, lt.sku_name,
       lt.split_total_amount, lt.split_activity_amount, lt.split_coupon_amount,
       ht.province_id, ht.order_status, ht.user_id,
       {', '.join(f"ht.{a}" for a in ops.HEADER_AMOUNTS)},
       ht.expire_time, ht.refundable_time, lt.create_time, ht.operate_time, ht.create_date, ht.create_hour,
       prov.name AS province_name, prov.area_code AS province_area_code,
       prov.iso_3166_2 AS province_3166_2_code, prov.iso_code AS province_iso_code,
       {_age_sql('usr.birthday')} AS user_age, usr.gender AS user_gender
FROM lt JOIN ht ON lt.order_id = ht.id AND abs(lt.secs - ht.secs) <= 600
LEFT JOIN usr ON ht.user_id = usr.id
LEFT JOIN prov ON ht.province_id = prov.id
)
"""

# DuckDB SQL: the wide order-line table.
ORDER_WIDE_BUILD_SQL = WIDE_CTE_SQL + "SELECT * FROM wide"


# DuckDB SQL: one day of the wide table.
ORDER_WIDE_DAY_SQL = WIDE_CTE_SQL + f"SELECT * FROM wide WHERE create_date = '{DEFAULT_DAY}'"

# DuckDB SQL: wide lines whose user or province is unknown.
ORDER_WIDE_DIM_GAPS_SQL = WIDE_CTE_SQL + """
SELECT * FROM (
  SELECT detail_id, order_id, user_id, province_id,
         user_id IS NULL OR user_id NOT IN (SELECT id FROM usr) AS missing_user,
         province_id IS NULL OR province_id NOT IN (SELECT id FROM prov) AS missing_province
  FROM wide
) WHERE missing_user OR missing_province
"""
