"""Order operators: typed headers and lines, joins, enrichment and the wide row.

Headers and lines come from INSERT change rows of ``order_info`` and
``order_detail``.  A line matches its header when ``line.order_id =
header.id`` and their creation times, read as UTC, differ by at most the
join window (600 s by default), inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import age_years, split_create_date, split_create_hour, text_time_seconds
from shoplens.operators.cdc import as_bigint

MONEY = "decimal(16,2)"
HEADER_AMOUNTS = [
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "feight_fee_reduce",
]
LINE_AMOUNTS = ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
HEADER_COLUMNS = [
    "id",
    "province_id",
    "order_status",
    "user_id",
    *HEADER_AMOUNTS,
    "expire_time",
    "refundable_time",
    "create_time",
    "operate_time",
    "create_date",
    "create_hour",
]
LINE_COLUMNS = [
    "id",
    "order_id",
    "sku_id",
    "order_price",
    "sku_num",
    "sku_name",
    "create_time",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
]
WIDE_COLUMNS = [
    "detail_id",
    "order_id",
    "sku_id",
    "order_price",
    "sku_num",
    "sku_name",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
    "province_id",
    "order_status",
    "user_id",
    *HEADER_AMOUNTS,
    "expire_time",
    "refundable_time",
    "create_time",
    "operate_time",
    "create_date",
    "create_hour",
    "province_name",
    "province_area_code",
    "province_3166_2_code",
    "province_iso_code",
    "user_age",
    "user_gender",
]
JOIN_WINDOW_SECONDS = 600


def money(text: Column) -> Column:
    """A text amount as ``decimal(16,2)``; absent, null or unreadable amounts are 0."""
    return F.coalesce(text.try_cast(MONEY), F.lit(0).cast(MONEY))


def insert_rows(rows: DataFrame, table: str) -> DataFrame:
    """INSERT change rows of ``table`` with an integer ``id``."""
    picked = rows.where((F.col("table") == table) & (F.col("type") == "INSERT"))
    return picked.withColumn("_id", as_bigint(F.try_element_at("row", F.lit("id")))).where(F.col("_id").isNotNull())


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One change row per id: the one of the latest (kafka_time, partition, offset, pos), with the id's first arrival.

    A partial aggregate, so a re-sent message collapses map-side.
    """
    order = F.struct("kafka_time", "log_partition", "log_offset", "pos")
    return rows.groupBy("_id").agg(
        F.max_by("row", order).alias("row"), F.max("kafka_time").alias("kafka_time"), F.min("kafka_time").alias("first_arrival")
    ).withColumnRenamed("_id", "id")


POSITION_COLUMNS = ["kafka_time", "log_partition", "log_offset", "pos"]


def bind_headers(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed header columns from a row map, plus the creation date and hour split from its text.

    The columns named in ``keep`` are carried along.
    """
    r = F.col("row")

    def txt(name: str) -> Column:
        return F.try_element_at(r, F.lit(name))

    create_time = txt("create_time")
    return latest.select(
        "id",
        as_bigint(txt("province_id")).alias("province_id"),
        txt("order_status").alias("order_status"),
        as_bigint(txt("user_id")).alias("user_id"),
        *[money(txt(a)).alias(a) for a in HEADER_AMOUNTS],
        txt("expire_time").alias("expire_time"),
        txt("refundable_time").alias("refundable_time"),
        create_time.alias("create_time"),
        txt("operate_time").alias("operate_time"),
        split_create_date(create_time).alias("create_date"),
        split_create_hour(create_time).alias("create_hour"),
        *keep,
    )


def bind_lines(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed line columns from a row map; text is kept exactly.

    The columns named in ``keep`` are carried along.
    """
    r = F.col("row")

    def txt(name: str) -> Column:
        return F.try_element_at(r, F.lit(name))

    return latest.select(
        "id",
        as_bigint(txt("order_id")).alias("order_id"),
        as_bigint(txt("sku_id")).alias("sku_id"),
        money(txt("order_price")).alias("order_price"),
        as_bigint(txt("sku_num")).alias("sku_num"),
        txt("sku_name").alias("sku_name"),
        txt("create_time").alias("create_time"),
        *[money(txt(a)).alias(a) for a in LINE_AMOUNTS[1:]],
        *keep,
    )


def order_headers(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed header per order id, from the latest INSERT message of that id."""
    return bind_headers(latest_per_id(insert_rows(rows, "order_info")), keep)


def order_lines(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed line per line id, from the latest INSERT message of that id."""
    return bind_lines(latest_per_id(insert_rows(rows, "order_detail")), keep)


def _pair_columns(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    l = lines.select(
        *[F.col(c).alias(f"l_{c}") for c in lines.columns],
        text_time_seconds(F.col("create_time")).alias("l_secs"),
    )
    h = headers.select(
        *[F.col(c).alias(f"h_{c}") for c in headers.columns],
        text_time_seconds(F.col("create_time")).alias("h_secs"),
    )
    return l, h


def join_orders(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to headers on ``order_id = id`` with no time bound.

    Columns come prefixed ``l_`` and ``h_``; ``gap_seconds`` is line time minus
    header time (null if either is not a valid time).  Headers are unique per
    id, so the join never multiplies lines.
    """
    l, h = _pair_columns(lines, headers)
    joined = l.join(h, l["l_order_id"] == h["h_id"], how)
    return joined.withColumn("gap_seconds", (F.col("l_secs") - F.col("h_secs")).cast("bigint"))


def within_window(window_seconds: int = JOIN_WINDOW_SECONDS) -> Column:
    """True for a pair whose times differ by at most ``window_seconds``, inclusive."""
    return F.abs(F.col("gap_seconds")) <= window_seconds


def match_states(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Full outer join labelled ``matched``, ``line_only`` and ``header_only``."""
    joined = join_orders(lines, headers, "full_outer")
    state = (
        F.when(F.col("l_id").isNull(), F.lit("header_only"))
        .when(F.col("h_id").isNull(), F.lit("line_only"))
        .otherwise(F.lit("matched"))
    )
    return joined.select(
        F.when(F.col("l_id").isNull(), F.col("h_id")).otherwise(F.col("l_order_id")).alias("order_id"),
        F.col("l_id").alias("detail_id"),
        state.alias("match_state"),
    )


def unmatched_lines(lines: DataFrame, headers: DataFrame, window_seconds: int = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Lines that find no header within the window, with the reason."""
    joined = join_orders(lines, headers, "left")
    reason = (
        F.when(F.col("h_id").isNull(), F.lit("no_header"))
        .when(F.col("l_secs").isNull() | F.col("h_secs").isNull(), F.lit("bad_time"))
        .when(~within_window(window_seconds), F.lit("outside_window"))
    )
    out = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(
        F.col("l_id").alias("detail_id"),
        F.col("l_order_id").alias("order_id"),
        "reason",
        F.when(F.col("reason") == "outside_window", F.col("gap_seconds")).alias("gap_seconds"),
    )


def project_wide(pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Merge a matched header and line into the wide-row columns (plus any ``extra`` pair columns).

    The line's id is ``detail_id``; ``create_time`` is the line's while
    ``create_date`` and ``create_hour`` are the header's.
    """
    return pairs.select(
        F.col("l_id").alias("detail_id"),
        F.col("h_id").alias("order_id"),
        F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("order_price"),
        F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"),
        *[F.col(f"l_{a}").alias(a) for a in LINE_AMOUNTS[1:]],
        F.col("h_province_id").alias("province_id"),
        F.col("h_order_status").alias("order_status"),
        F.col("h_user_id").alias("user_id"),
        *[F.col(f"h_{a}").alias(a) for a in HEADER_AMOUNTS],
        F.col("h_expire_time").alias("expire_time"),
        F.col("h_refundable_time").alias("refundable_time"),
        F.col("l_create_time").alias("create_time"),
        F.col("h_operate_time").alias("operate_time"),
        F.col("h_create_date").alias("create_date"),
        F.col("h_create_hour").alias("create_hour"),
        *(extra or []),
    )


def user_attributes(users: DataFrame, as_of: str) -> DataFrame:
    """``(user_key, user_age, user_gender)`` from current user rows; age in 365-day years at ``as_of``."""
    return users.select(
        F.col("id").alias("user_key"),
        age_years(F.col("birthday"), as_of).alias("user_age"),
        F.col("gender").alias("user_gender"),
    )


def province_attributes(provinces: DataFrame) -> DataFrame:
    """``(province_key, province_name, ...codes)`` from current province rows."""
    return provinces.select(
        F.col("id").alias("province_key"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
    )


def enrich_user(df: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Left join on ``user_id``: unknown users keep the row with null attributes.

    No broadcast hint: users are the large dimension.  With adaptive execution
    Spark still broadcasts it when its measured size is small.
    """
    attrs = user_attributes(users, as_of)
    return df.join(attrs, df["user_id"] == attrs["user_key"], "left").drop("user_key")


def enrich_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Left join on ``province_id``; unknown provinces keep the row with null attributes."""
    attrs = province_attributes(provinces)
    return df.join(attrs, df["province_id"] == attrs["province_key"], "left").drop("province_key")


def wide_rows(pairs: DataFrame, users: DataFrame, provinces: DataFrame, as_of: str) -> DataFrame:
    """Matched pairs projected, enriched with user and province, in wide-row column order."""
    wide = enrich_province(enrich_user(project_wide(pairs), users, as_of), provinces)
    return wide.select(*WIDE_COLUMNS)


def status_progress(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Per creation day and status: orders that reached it, and the mean time from their creation.

    An order reaches a status at its earliest commit with it, so repeated and
    late messages change nothing.
    """
    changes = rows.where((F.col("table") == "order_info") & F.col("type").isin("INSERT", "UPDATE") & F.col("es").isNotNull())
    reached = (
        changes.select(as_bigint(F.try_element_at("row", F.lit("id"))).alias("id"), F.try_element_at("row", F.lit("order_status")).alias("order_status"), "es")
        .where("id IS NOT NULL AND order_status != ''").groupBy("id", "order_status").agg(F.min("es").alias("es"))
    )
    created = headers.select("id", "create_date", text_time_seconds(F.col("create_time")).alias("created")).where("created IS NOT NULL")
    return reached.join(created, "id").groupBy("create_date", "order_status").agg(
        F.count("*").alias("orders"), (F.avg(F.col("es") - F.col("created") * 1000) / 1000).alias("avg_seconds")
    )
