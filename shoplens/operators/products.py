"""Products: how often they are shown, viewed and sold, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cdc import as_bigint
from shoplens.operators.orders import MONEY

COUNTS = ["displays", "views", "orders", "units"]


def product_interest(parsed: DataFrame) -> DataFrame:
    """``dt, sku_id, displays, views`` from a log parsed with ``products``; messages of equal text count once."""
    def product(item_type, item, viewed: bool):
        return F.when(item_type == "sku_id", F.struct(as_bigint(item).alias("sku_id"), F.lit(viewed).alias("viewed")))

    shown = F.transform(F.coalesce("displays", F.array()), lambda d: product(d["item_type"], d["item"], False))
    page = F.array(F.when(F.col("has_page"), product(F.col("item_type"), F.col("item"), True)))
    products = F.filter(F.concat(shown, page), lambda p: p["sku_id"].isNotNull())
    messages = parsed.where("reject_reason IS NULL").select(F.sha2("value", 256).alias("text_digest"), "dt", products.alias("products"))
    each = messages.where("size(products) > 0").distinct().select("dt", F.inline("products"))
    return each.groupBy("dt", "sku_id").agg(F.count_if(~F.col("viewed")).alias("displays"), F.count_if("viewed").alias("views"))


def product_sales(pairs: DataFrame) -> DataFrame:
    """``dt, sku_id, orders, units, amount`` of matched header-line pairs, by the header's creation day."""
    lines = pairs.where("l_sku_id IS NOT NULL").select(
        F.col("h_create_date").alias("dt"), F.col("l_sku_id").alias("sku_id"), F.col("h_id").alias("order_id"),
        F.coalesce("l_sku_num", F.lit(0)).alias("units"), F.col("l_split_total_amount").alias("amount"),
    )
    # Summed per order first, so that the distinct count costs no second pass over the lines.
    per_order = lines.groupBy("dt", "sku_id", "order_id").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    return per_order.groupBy("dt", "sku_id").agg(F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("amount").cast(MONEY).alias("amount"))


def product_funnel(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Displays, views, orders, units and amount per day and product; what a product lacks on a day is 0."""
    both = product_interest(parsed).unionByName(product_sales(pairs), allowMissingColumns=True)
    sums = both.groupBy("dt", "sku_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*COUNTS, "amount"]])
    return sums.withColumn("amount", F.col("amount").cast(MONEY))


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that some order holds: orders with both and with each, and the lift over chance.

    ``lines`` has ``order_id, sku_id``; a product counts once per order.  Pairs
    come from a join on the order, whose largest orders adaptive execution
    splits over tasks, and are counted before they are shuffled.
    """
    items = lines.where("order_id IS NOT NULL AND sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    a, b = (items.select("order_id", F.col("sku_id").alias(f"sku_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    sold = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    for x in "ab":
        pairs = pairs.join(sold.select(F.col("sku_id").alias(f"sku_{x}"), F.col("n").alias(f"orders_{x}")), f"sku_{x}")
    n = items.agg(F.countDistinct("order_id").cast("double")).scalar()
    lift = F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
