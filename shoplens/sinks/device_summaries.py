"""Small stored summaries of each day's active devices, from which any range of days is counted.

A day's summary is a theta sketch of its device ids.  Sketches of several days
unite and intersect without the log, and a visit that is added twice changes
nothing, so batches may be replayed and late visits added at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.merged import MergedTable

#: Power of two of the ids a sketch keeps: 128 KB a day at most, with a standard error of 0.8 %; fewer ids are counted exactly.
LOG_IDS = 14
WEEK, MONTH = 7, 28
SCHEMA = T.StructType([T.StructField("day", T.IntegerType()), T.StructField("devices", T.BinaryType())])


def summary_table(path: str) -> MergedTable:
    """One row per day, counted from 1970-01-01."""
    return MergedTable(path, SCHEMA, ("day",), ("day",), ())


def day_summaries(entries: DataFrame, *by: str) -> DataFrame:
    """``day, devices`` of entry pages (``mid, ts``), apart for each value of the columns ``by``."""
    day = F.floor(F.col("ts") / 86_400_000).cast("int").alias("day")
    return entries.groupBy(day, *by).agg(F.theta_sketch_agg("mid", LOG_IDS).alias("devices"))


def add_summaries(new: DataFrame, path: str) -> None:
    """Unite new summaries with those stored for the same days; other days are neither read nor written."""
    table = summary_table(path)
    stored = table.read(new.sparkSession, only=new.select("day")).withColumnRenamed("devices", "stored")
    united = F.coalesce(F.theta_union("devices", "stored", LOG_IDS), "devices")
    table.upsert(new.join(stored, "day", "left").select("day", united.alias("devices")))


def rolling_devices(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """Per day with active devices: distinct devices of the week and the month that end with it, and those of both this week and the one before.

    With ``days`` only these days are answered, from the summaries of their months.
    """
    stored = summary_table(path).read(spark)
    spread = stored.select("devices", F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("ago"), "day").withColumn("day", F.col("day") + F.col("ago"))
    if days is not None:
        spread = spread.where(F.date_from_unix_date("day").cast("string").isin(days))

    def united(condition):
        return F.theta_union_agg(F.when(condition, F.col("devices")), LOG_IDS)

    ago = F.col("ago")
    sums = spread.groupBy("day").agg(
        F.min("ago").alias("latest"), united(ago < WEEK).alias("week"), united(ago < MONTH).alias("month"), united(ago.between(WEEK, 2 * WEEK - 1)).alias("before")
    )
    both = {"week": F.col("week"), "month": F.col("month"), "returning": F.theta_intersection("week", "before")}
    return sums.where("latest = 0").select(
        F.date_from_unix_date("day").cast("string").alias("dt"), *[F.coalesce(F.theta_sketch_estimate(s), F.lit(0)).cast("double").alias(n) for n, s in both.items()]
    )
