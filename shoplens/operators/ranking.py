"""Ranks over large inputs without gathering a group into one task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def _materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's partitions: a reliable checkpoint when the cluster names a folder, else a persist.

    A persisted partition lost with its executor is recomputed from the same
    range-partitioned sort, which gives the same rows in the same order.
    """
    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` (which must be a total order) without a single-task window.

    Rows are range-partitioned on ``order`` (sampled boundaries, so one hot
    value range does not land in one task), sorted inside each partition, and
    numbered locally; a per-partition count, one row per partition, gives each
    partition its offset.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
    )
    fixed = _materialize(ranged)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per partition: a bounded, broadcastable side.
    out = fixed.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    rank = (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("bigint")
    return out.withColumn(rank_col, rank).drop("_pid", "_idx", "_off", "_first")


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    max_rank: Column,
    salt_cols: list[str],
    salt_buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows inside each group and keep ranks up to ``max_rank`` (a per-row column).

    Two passes keep a hot group from landing in one task: first the top
    ``max_rank`` of each (group, salt) slice, spread over ``salt_buckets``
    tasks, then the exact ranks over the survivors, at most ``salt_buckets *
    max_rank`` rows per group.  The global top ranks always survive the first
    pass, so the result is exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= max_rank)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = local.withColumn(rank_col, F.row_number().over(w2).cast("bigint")).where(F.col(rank_col) <= max_rank)
    return ranked.drop("_salt", "_r1")
