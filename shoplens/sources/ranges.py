"""Parallel reads of a source table split into key ranges.

A database table is read the way Spark's JDBC reader does it: the key range
``[lower, upper]`` is cut into ``num_splits`` strides and each stride becomes
one predicate, read by its own task.  The first stride also takes keys below
``lower`` and nulls, the last keys above ``upper``, so every row is read once
whatever the bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_range_predicates(column: str, lower: int, upper: int, num_splits: int) -> list[str]:
    """SQL predicates that split ``column`` into ``num_splits`` disjoint, covering ranges."""
    num_splits = max(1, min(num_splits, upper - lower + 1 if upper >= lower else 1))
    if num_splits == 1:
        return ["1 = 1"]
    stride = (upper - lower + 1) // num_splits
    bounds = [lower + i * stride for i in range(1, num_splits)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_by_id_ranges(source: DataFrame, column: str, num_splits: int) -> DataFrame:
    """Read ``source`` as ``num_splits`` key ranges side by side; each range is its own filtered scan.

    The bounds come from one ``min``/``max`` aggregate, which Parquet answers
    from footers.  Filters are pushed into each scan, so a table clustered by
    the key reads each row group once.
    """
    bounds = source.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return source
    parts = [source.where(p) for p in id_range_predicates(column, int(bounds["lo"]), int(bounds["hi"]), num_splits)]
    return reduce(DataFrame.unionAll, parts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table or ``(query) alias`` with its own column names and types.

    With ``partition_column`` the read is split into ``num_partitions`` key
    ranges read in parallel, as in :func:`id_range_predicates`.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=props,
    )
