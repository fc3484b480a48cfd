"""Batch reads of table snapshots and topic dumps stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A topic message as dumped from the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Session setting: tasks that parse a topic dump; unset, they follow the splits of its files.
PARSE_TASKS = "spark.shoplens.parseTasks"


def read_messages(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Read a topic dump (``log_offset, log_partition, kafka_time, value``) as a batch.

    A dump in one large row group is parsed by one task; :data:`PARSE_TASKS`
    deals such messages out first.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, topic))
    tasks = spark.conf.get(PARSE_TASKS, None)
    return messages.repartition(int(tasks)) if tasks else messages
