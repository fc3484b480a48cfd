"""The daily active device job: app log topic -> table keyed by (dt, mid), partitioned by dt.

Each micro-batch is parsed with an explicit schema, invalid messages are set
aside with their reason, and the batch's first-visit candidates are upserted:
a (dt, mid) already present keeps the row with the lesser (ts, partition,
offset).  The table itself is the dedup state, so late visits are merged
exactly and replays change nothing.  Entry pages per micro-batch are
reported as the observed metric ``page_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.keys import key_bucket
from shoplens.operators import activity as act
from shoplens.sinks.device_summaries import add_summaries, day_summaries
from shoplens.sinks.tables import read_or_empty, upsert_by_key, write_batch_partition
from shoplens.streaming.common import BatchHook, start_batches

# Sub-partitions per day: a batch rewrites only the (dt, bucket) parts it touches.
DEFAULT_BUCKETS = 8

DAU_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "ts" else T.StringType()) for c in act.DAU_COLUMNS]
    + [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
# Order key of the winning visit: the earliest event, or the first to reach the broker.
WINNER_ORDER = {"earliest": ["ts", "log_partition", "log_offset"],
                "arrival": ["kafka_time", "log_partition", "log_offset"]}


def candidates_from_parsed(parsed: DataFrame, buckets: int = DEFAULT_BUCKETS,
                           allowed_lateness_hours: int | None = None, winner: str = "earliest") -> DataFrame:
    """First visits of already parsed messages, with their position and storage bucket."""
    entries = act.entry_pages(act.valid_page_log(parsed))
    if allowed_lateness_hours is not None:
        entries = entries.where(~act.is_late_entry(allowed_lateness_hours))
    pick = act.first_visits if winner == "earliest" else act.first_visits_by_arrival
    visits = pick(entries, keep_position=True)
    return visits.withColumn("bucket", key_bucket(["mid"], buckets)).select(*DAU_TABLE_SCHEMA.fieldNames())


def first_visit_candidates(messages: DataFrame, buckets: int = DEFAULT_BUCKETS,
                           allowed_lateness_hours: int | None = None, winner: str = "earliest") -> DataFrame:
    """A batch's first visits with their position and storage bucket, ready for :func:`upsert_first_visits`."""
    return candidates_from_parsed(act.parse_page_log(messages), buckets, allowed_lateness_hours, winner)


def upsert_first_visits(candidates: DataFrame, table_path: str, winner: str = "earliest") -> None:
    """Merge first-visit candidates into the device table; the earliest (or first-arrived) visit of a key wins."""
    upsert_by_key(candidates, table_path, ["dt", "mid"], ["dt", "bucket"], WINNER_ORDER[winner], "min")


def read_dau_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The device table with the public columns."""
    return read_or_empty(spark, table_path, DAU_TABLE_SCHEMA).select(*act.DAU_COLUMNS)


def read_dau_day(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """One day of the device table; the day filter prunes partitions."""
    return read_dau_table(spark, table_path).where(F.col("dt") == day)


def start_dau_job(
    messages: DataFrame,
    table_path: str,
    checkpoint_location: str,
    rejects_path: str | None = None,
    trigger: str | None = "5 seconds",
    buckets: int = DEFAULT_BUCKETS,
    allowed_lateness_hours: int | None = None,
    on_batch_written: BatchHook | None = None,
    state_partitions: int | None = None,
    winner: str = "earliest",
    summaries_path: str | None = None,
) -> StreamingQuery:
    """Start the job on a message stream (see :mod:`shoplens.sources.topics`).

    With ``allowed_lateness_hours`` a visit reaching the broker that long
    after its day ended is dropped, as when the day's state has expired.
    ``winner="arrival"`` keeps the visit that reached the broker first
    instead of the earliest event; the set of keys is the same either way.
    ``summaries_path`` keeps a small summary of each day's devices, from which
    :func:`shoplens.sinks.device_summaries.rolling_devices` counts weeks and months.
    """
    parsed = act.parse_page_log(messages).observe(
        "page_log",
        F.sum(F.when(act.is_entry() & F.col("reject_reason").isNull(), 1).otherwise(0)).alias("entries"),
        F.sum(F.when(F.col("reject_reason").isNotNull(), 1).otherwise(0)).alias("rejects"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        candidates = candidates_from_parsed(batch, buckets, allowed_lateness_hours, winner)
        if rejects_path:
            write_batch_partition(act.page_log_rejects(batch), rejects_path, batch_id)
        upsert_first_visits(candidates, table_path, winner)
        if summaries_path:
            add_summaries(day_summaries(candidates), summaries_path)

    return start_batches(parsed, process, checkpoint_location, trigger, "daily_active_devices", on_batch_written,
                         state_partitions)
