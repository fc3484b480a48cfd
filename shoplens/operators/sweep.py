"""A sweep over time that finds what followed an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of one key are sorted an hour at a time.
SLOT_MS = 3_600_000


def with_next_event(starts: DataFrame, events: DataFrame, key: str, at: str, within_ms: int, slot_ms: int = SLOT_MS) -> DataFrame:
    """Every row of ``starts`` with the first of ``events`` of its key from its time until ``within_ms`` later, both ends included.

    Both frames have the columns ``key`` and ``at`` (epoch milliseconds);
    ``events`` also has ``id``, the least of which wins among equal times.  Adds
    the struct ``next`` of ``at`` and ``id``, null if nothing followed or the key is null.

    No pairs are formed, and a busy key is never sorted as a whole: a slot's rows
    are swept backwards in time, and a short list of slots tells each what the
    first event after its end was.
    """
    event = F.struct(F.col(at).alias("at"), "id")
    start = F.struct(*starts.columns)
    both = starts.select(F.col(key).alias("key"), F.col(at).alias("at"), start.alias("start"), F.lit(None).cast("struct<at:bigint,id:bigint>").alias("event")).unionByName(
        events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
            F.col(key).alias("key"), F.col(at).alias("at"), F.lit(None).cast(starts.select(start.alias("s")).schema["s"].dataType).alias("start"), event.alias("event")
        )
    )
    # Rows without a key follow nothing, so each time is a slot of its own.
    both = both.withColumn("slot", F.when(F.col("key").isNull(), F.col("at")).otherwise(F.floor(F.col("at") / slot_ms)))
    backwards = Window.partitionBy("key", "slot").orderBy(F.desc("at"), F.col("event").isNull(), F.desc("event.id")).rowsBetween(Window.unboundedPreceding, 0)
    later_slots = Window.partitionBy("key").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = both.where("key IS NOT NULL").groupBy("key", "slot").agg(F.min("event").alias("first"))
    after = slots.select("key", "slot", F.last("first", ignorenulls=True).over(later_slots).alias("after"))
    swept = both.withColumn("own", F.last("event", ignorenulls=True).over(backwards)).where("start IS NOT NULL")
    found = swept.join(after, ["key", "slot"], "left").withColumn("next", F.when(F.col("key").isNotNull(), F.coalesce("own", "after")))
    return found.select("start.*", F.when(F.col("next.at") - F.col("at") <= within_ms, F.col("next")).alias("next"))
