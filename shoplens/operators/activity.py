"""App log operators: parse, reject, entry pages and first visits.

A page log message is valid when its value is a JSON object with a non-empty
string ``common.mid`` and a ``ts`` (epoch ms) that is an integer or a string
of digits.  ``dt`` and ``hr`` are the UTC day and hour of ``ts``.  An *entry*
is a valid message with a ``page`` object whose ``last_page_id`` is absent or
JSON null; an empty string is a previous page, not a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.json import is_integer_value, is_object, is_string_value, with_json_variant
from shoplens.functions.time import epoch_ms_day, epoch_ms_hour

COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc"]
DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]
PARSED_COLUMNS = [
    "log_partition",
    "log_offset",
    "kafka_time",
    "mid",
    "uid",
    "ar",
    "ch",
    "vc",
    "has_page",
    "last_page_id",
    "page_id",
    "ts",
    "dt",
    "hr",
]


def _event_ms(v: Column) -> Column:
    digits = F.col("_ts_text")
    from_text = F.when(
        is_string_value(v, "$.ts") & digits.rlike(r"^[0-9]+$"), F.col("_ts_text").try_cast("bigint")
    )
    return F.when(is_integer_value(v, "$.ts"), F.try_variant_get(v, "$.ts", "bigint")).otherwise(from_text)


# Epoch milliseconds of 10000-01-01.
MS_YEAR_10000 = 253_402_300_800_000


def _product_fields(v: Column) -> list[Column]:
    """The page's item, and the items of the ``displays`` array."""
    text_item = F.when(is_string_value(v, "$.page.item"), F.try_variant_get(v, "$.page.item", "string"))
    displays = F.transform(
        F.try_variant_get(v, "$.displays", "array<variant>"),
        lambda d: F.struct(F.try_variant_get(d, "$.item_type", "string").alias("item_type"), F.try_variant_get(d, "$.item", "string").alias("item")),
    )
    return [
        F.try_variant_get(v, "$.page.item_type", "string").alias("item_type"), F.try_variant_get(v, "$.page.item", "string").alias("item"),
        text_item.alias("text_item"), displays.alias("displays"),
    ]


def parse_page_log(messages: DataFrame, products: bool = False) -> DataFrame:
    """Parse every message; valid ones get typed fields, the others a ``reject_reason``.

    Narrow (no shuffle): the JSON is parsed once into a VARIANT and each field
    is read from it.  Keeps ``value`` so rejects can be listed unchanged.  With
    ``products`` the item of the page and the displayed items are added.
    """
    v = F.col("_v")
    parsed = with_json_variant(messages, "value", "_v").withColumn(
        "_ts_text", F.try_variant_get(v, "$.ts", "string")
    )
    mid = F.try_variant_get(v, "$.common.mid", "string")
    mid_ok = is_string_value(v, "$.common.mid") & (F.length(mid) > 0)
    ms = _event_ms(v)
    # Nanoseconds sent by mistake lie beyond every calendar day; such a message has no usable time.
    ts = F.when(ms.between(-MS_YEAR_10000, MS_YEAR_10000 - 1), ms)
    fields = {f: F.try_variant_get(v, f"$.common.{f}", "string") for f in COMMON_FIELDS}
    parsed = parsed.select(
        "log_partition",
        "log_offset",
        "kafka_time",
        "value",
        *[c.alias(n) for n, c in fields.items()],
        is_object(v, "$.page").alias("has_page"),
        F.try_variant_get(v, "$.page.last_page_id", "string").alias("last_page_id"),
        F.try_variant_get(v, "$.page.page_id", "string").alias("page_id"),
        ts.alias("ts"),
        F.when(mid_ok & ts.isNotNull(), F.lit(None).cast("string"))
        .when(~is_object(v), F.lit("malformed"))
        .when(~mid_ok, F.lit("no_mid"))
        .otherwise(F.lit("no_ts"))
        .alias("reject_reason"),
        *(_product_fields(v) if products else []),
    )
    return parsed.withColumn("dt", epoch_ms_day(F.col("ts"))).withColumn("hr", epoch_ms_hour(F.col("ts")))


def valid_page_log(parsed: DataFrame) -> DataFrame:
    """The valid messages of :func:`parse_page_log`, without the raw text."""
    return parsed.where(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def page_log_rejects(parsed: DataFrame) -> DataFrame:
    """The unusable messages of :func:`parse_page_log` with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "log_partition", "log_offset", "kafka_time", "value", F.col("reject_reason").alias("reason")
    )


def is_entry() -> Column:
    """True for a page view that opens a visit: a page object with no previous page."""
    return F.col("has_page") & F.col("last_page_id").isNull()


def entry_pages(valid: DataFrame) -> DataFrame:
    """Keep the entry pages of valid messages; start-up logs and pages with any previous page are dropped."""
    return valid.where(is_entry())


def first_visits(entries: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per (dt, mid): the entry with the least ts, ties by least (partition, offset).

    The least struct is taken with a partial aggregate, so a busy device is
    reduced on the map side before the shuffle.  The result does not depend on
    message order, batch boundaries or replays.
    """
    fields = ["ts", "log_partition", "log_offset", "uid", "ar", "ch", "vc", "hr"]
    best = F.min(F.struct(*fields, *(["kafka_time"] if keep_position else []))).alias("w")
    out = entries.groupBy("dt", "mid").agg(best)
    cols = [F.col("mid"), *[F.col(f"w.{c}").alias(c) for c in ["uid", "ar", "ch", "vc"]], F.col("dt")]
    cols += [F.col("w.hr").alias("hr"), F.col("w.ts").alias("ts")]
    if keep_position:
        cols += [F.col("w.log_partition").alias("log_partition"), F.col("w.log_offset").alias("log_offset"),
                 F.col("w.kafka_time").alias("kafka_time")]
    return out.select(*cols)


def first_visits_by_arrival(entries: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per (dt, mid): the entry that reached the broker first, ties by least (partition, offset)."""
    best = F.min(
        F.struct("kafka_time", "log_partition", "log_offset", "uid", "ar", "ch", "vc", "hr", "ts")
    ).alias("w")
    out = entries.groupBy("dt", "mid").agg(best)
    cols = [
        F.col("mid"), *[F.col(f"w.{c}").alias(c) for c in ["uid", "ar", "ch", "vc"]], F.col("dt"),
        F.col("w.hr").alias("hr"), F.col("w.ts").alias("ts"),
    ]
    if keep_position:
        cols += [F.col(f"w.{c}").alias(c) for c in ["log_partition", "log_offset", "kafka_time"]]
    return out.select(*cols)


def device_first_seen(entries: DataFrame) -> DataFrame:
    """Per device: the day, hour and time of its earliest entry over all input, late messages included."""
    first = entries.groupBy("mid").agg(F.min("ts").alias("first_ts"))
    return first.select(
        "mid",
        epoch_ms_day(F.col("first_ts")).alias("first_dt"),
        epoch_ms_hour(F.col("first_ts")).alias("first_hr"),
        "first_ts",
    )


def is_late_entry(allowed_lateness_hours: int) -> Column:
    """True for an entry that reached the broker more than ``allowed_lateness_hours`` after its day ended.

    This is the state-expiry rule of the streaming job: a day's dedup state
    lives until that moment, and later visits would otherwise count as new.
    """
    day_end_s = (F.unix_date(F.to_date("dt")).cast("bigint") + 1) * 86_400
    return F.unix_seconds(F.col("kafka_time")) > day_end_s + allowed_lateness_hours * 3600


def page_views(parsed: DataFrame) -> DataFrame:
    """Page views of :func:`parse_page_log`; messages of equal text are one view, that with the least position.

    The text travels as its digest.  All other fields follow from the text, so
    repeats collapse before the shuffle.
    """
    views = parsed.where(F.col("reject_reason").isNull() & F.col("has_page")).select(
        F.sha2("value", 256).alias("text_digest"), "mid", "ts", "page_id", is_entry().alias("opens"), "log_partition", "log_offset"
    )
    once = views.groupBy("text_digest", "mid", "ts", "page_id", "opens").agg(F.min(F.struct("log_partition", "log_offset")).alias("m"))
    return once.select("mid", "ts", "page_id", "opens", "m.*")


def keyword_searches(parsed: DataFrame) -> DataFrame:
    """Keyword searches of a log parsed with ``products``; messages of equal text are one search, that with the least position."""
    found = parsed.where(F.col("reject_reason").isNull() & F.col("has_page") & (F.col("item_type") == "keyword") & (F.col("text_item") != ""))
    fields = [F.sha2("value", 256).alias("text_digest"), "mid", "uid", "ts", F.col("text_item").alias("keyword")]
    once = found.select(*fields, "log_partition", "log_offset").groupBy("text_digest", "mid", "uid", "ts", "keyword").agg(
        F.min(F.struct("log_partition", "log_offset")).alias("m")
    )
    return once.select("m.*", "mid", "uid", "ts", "keyword")


def views_in_visits(views: DataFrame) -> DataFrame:
    """Views with their ``visit``, the position of the entry page that opened it, and their ``hour``.

    A busy device is never sorted as a whole.  Its views are sorted hour by
    hour, and each hour learns from a short list of hours which visit was open
    when it began.
    """
    at = F.struct("ts", "log_partition", "log_offset")
    opened = F.when(F.col("opens"), at)
    views = views.withColumn("hour", F.floor(F.col("ts") / 3_600_000))
    by_time = Window.partitionBy("mid", "hour").orderBy("ts", "log_partition", "log_offset").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = views.groupBy("mid", "hour").agg(F.max(opened).alias("last_opened"))
    open_before = hours.select("mid", "hour", F.last("last_opened", ignorenulls=True).over(earlier).alias("open_before"))
    return (
        views.withColumn("own", F.last(opened, ignorenulls=True).over(by_time))
        .join(open_before, ["mid", "hour"])
        .withColumn("visit", F.coalesce("own", "open_before"))
        .where(F.col("visit").isNotNull())
    )


def visits(views: DataFrame) -> DataFrame:
    """One row per visit: an entry page and the device's later views up to its next entry page."""
    placed = views_in_visits(views)
    view = F.struct("ts", "log_partition", "log_offset", "page_id")
    grouped = placed.groupBy("mid", "visit").agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count("*").alias("views"))
    return grouped.select(
        F.col("visit.log_partition").alias("log_partition"), F.col("visit.log_offset").alias("log_offset"), "mid",
        F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "views",
        F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
    )


def visit_steps(views: DataFrame, path: list[str]) -> DataFrame:
    """``start_ts, step`` per visit: how many pages of ``path`` it showed in turn, whatever lay between.

    Each hour of a visit is followed on its own, from every step that the visit
    may have reached before.  The hours are then put together, so a visit of
    very many views is never sorted as a whole.
    """
    followed = views_in_visits(views).withColumn("at", F.struct("ts", "log_partition", "log_offset"))
    in_turn = Window.partitionBy("mid", "visit", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    for length in range(len(path)):
        shown = {}
        for start in range(len(path) - length):
            here = F.col("page_id").eqNullSafe(path[start + length])
            before = F.max(f"shown_{start}_{start + length}").over(in_turn) if length else F.lit(True)
            shown[f"shown_{start}_{start + length + 1}"] = here & F.coalesce(before, F.lit(False))
        followed = followed.withColumns(shown)
    reached = [
        sum((F.max(f"shown_{start}_{end}").cast("int") for end in range(start + 1, len(path) + 1)), F.lit(start)).alias(f"from_{start}")
        for start in range(len(path))
    ]
    hours = followed.groupBy("mid", "visit", "hour").agg(*reached)
    after = F.array(*[f"from_{start}" for start in range(len(path))], F.lit(len(path)))
    whole = hours.groupBy("mid", "visit").agg(F.array_sort(F.collect_list(F.struct("hour", after.alias("after")))).alias("hours"))
    step = F.aggregate("hours", F.lit(0), lambda reached, h: F.get(h["after"], reached))
    return whole.select(F.col("visit.ts").alias("start_ts"), step.alias("step"))


def visit_funnel(steps: DataFrame, path: list[str]) -> DataFrame:
    """Visits of :func:`visit_steps` that reach each step of ``path``, per day on which they start."""
    ended = steps.groupBy(epoch_ms_day(F.col("start_ts")).alias("dt"), "step").count()
    pages = F.array(F.lit(None).cast("string"), *map(F.lit, path))
    days = ended.groupBy("dt").agg(F.collect_list(F.struct("step", "count")).alias("ended"))  # one entry per step
    each = days.select("dt", "ended", F.posexplode(pages).alias("step", "page_id"))
    visits = F.expr("aggregate(ended, 0L, (n, e) -> n + if(e.step >= step, e.count, 0L))")
    return each.select("dt", "step", "page_id", visits.alias("visits"))


def retention(entries: DataFrame) -> DataFrame:
    """Per day of first sighting and number of days since: devices active again, and their share of all that began that day."""
    active = entries.select("mid", F.floor(F.col("ts") / 86_400_000).cast("int").alias("day")).distinct()
    cohorts = active.withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    counts = cohorts.groupBy("first_day", (F.col("day") - F.col("first_day")).alias("day_number")).agg(F.count("*").alias("devices"))
    cohort = F.max(F.when(F.col("day_number") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort", cohort).select(
        F.date_from_unix_date("first_day").cast("string").alias("first_dt"), "day_number", "devices", "cohort",
        (F.col("devices") / F.col("cohort")).alias("rate"),
    )
