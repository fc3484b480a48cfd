"""Change-envelope operators: parse, reject, explode, route and merge.

A valid envelope is a JSON object whose ``table`` and ``type`` are strings.
Its ``data`` is an array of row images (null: no rows); each object element
is a change row at its 0-based position, every value as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import is_object, is_string_value, with_json_variant
from shoplens.functions.keys import dim_rowkey
from shoplens.functions.time import epoch_ms_day, timestamp_text_utc

# Tables routed to fact topics and to dimension tables.
FACT_TABLES = ["order_info", "order_detail"]
DIM_TABLES = ["user_info", "base_province"]
# Operations that facts accept, with their topic suffix.
FACT_OPS = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}


def as_bigint(text: Column) -> Column:
    """An integer given as text, as bigint; null when not an integer or out of range."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def may_hold_tables(tables: list[str]) -> Column:
    """A cheap, exact pre-filter on raw change text before the JSON parse.

    A table name made of letters, digits and underscores can only appear in
    JSON text as the literal quoted token or through ``\\u`` escapes, so a
    message without either cannot belong to ``tables``.  Text search is far
    cheaper than the parse, and a job that needs one table parses only that
    table's messages.
    """
    cond = F.col("value").contains("\\u")
    for t in tables:
        cond = cond | F.col("value").contains(f'"{t}"')
    return cond


def parse_cdc(messages: DataFrame) -> DataFrame:
    """Parse every change message; valid ones get typed envelope fields, others a ``reject_reason``.

    Narrow: one VARIANT parse per message.  ``data`` stays a VARIANT array so
    rows are only decoded where they are needed.
    """
    v = F.col("_v")
    data = F.try_variant_get(v, "$.data", "array<variant>")
    table = F.try_variant_get(v, "$.table", "string")
    op = F.try_variant_get(v, "$.type", "string")
    valid = is_string_value(v, "$.table") & is_string_value(v, "$.type")
    fact_ops = list(FACT_OPS)
    reason = (
        F.when(~valid, F.lit("malformed"))
        .when(table.isin(FACT_TABLES) & ~op.isin(fact_ops), F.lit("unknown_type"))
        .when(table.isin(FACT_TABLES + DIM_TABLES) & data.isNull(), F.lit("no_data"))
    )
    return (
        with_json_variant(messages, "value", "_v")
        .select(
            "log_partition",
            "log_offset",
            "kafka_time",
            "value",
            valid.alias("is_valid"),
            F.try_variant_get(v, "$.database", "string").alias("database"),
            table.alias("table"),
            op.alias("type"),
            F.try_variant_get(v, "$.pkNames", "array<string>").alias("pk_names"),
            data.alias("data"),
            F.when(data.isNotNull(), F.size(data)).otherwise(0).cast("int").alias("n_rows"),
            F.try_variant_get(v, "$.es", "bigint").alias("es"),
            F.try_variant_get(v, "$.isDdl", "boolean").alias("is_ddl"),
            reason.alias("reject_reason"),
        )
    )


ENVELOPE_COLUMNS = [
    "log_partition",
    "log_offset",
    "kafka_time",
    "database",
    "table",
    "type",
    "pk_names",
    "n_rows",
    "es",
    "is_ddl",
]


def valid_envelopes(parsed: DataFrame) -> DataFrame:
    """Valid envelopes (``data`` kept as a VARIANT array), without the raw text."""
    return parsed.where("is_valid").drop("value", "is_valid", "reject_reason")


def cdc_rejects(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be applied, with the first reason that applies."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "log_partition", "log_offset", "kafka_time", "value", F.col("reject_reason").alias("reason")
    )


def change_rows(envelopes: DataFrame) -> DataFrame:
    """One row per object element of ``data``, in array order, with its non-null values as text.

    Elements that are not objects are skipped; ``pos`` keeps the element's
    place in the original array.
    """
    exploded = envelopes.select(
        "log_partition", "log_offset", "kafka_time", "table", "type", "pk_names", "es",
        F.posexplode("data").alias("pos", "_e"),
    )
    row = F.try_variant_get(F.col("_e"), "$", "map<string,string>")
    return (
        exploded.where(is_object(F.col("_e")))
        .withColumn("row", F.map_filter(row, lambda k, x: x.isNotNull()))
        .drop("_e")
        .withColumn("pos", F.col("pos").cast("int"))
    )


def fact_topic() -> Column:
    """The topic of a fact row, by its table and operation."""
    suffix = F.create_map(*[x for k, s in FACT_OPS.items() for x in (F.lit(k), F.lit(s))])
    return F.concat(F.lit("DWD_"), F.upper("table"), F.lit("_"), suffix[F.col("type")])


def late_facts(rows: DataFrame, limit_seconds: int) -> DataFrame:
    """Per topic and commit day with late facts: facts that reached the broker more than ``limit_seconds`` after their commit.

    Copies of a message count once; facts without a commit time are left out.
    """
    facts = rows.where(F.col("table").isin(FACT_TABLES) & F.col("type").isin(list(FACT_OPS)) & F.col("es").isNotNull())
    once = facts.select("log_partition", "log_offset", "pos", "kafka_time", "es", fact_topic().alias("topic")).distinct()
    delay = F.try_subtract(F.floor(F.unix_micros("kafka_time") / 1000), F.col("es"))
    counts = once.groupBy("topic", epoch_ms_day(F.col("es")).alias("dt")).agg(
        F.count_if(delay > limit_seconds * 1000).alias("late"), F.count("*").alias("facts"), F.max(delay).alias("max_delay_ms")
    )
    return counts.where("late > 0 AND dt IS NOT NULL")


def field_history(updates: DataFrame, fields: list[str]) -> DataFrame:
    """Every change that gave one of ``fields`` another merged value, with the value before and after.

    ``updates`` are snapshot and change cell updates.  Blank cells are absent
    from them, so the previous cell of an id is its merged value.  A copy of a
    message repeats a value and so changes nothing.
    """
    cells = updates.select("id", "op", "seq", F.explode(F.map_filter("cells", lambda k, x: k.isin(fields))).alias("field", "new_value"))
    before = F.lag("new_value").over(Window.partitionBy("id", "field").orderBy("seq"))
    changed = cells.withColumn("old_value", before).where("seq.src = 1 AND NOT (old_value <=> new_value)")
    return changed.select("id", "field", "seq.log_partition", "seq.log_offset", "seq.pos", "op", "seq.es", "old_value", "new_value")


def route_facts(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fact messages: rows of the fact tables with a known operation, aimed at ``DWD_<TABLE>_<I|U|D>``.

    ``keep`` names further columns of ``rows`` to carry along.
    """
    facts = rows.where(F.col("table").isin(FACT_TABLES) & F.col("type").isin(list(FACT_OPS)))
    return facts.select(
        "log_partition",
        "log_offset",
        "pos",
        fact_topic().alias("topic"),
        as_bigint(F.try_element_at("row", F.lit("id"))).alias("row_id"),
        F.col("row").alias("payload"),
        *(keep or []),
    )


def non_blank_cells(cells: Column) -> Column:
    """Drop null and empty values: a blank value never overwrites a dimension cell."""
    return F.map_filter(cells, lambda k, x: x.isNotNull() & (x != ""))


def dim_changes(rows: DataFrame) -> DataFrame:
    """Keyed cell updates for the dimension tables, whatever the operation.

    The key is the value of the first ``pkNames`` column; rows without one are
    skipped.  ``rowkey`` is the spread-out storage key of that value.
    """
    key = F.try_element_at("row", F.try_element_at("pk_names", F.lit(1)))
    dims = rows.where(F.col("table").isin(DIM_TABLES)).withColumn("key_value", key)
    return dims.where(F.col("key_value").isNotNull()).select(
        "log_partition",
        "log_offset",
        "pos",
        F.concat(F.lit("DIM_"), F.upper("table")).alias("target"),
        "key_value",
        dim_rowkey(F.col("key_value")).alias("rowkey"),
        F.col("type").alias("op"),
        non_blank_cells(F.col("row")).alias("cells"),
        "table",
        "es",
    )


def value_as_text(col: Column, data_type: T.DataType) -> Column:
    """Text form of a snapshot value: dates ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` UTC."""
    if isinstance(data_type, T.DateType):
        return col.cast("string")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text_utc(col.cast("timestamp") if isinstance(data_type, T.TimestampNTZType) else col)
    return col.cast("string")


def snapshot_cells(snapshot: DataFrame, key: str = "id") -> DataFrame:
    """A table snapshot as ``(id, data)``: every non-null column value as text, by column name."""
    entries = [
        F.struct(F.lit(f.name).alias("k"), value_as_text(F.col(f.name), f.dataType).alias("v"))
        for f in snapshot.schema.fields
    ]
    data = F.map_from_entries(F.filter(F.array(*entries), lambda e: e["v"].isNotNull()))
    return snapshot.select(F.col(key).cast("bigint").alias("id"), data.alias("data"))


def snapshot_envelopes(snapshot: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Wrap each snapshot row as an INSERT envelope of one row, keyed by ``key``."""
    cells = snapshot_cells(snapshot, key)
    return cells.select(
        F.lit(table).alias("table"),
        F.lit("INSERT").alias("type"),
        F.array(F.lit(key)).alias("pk_names"),
        F.col("id").alias("row_id"),
        "data",
    )


def envelope_json(envelopes: DataFrame, database: str = "shopdb") -> Column:
    """Change-topic JSON text of a bootstrap envelope; null values are left out."""
    return F.to_json(
        F.struct(
            F.array(F.map_filter("data", lambda k, x: x.isNotNull())).alias("data"),
            F.lit(database).alias("database"),
            F.lit(False).alias("isDdl"),
            F.col("pk_names").alias("pkNames"),
            F.col("table"),
            F.col("type"),
        )
    )


def cell_updates(rows: DataFrame, table: str) -> DataFrame:
    """Change rows of one dimension table as ordered cell updates ``(id, op, seq, cells)``.

    ``seq`` orders changes by (es, partition, offset, pos); snapshot cells use
    a lower first field, so every change sorts after them.
    """
    key = F.try_element_at("row", F.try_element_at("pk_names", F.lit(1)))
    picked = rows.where(F.col("table") == table).withColumn("id", as_bigint(key))
    return picked.where(F.col("id").isNotNull()).select(
        "id",
        F.col("type").alias("op"),
        F.struct(
            F.lit(1).alias("src"), "es", "log_partition", "log_offset", "pos"
        ).alias("seq"),
        non_blank_cells(F.col("row")).alias("cells"),
    )


# Order key of a cell update: snapshot (src 0) before changes (src 1), then commit order.
SEQ_TYPE = T.StructType(
    [
        T.StructField("src", T.IntegerType(), False),
        T.StructField("es", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def snapshot_updates(snapshot: DataFrame, key: str = "id") -> DataFrame:
    """A snapshot as cell updates that sort before every change."""
    cells = snapshot_cells(snapshot, key)
    return cells.select(
        "id",
        F.lit("SNAPSHOT").alias("op"),
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("bigint").alias("es"),
            F.lit(None).cast("int").alias("log_partition"),
            F.lit(None).cast("bigint").alias("log_offset"),
            F.lit(None).cast("int").alias("pos"),
        ).alias("seq"),
        non_blank_cells(F.col("data")).alias("cells"),
    )


def latest_cells(updates: DataFrame) -> DataFrame:
    """Per (id, column) the latest non-blank value and its ``seq``: the stored form of a dimension.

    Replaying old updates cannot undo newer ones, because each cell keeps the
    ``seq`` of the update that set it and only a greater one replaces it.
    """
    cells = updates.select("id", "seq", F.explode("cells").alias("column", "value"))
    return cells.groupBy("id", "column").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def assemble_rows(cells: DataFrame) -> DataFrame:
    """Fold stored cells back into one row per id with a ``cells`` map."""
    entries = F.array_sort(F.collect_list(F.struct("column", "value")))
    return cells.groupBy("id").agg(F.map_from_entries(entries).alias("cells"))


def last_ops(updates: DataFrame) -> DataFrame:
    """Per id the operation of its latest change."""
    return updates.where(F.col("seq.src") == 1).groupBy("id").agg(F.max_by("op", "seq").alias("last_op"))


def merge_dimension(updates: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Current dimension rows ``(id, cells)`` from snapshot and change updates, merged column by column.

    By default the operation is ignored, so a DELETE image merges like an
    INSERT and old facts still find their row.  With ``apply_deletes`` an id
    whose latest change is a DELETE is left out.
    """
    rows = assemble_rows(latest_cells(updates))
    if apply_deletes:
        deleted = last_ops(updates).where(F.col("last_op") == "DELETE").select("id")
        rows = rows.join(deleted, "id", "left_anti")
    return rows


def dimension_differences(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Every cell in which a stored dimension ``(id, cells)`` differs from its source, as ``id, field, source_value, dim_value, deleted``.

    The source holds the values of an id's latest update, and none after a
    DELETE.  Lost, altered and surplus rows of the dimension are all listed.
    """
    latest = updates.groupBy("id").agg(F.max_by(F.struct("op", "cells"), "seq").alias("l"))
    deleted = F.col("l.op") == "DELETE"
    source = latest.select("id", F.when(~deleted, F.col("l.cells")).alias("source"), deleted.alias("deleted"))
    none = F.create_map().cast("map<string,string>")
    rows = source.join(stored.select("id", non_blank_cells(F.col("cells")).alias("dim")), "id", "full").select(
        "id", F.coalesce("source", none).alias("source"), F.coalesce("dim", none).alias("dim"), F.coalesce("deleted", F.lit(False)).alias("deleted")
    )
    cells = rows.select("*", F.explode(F.array_union(F.map_keys("source"), F.map_keys("dim"))).alias("field")).select(
        "id", "field", F.try_element_at("source", F.col("field")).alias("source_value"), F.try_element_at("dim", F.col("field")).alias("dim_value"), "deleted"
    )
    return cells.where(~F.col("source_value").eqNullSafe(F.col("dim_value")))
