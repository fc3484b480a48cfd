"""Change-topic queries: parse, reject, route, and the current dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cdc
from shoplens.operators.messages import distinct_messages
from shoplens.session import scratch_dir
from shoplens.sources.ranges import read_by_id_ranges
from shoplens.sources.tables import read_messages, read_table
from shoplens.streaming.cdc import read_dimension, updates_to_cells, upsert_cells


def parsed_changes(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Every change message, parsed; with ``tables`` only messages that may belong to them."""
    messages = read_messages(spark, tables_dir, "db_changes")
    if tables:
        messages = messages.where(cdc.may_hold_tables(tables))
    return cdc.parse_cdc(messages)


def envelopes(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Valid envelopes, ``data`` still a VARIANT array."""
    env = cdc.valid_envelopes(parsed_changes(spark, tables_dir, tables))
    return env.where(F.col("table").isin(tables)) if tables else env


def change_rows(spark: SparkSession, tables_dir: str, distinct: bool = False, tables: list[str] | None = None) -> DataFrame:
    """Change rows of valid envelopes (of ``tables`` when given); ``distinct`` keeps one per (message, pos)."""
    rows = cdc.change_rows(envelopes(spark, tables_dir, tables))
    return distinct_messages(rows, ["pos"]) if distinct else rows


def cdc_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid envelope with its typed fields."""
    return distinct_messages(envelopes(spark, tables_dir).select(*cdc.ENVELOPE_COLUMNS))


def cdc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change messages that cannot be applied, with the reason."""
    return distinct_messages(cdc.cdc_rejects(parsed_changes(spark, tables_dir)))


def cdc_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per changed record, in array order."""
    return change_rows(spark, tables_dir, distinct=True).select(
        "log_partition", "log_offset", "pos", "table", "type", "es", "row"
    )


def cdc_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact messages, one per change row of a fact table with a known operation."""
    return cdc.route_facts(change_rows(spark, tables_dir, distinct=True, tables=cdc.FACT_TABLES))


def dim_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension change rows as keyed cell updates aimed at their tables."""
    rows = change_rows(spark, tables_dir, distinct=True, tables=cdc.DIM_TABLES)
    return cdc.dim_changes(rows).select(
        "log_partition", "log_offset", "pos", "target", "key_value", "rowkey", "op", "cells"
    )


def cdc_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows per (table, type), with where each goes."""
    rows = change_rows(spark, tables_dir, distinct=True)
    counted = rows.groupBy("table", "type").agg(F.count(F.lit(1)).alias("rows"))
    klass = (
        F.when(F.col("table").isin(cdc.DIM_TABLES), F.lit("dimension"))
        .when(F.col("table").isin(cdc.FACT_TABLES), F.lit("fact"))
        .otherwise(F.lit("ignored"))
    )
    return counted.select("table", "type", klass.alias("class"), "rows")


def dimension_updates(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Snapshot and change cell updates of one dimension table."""
    snap = cdc.snapshot_updates(read_table(spark, tables_dir, table))
    changes = cdc.cell_updates(change_rows(spark, tables_dir, tables=[table]), table)
    return snap.unionByName(changes)


def _user_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id",
        F.try_element_at("cells", F.lit("gender")).alias("gender"),
        F.try_element_at("cells", F.lit("birthday")).alias("birthday"),
        "cells",
    )


def dim_user_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user rows: snapshot plus every change, merged column by column."""
    return _user_rows(cdc.merge_dimension(dimension_updates(spark, tables_dir, "user_info")))


def dim_user_current_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user rows when a DELETE as latest change removes the user."""
    updates = dimension_updates(spark, tables_dir, "user_info")
    return _user_rows(cdc.merge_dimension(updates, apply_deletes=True))


def dim_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a user's gender and birthday, for audits of the column-wise merge."""
    return cdc.field_history(dimension_updates(spark, tables_dir, "user_info"), ["gender", "birthday"])


def dim_user_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the stored user dimension that differ from the source, such as personal data the source has cleared or deleted."""
    updates = dimension_updates(spark, tables_dir, "user_info")
    path = scratch_dir(spark, "users")
    upsert_cells(updates_to_cells(updates), path)
    return cdc.dimension_differences(updates, read_dimension(spark, path))


def cdc_late_facts(spark: SparkSession, tables_dir: str, limit_seconds: int = 600) -> DataFrame:
    """Facts that reach the broker later than an order row waits for its partner, per topic and day."""
    return cdc.late_facts(change_rows(spark, tables_dir, tables=cdc.FACT_TABLES), limit_seconds)


def province_rows(rows: DataFrame) -> DataFrame:
    """Province columns read from merged cells."""
    return rows.select(
        "id", *[F.try_element_at("cells", F.lit(c)).alias(c) for c in ["name", "area_code", "iso_code", "iso_3166_2"]]
    )


def dim_province_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current province rows: snapshot plus every change, merged column by column."""
    return province_rows(cdc.merge_dimension(dimension_updates(spark, tables_dir, "base_province")))


def dim_rowkey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread-out storage key of every user id."""
    from shoplens.functions.keys import dim_rowkey as rowkey

    return read_table(spark, tables_dir, "user_info").select("id", rowkey(F.col("id")).alias("rowkey"))


def dim_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert envelopes for the user and province snapshots."""
    users = cdc.snapshot_envelopes(read_table(spark, tables_dir, "user_info"), "user_info")
    provinces = cdc.snapshot_envelopes(read_table(spark, tables_dir, "base_province"), "base_province")
    return users.unionByName(provinces)


def snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User snapshot -> insert envelopes -> change-topic JSON -> parse -> merge; gives the snapshot back.

    Each envelope gets its own (partition, offset) from the row position, so
    messages stay distinct through the round trip.
    """
    env = cdc.snapshot_envelopes(read_table(spark, tables_dir, "user_info"), "user_info")
    messages = env.select(
        F.lit(0).alias("log_partition"),
        F.monotonically_increasing_id().alias("log_offset"),
        F.current_timestamp().alias("kafka_time"),
        cdc.envelope_json(env).alias("value"),
    )
    rows = cdc.change_rows(cdc.valid_envelopes(cdc.parse_cdc(messages)))
    merged = cdc.merge_dimension(cdc.cell_updates(rows, "user_info"))
    return merged.select("id", "cells")


def user_snapshot_read(spark: SparkSession, tables_dir: str, num_splits: int = 8) -> DataFrame:
    """The user source table read as ``num_splits`` id ranges side by side."""
    return read_by_id_ranges(read_table(spark, tables_dir, "user_info"), "id", num_splits)


# DuckDB SQL over a view ``db_changes``: change rows of valid envelopes, one per (partition, offset, pos).
CHANGE_ROWS_SQL = """
WITH m AS (
  SELECT DISTINCT log_partition, log_offset, kafka_time, value FROM db_changes
), j AS (
  SELECT log_partition, log_offset, kafka_time,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM m
), env AS (
  SELECT log_partition, log_offset, kafka_time, v,
         json_extract_string(v, '$.table') AS tbl, json_extract_string(v, '$.type') AS typ,
         CASE WHEN json_type(v, '$.es') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.es') AS BIGINT) END AS es,
         CASE WHEN json_type(v, '$.data') = 'ARRAY' THEN json_extract(v, '$.data') END AS data,
         json_extract_string(v, '$.pkNames[0]') AS pk0
  FROM j
  WHERE v IS NOT NULL AND json_type(v, '$.table') = 'VARCHAR' AND json_type(v, '$.type') = 'VARCHAR'
), rows AS (
  SELECT log_partition, log_offset, kafka_time, tbl, typ, es, pk0, e.pos - 1 AS pos, e.elem
  FROM env, LATERAL (SELECT unnest(range(1, CAST(json_array_length(data) AS BIGINT) + 1)) AS pos,
                            unnest(json_extract(data, '$[*]')) AS elem) e
  WHERE data IS NOT NULL
), change_rows AS (
  SELECT * FROM rows WHERE json_type(elem) = 'OBJECT'
)
"""

# DuckDB SQL: change rows per table and operation, with where they go.
CDC_TABLE_COUNTS_SQL = CHANGE_ROWS_SQL + """
SELECT tbl AS "table", typ AS "type",
       CASE WHEN tbl IN ('user_info', 'base_province') THEN 'dimension'
            WHEN tbl IN ('order_info', 'order_detail') THEN 'fact' ELSE 'ignored' END AS class,
       count(*) AS "rows"
FROM change_rows GROUP BY 1, 2, 3
"""

# DuckDB SQL over a view ``user_info``: the spread-out storage key of every id.
DIM_ROWKEY_SQL = """
SELECT id, reverse(lpad(CAST(id AS VARCHAR), CAST(greatest(10, length(CAST(id AS VARCHAR))) AS INTEGER), '0')) AS rowkey
FROM user_info
"""


# DuckDB SQL: every valid envelope with its typed fields.
CDC_PARSE_SQL = CHANGE_ROWS_SQL + """
SELECT log_partition, log_offset, kafka_time, json_extract_string(v, '$.database') AS database,
       tbl AS "table", typ AS "type",
       CASE WHEN json_type(v, '$.pkNames') = 'ARRAY' THEN CAST(json_extract_string(v, '$.pkNames[*]') AS VARCHAR[])
       END AS pk_names,
       CAST(coalesce(json_array_length(data), 0) AS INTEGER) AS n_rows, es,
       CASE WHEN json_type(v, '$.isDdl') = 'BOOLEAN' THEN CAST(json_extract(v, '$.isDdl') AS BOOLEAN) END AS is_ddl
FROM env
"""

# DuckDB SQL: change messages that cannot be applied, with the reason.
CDC_REJECTS_SQL = """
WITH m AS (
  SELECT DISTINCT log_partition, log_offset, kafka_time, value FROM db_changes
), j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v FROM m
), r AS (
  SELECT log_partition, log_offset, kafka_time, value,
         CASE WHEN v IS NULL OR json_type(v, '$.table') IS DISTINCT FROM 'VARCHAR'
                   OR json_type(v, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'malformed'
              WHEN json_extract_string(v, '$.table') IN ('order_info', 'order_detail')
                   AND json_extract_string(v, '$.type') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_type'
              WHEN json_extract_string(v, '$.table') IN ('order_info', 'order_detail', 'user_info', 'base_province')
                   AND json_type(v, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
         END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def dimension_sql(table: str, snapshot_columns: dict[str, str], name: str) -> str:
    """DuckDB CTEs (to follow ``CHANGE_ROWS_SQL``) giving ``{name}(id, <columns>)``: the column-wise merge.

    ``snapshot_columns`` maps each wanted column to its text expression over
    the snapshot view ``table``.
    """
    parts = []
    for col, expr in snapshot_columns.items():
        parts.append(f"SELECT id, '{col}' AS col, {expr} AS val, 0 AS src, NULL::BIGINT AS es, NULL::INTEGER AS lp, "
                     f"NULL::BIGINT AS lo, NULL::INTEGER AS pos FROM {table}")
        parts.append(f"SELECT rid, '{col}', json_extract_string(elem, '$.{col}'), 1, es, log_partition, log_offset, pos "
                     f"FROM {name}_rows")
    cols = ", ".join(f"max(val) FILTER (WHERE col = '{c}') AS {c}" for c in snapshot_columns)
    union = "\n    UNION ALL ".join(parts)
    return f"""
, {name}_rows AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(elem, '$."' || pk0 || '"'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(elem, '$."' || pk0 || '"') AS BIGINT) END AS rid
  FROM change_rows WHERE tbl = '{table}' AND pk0 IS NOT NULL
), {name}_cells AS (
    {union}
), {name}_latest AS (
  SELECT id, col, val FROM (
    SELECT *, row_number() OVER (PARTITION BY id, col ORDER BY src DESC, es DESC NULLS LAST, lp DESC NULLS LAST,
                                 lo DESC NULLS LAST, pos DESC NULLS LAST) AS rn
    FROM {name}_cells WHERE id IS NOT NULL AND val IS NOT NULL AND val <> ''
  ) WHERE rn = 1
), {name}_ids AS (
  SELECT id FROM {table} UNION SELECT rid FROM {name}_rows WHERE rid IS NOT NULL
), {name} AS (
  SELECT {name}_ids.id, {cols.replace("max(val)", f"max({name}_latest.val)")}
  FROM {name}_ids LEFT JOIN {name}_latest ON {name}_ids.id = {name}_latest.id
  GROUP BY {name}_ids.id
)
"""


PROVINCE_DIM_SQL = dimension_sql(
    "base_province",
    {"name": "name", "area_code": "area_code", "iso_code": "iso_code", "iso_3166_2": "iso_3166_2"},
    "prov",
)
USER_DIM_SQL = dimension_sql("user_info", {"gender": "gender", "birthday": "CAST(birthday AS VARCHAR)"}, "usr")

# DuckDB SQL: current province rows.
DIM_PROVINCE_CURRENT_SQL = CHANGE_ROWS_SQL + PROVINCE_DIM_SQL + """
SELECT id, name, area_code, iso_code, iso_3166_2 FROM prov
"""


_ROW_MAP_SQL = "map_from_entries(list_filter(map_entries(json_transform(elem, '\"MAP(VARCHAR, VARCHAR)\"')), lambda e: e.value IS NOT NULL))"

# DuckDB SQL: one row per changed record with its non-null values.
CDC_CHANGE_ROWS_SQL = CHANGE_ROWS_SQL + f"""
SELECT log_partition, log_offset, CAST(pos AS INTEGER) AS pos, tbl AS "table", typ AS "type", es, {_ROW_MAP_SQL} AS "row"
FROM change_rows
"""

# DuckDB SQL: fact messages aimed at their topics.
CDC_ROUTE_SQL = CHANGE_ROWS_SQL + f"""
SELECT log_partition, log_offset, CAST(pos AS INTEGER) AS pos,
       'DWD_' || upper(tbl) || '_' || CASE typ WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' ELSE 'D' END AS topic,
       CASE WHEN regexp_full_match(json_extract_string(elem, '$.id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(elem, '$.id') AS BIGINT) END AS row_id,
       {_ROW_MAP_SQL} AS payload
FROM change_rows
WHERE tbl IN ('order_info', 'order_detail') AND typ IN ('INSERT', 'UPDATE', 'DELETE')
"""

# DuckDB SQL: dimension change rows as keyed cell updates.
DIM_CHANGE_ROWS_SQL = CHANGE_ROWS_SQL + """
, d AS (
  SELECT *, json_extract_string(elem, '$."' || pk0 || '"') AS key_value FROM change_rows
  WHERE tbl IN ('user_info', 'base_province') AND pk0 IS NOT NULL
)
SELECT log_partition, log_offset, CAST(pos AS INTEGER) AS pos, 'DIM_' || upper(tbl) AS target, key_value,
       reverse(lpad(key_value, CAST(greatest(10, length(key_value)) AS INTEGER), '0')) AS rowkey, typ AS op,
       map_from_entries(list_filter(map_entries(json_transform(elem, '"MAP(VARCHAR, VARCHAR)"')),
                                    lambda e: e.value IS NOT NULL AND e.value <> '')) AS cells
FROM d WHERE key_value IS NOT NULL
"""


def _user_dim_full_sql(apply_deletes: bool) -> str:
    deletes = """
  WHERE id NOT IN (
    SELECT rid FROM (
      SELECT rid, typ, row_number() OVER (PARTITION BY rid ORDER BY es DESC NULLS LAST, log_partition DESC,
                                          log_offset DESC, pos DESC) AS rn
      FROM uc_rows WHERE rid IS NOT NULL
    ) WHERE rn = 1 AND typ = 'DELETE')""" if apply_deletes else ""
    return CHANGE_ROWS_SQL + f"""
, uc_rows AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(elem, '$."' || pk0 || '"'), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(elem, '$."' || pk0 || '"') AS BIGINT) END AS rid
  FROM change_rows WHERE tbl = 'user_info' AND pk0 IS NOT NULL
), snap_text AS (
  SELECT id, CAST(id AS VARCHAR) AS "id_", login_name, nick_name, name, phone_num, email, user_level,
         CAST(birthday AS VARCHAR) AS birthday, gender,
         strftime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time,
         strftime(operate_time, '%Y-%m-%d %H:%M:%S') AS operate_time, status
  FROM user_info
), snap_cells AS (
  SELECT id, CASE WHEN col = 'id_' THEN 'id' ELSE col END AS col, val, 0 AS src, NULL::BIGINT AS es,
         NULL::INTEGER AS lp, NULL::BIGINT AS lo, NULL::INTEGER AS pos
  FROM (UNPIVOT snap_text ON COLUMNS(* EXCLUDE (id)) INTO NAME col VALUE val)
), change_cells AS (
  SELECT rid AS id, e.key AS col, e.value AS val, 1 AS src, es, log_partition AS lp, log_offset AS lo, pos
  FROM (SELECT *, unnest(map_entries(json_transform(elem, '"MAP(VARCHAR, VARCHAR)"'))) AS e
        FROM uc_rows WHERE rid IS NOT NULL)
), latest AS (
  SELECT id, col, val FROM (
    SELECT *, row_number() OVER (PARTITION BY id, col ORDER BY src DESC, es DESC NULLS LAST, lp DESC NULLS LAST,
                                 lo DESC NULLS LAST, pos DESC NULLS LAST) AS rn
    FROM (SELECT * FROM snap_cells UNION ALL SELECT * FROM change_cells)
    WHERE val IS NOT NULL AND val <> ''
  ) WHERE rn = 1
)
SELECT id, max(val) FILTER (WHERE col = 'gender') AS gender, max(val) FILTER (WHERE col = 'birthday') AS birthday,
       map_from_entries(list(struct_pack(key := col, value := val))) AS cells
FROM latest{deletes}
GROUP BY id
"""


# DuckDB SQL: the current user dimension, every column merged.
DIM_USER_CURRENT_SQL = _user_dim_full_sql(False)

# DuckDB SQL: the current user dimension when deletes are applied.
DIM_USER_CURRENT_WITH_DELETES_SQL = _user_dim_full_sql(True)
