"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, expected_rows, columns=None) -> None:
    cols = columns or spark_df.columns
    got = bag(tuple(r[c] for c in cols) for r in spark_df.collect())
    want = bag(expected_rows)
    assert got == want, f"only in Spark: {list((got - want).items())[:5]}; only expected: {list((want - got).items())[:5]}"
