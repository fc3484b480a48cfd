"""Typed access to JSON messages.

Messages are parsed once into Spark's VARIANT type, which keeps the JSON type
of every value.  That matters here: a device id must be a JSON *string* and an
event time an integer or a string of digits, while ``from_json`` would quietly
turn ``7`` into ``"7"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_variant(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives null."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def variant_type(v: Column, path: str) -> Column:
    """The JSON type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(variant_type(v, path).startswith("OBJECT"), F.lit(False))


def is_string_value(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON string."""
    return F.coalesce(variant_type(v, path) == "STRING", F.lit(False))


def is_integer_value(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON integer that fits a bigint."""
    return F.coalesce(
        (variant_type(v, path) == "BIGINT") & F.try_variant_get(v, path, "bigint").isNotNull(),
        F.lit(False),
    )


def with_json_variant(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the VARIANT parse of ``text_col`` as ``out_col``, evaluated once per row.

    The parse comes out of a one-element generator.  Filters on fields read
    from it cannot be pushed below a generator, so the optimizer does not copy
    the parse into every predicate of a pushed-down filter, which would parse
    each message once per predicate.  Of repeated keys in an object the last
    counts, as in most JSON readers; the session is told so here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", F.explode(F.array(json_variant(text_col))).alias(out_col))
