"""Column expressions: time keys, JSON typing, tokens, storage keys and shares."""

from shoplens.functions.json import (
    is_integer_value,
    is_object,
    is_string_value,
    json_variant,
    variant_type,
)
from shoplens.functions.shares import percent
from shoplens.functions.text import TOKEN_PATTERN, highlight_terms, tokens
from shoplens.functions.time import (
    age_years,
    day_keys,
    epoch_ms_day,
    epoch_ms_hour,
    split_create_date,
    split_create_hour,
    text_time_seconds,
    timestamp_text_utc,
    to_epoch_ms,
)

__all__ = [
    "TOKEN_PATTERN",
    "age_years",
    "day_keys",
    "epoch_ms_day",
    "epoch_ms_hour",
    "highlight_terms",
    "is_integer_value",
    "is_object",
    "is_string_value",
    "json_variant",
    "percent",
    "split_create_date",
    "split_create_hour",
    "text_time_seconds",
    "timestamp_text_utc",
    "to_epoch_ms",
    "tokens",
    "variant_type",
]
