"""Time keys.  Every expression here is independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000
# Length of the 365-day year used for ages, in milliseconds.
MS_PER_AGE_YEAR = 31_536_000_000


def epoch_ms_day(ts_ms: Column) -> Column:
    """UTC calendar day ``yyyy-MM-dd`` of an epoch-millisecond time; null for times beyond all calendar days."""
    return F.date_from_unix_date(F.floor(ts_ms / _MS_PER_DAY).try_cast("int")).cast("string")


def epoch_ms_hour(ts_ms: Column) -> Column:
    """UTC hour of day, as two-digit text, of an epoch-millisecond time."""
    return F.lpad(F.pmod(F.floor(ts_ms / _MS_PER_HOUR), F.lit(24)).cast("string"), 2, "0")


def split_create_date(create_time: Column) -> Column:
    """The text before the space of ``yyyy-MM-dd HH:mm:ss``, with no zone change."""
    return F.when(create_time.isNotNull(), F.split_part(create_time, F.lit(" "), F.lit(1)))


def split_create_hour(create_time: Column) -> Column:
    """The two digits after the space of ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(
        create_time.isNotNull(),
        F.substring(F.split_part(create_time, F.lit(" "), F.lit(2)), 1, 2),
    )


def text_time_seconds(text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; null when not a valid time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.unix_seconds(parsed)


def timestamp_text_utc(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / 86_400)
    sod = seconds - day * 86_400

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def to_epoch_ms(moment: str | _dt.datetime) -> int:
    """Epoch milliseconds of a UTC moment given as ``yyyy-MM-dd[ HH:mm:ss]`` text or a datetime."""
    if isinstance(moment, str):
        fmt = "%Y-%m-%d %H:%M:%S" if " " in moment.strip() else "%Y-%m-%d"
        moment = _dt.datetime.strptime(moment.strip(), fmt)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def age_years(birthday_text: Column, as_of: str | _dt.datetime) -> Column:
    """Whole 365-day years from the birthday's midnight UTC to ``as_of``, truncated toward zero.

    This runs ahead of the calendar age by the leap days.  Null when the
    birthday is absent or not a ``yyyy-MM-dd`` date.
    """
    valid = birthday_text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    day = F.try_to_date(birthday_text, "yyyy-MM-dd")
    born_ms = F.unix_date(day).cast("bigint") * _MS_PER_DAY
    elapsed = F.lit(to_epoch_ms(as_of)) - born_ms
    # Integer division truncates toward zero for both signs.
    years = F.when(elapsed >= 0, F.floor(elapsed / MS_PER_AGE_YEAR)).otherwise(
        -F.floor(-elapsed / MS_PER_AGE_YEAR)
    )
    return F.when(valid & day.isNotNull(), years.cast("int"))


def day_keys(date: str) -> tuple[str, str, str]:
    """``(date, compact yyyyMMdd key, previous calendar day)`` for a ``yyyy-MM-dd`` date."""
    d = _dt.date.fromisoformat(date)
    return d.isoformat(), d.strftime("%Y%m%d"), (d - _dt.timedelta(days=1)).isoformat()
