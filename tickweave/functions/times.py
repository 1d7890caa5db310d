"""Timestamp, date and window helpers. Arithmetic uses epoch microseconds, so it works in any session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from tickweave.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = date(1970, 1, 1)

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def window_index(time: Column | str, width: timedelta) -> Column:
    """Return the number of complete windows between the epoch and a timestamp."""
    return floor_div(unix_micros(time), to_micros(width))


def window_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned window that contains a timestamp."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(width)))


def shift(
    time: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift a timestamp by a multiple of a duration."""
    steps = multiplier if isinstance(multiplier, int) else multiplier.cast("bigint")
    return timestamp_micros(unix_micros(time) + steps * to_micros(duration))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(window_index(time, DAY).cast("int"))


def clamped_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, clamped to Python's supported range of years 1 to 9999."""
    epoch_day = window_index(time, DAY)
    min_day = (date.min - EPOCH).days
    max_day = (date.max - EPOCH).days
    return date_from_unix_date(
        when(epoch_day < min_day, min_day)
        .when(epoch_day > max_day, max_day)
        .otherwise(epoch_day)
        .cast("int")
    )


def collect_distinct_dates(df: DataFrame, time: str) -> list[date]:
    """Collect the distinct `clamped_utc_date` values of a timestamp column in ascending order."""
    return sorted(df.agg(collect_set(clamped_utc_date(time))).first()[0])


def is_in_dates(time: str, dates: Sequence[date]) -> Column:
    """Check whether a timestamp's `clamped_utc_date` is one of the given dates."""
    return unix_date(clamped_utc_date(time)).isin([(day - EPOCH).days for day in dates])


def day_end(day: Column | str) -> Column:
    """Return midnight UTC at the start of the following day."""
    return timestamp_micros((unix_date(day) + 1) * to_micros(DAY))


def is_in_date_range(
    time: str,
    first_day: date | None,
    last_day: date | None,
    margin: timedelta = timedelta(0),
) -> Column:
    """Check whether a timestamp is within ``margin`` of an inclusive UTC date range. Either bound may be None.

    The column is compared with literals to allow Parquet predicate pushdown. Consistent with `clamped_utc_date`,
    ``date.min`` and ``date.max`` also cover all timestamps beyond them.
    """
    predicate = lit(True)
    if first_day not in (None, date.min):
        predicate &= col(time) >= timestamp_micros(
            lit(to_micros(first_day - EPOCH - margin))
        )
    if last_day not in (None, date.max):
        predicate &= col(time) < timestamp_micros(
            lit(to_micros(last_day - EPOCH + DAY + margin))
        )
    return predicate


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def iso_text(time: Column) -> Column:
    """Format a timestamp for messages as ISO 8601 in UTC, with six fractional digits or none for a whole second."""
    formatted = date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return replace(formatted, lit(".000000"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset. Returns null for any other input."""
    with_seconds = text.rlike(_ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?" + _ISO_ZONE)
    without_seconds = text.rlike(_ISO_DATE + r"T\d\d:\d\d" + _ISO_ZONE)
    padded_text = regexp_replace(text, r"T\d\d:\d\d", "$0:00")
    return (
        when(with_seconds, text)
        .when(without_seconds, padded_text)
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string. Returns null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE + r"\z"), text.try_cast("date"))
