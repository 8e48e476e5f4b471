"""Date and time arithmetic in plant-local time.

Log timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` convert such
values through the session time zone and shift those near a daylight-saving transition. This module
uses interval arithmetic instead, which is unaffected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    substring,
    to_date,
    trunc,
    when,
)

from taktline.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY_HOURS = 24
DAY = DAY_HOURS * HOUR

# Inclusive (start, end) date ranges.
Periods = Sequence[Sequence[dt.date]]

# The plant's shifts, in chronological order.
SHIFTS = ("early", "late", "night")
SHIFT_HOURS = 8
FIRST_SHIFT_HOUR = 6

# Accepted formats: HH:mm:ss, alone or after yyyy-MM-dd, with an optional fraction of 1 to 6 digits.
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIME_OF_DAY_PATTERN = rf"\A{_TIME_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PATTERN}\z"


def timestamp_ntz_literal(value: dt.date) -> Column:
    """Convert a Python datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(date: dt.date | None) -> Column:
    """Convert a Python date to a literal. Unlike ``lit``, this supports years before 1000."""
    return lit(date and date.isoformat()).cast("date")


def to_clamped_date(timestamp: ColumnOrName) -> Column:
    """Return the date of a non-null ``timestamp``, clamped to Python's range of years 1 to 9999.

    Devices log either bound as a sentinel for "unset", and overflowing it must not fail a job.
    """
    min_date = date_literal(dt.date.min)
    max_date = date_literal(dt.date.max)
    return least(greatest(to_date(timestamp), min_date), max_date)


def plus_days(date: dt.date, days: int) -> dt.date:
    """Add ``days`` to ``date``, clamping the result to Python's date range."""
    return dt.date.fromordinal(
        min(max(date.toordinal() + days, 1), dt.date.max.toordinal())
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, or 0 if negative or either input is null."""
    return greatest(seconds_between(start, end), lit(0))


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``elapsed_seconds`` in minutes to two decimals. Sixtieths have no rounding ties."""
    return rint(elapsed_seconds(start, end) * (100 / MINUTE)) / 100


def plus_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return as_column(timestamp) + lit(seconds).cast("interval second")


def floor_time(timestamp: ColumnOrName, step_seconds: int = 1) -> Column:
    """Floor ``timestamp`` to a multiple of ``step_seconds``, which should divide a day evenly."""
    origin = timestamp_ntz_literal(dt.date.min)
    seconds = seconds_between(origin, timestamp)
    return plus_seconds(
        origin, seconds if step_seconds == 1 else seconds - seconds % step_seconds
    )


def to_second_number(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to whole seconds since 0001-01-01. Integers are cheaper to process."""
    return seconds_between(timestamp_ntz_literal(dt.date.min), timestamp)


def from_second_number(second_number: ColumnOrName) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp."""
    return plus_seconds(timestamp_ntz_literal(dt.date.min), as_column(second_number))


def to_hour_number(timestamp: ColumnOrName) -> Column:
    """Convert a non-null timestamp to hours since 0001-01-01, clamped like ``to_clamped_date``."""
    return second_to_hour_number(to_second_number(timestamp))


def second_to_hour_number(second_number: ColumnOrName) -> Column:
    """Convert a non-null ``second_number`` to a clamped hour number (see ``to_hour_number``)."""
    hours = floor(as_column(second_number) / HOUR)
    max_hour = date_to_hour_number(dt.date.max) + DAY_HOURS - 1
    return least(greatest(hours, lit(0)), lit(max_hour)).cast("int")


def date_to_hour_number(date: dt.date) -> int:
    """Return the hours from 0001-01-01 to the start of ``date``."""
    return (date.toordinal() - 1) * DAY_HOURS


def date_of_hour(hour: int) -> dt.date:
    """Convert hours since 0001-01-01 to a date."""
    return dt.date.fromordinal(hour // DAY_HOURS + 1)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def merge_periods(periods: Iterable[Sequence[dt.date]]) -> Periods:
    """Sort inclusive date ranges and merge overlapping or adjacent ones."""
    merged: list[list[dt.date]] = []
    for start, end in sorted(periods):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def in_date_ranges(date: str, ranges: Iterable[Sequence[dt.date]]) -> Column:
    """Check whether a date column is in any inclusive range. Supports predicate pushdown."""
    merged = merge_periods(ranges)
    predicates = (
        f"`{date}` >= DATE '{start}' AND `{date}` <= DATE '{end}'"
        for start, end in merged
    )
    return expr(" OR ".join(predicates) or "false")


def in_dates(date: str, dates: Iterable[dt.date]) -> Column:
    """Check whether a date column matches one of ``dates``."""
    return in_date_ranges(date, ((day, day) for day in dates))


def shift_name(timestamp: ColumnOrName) -> Column:
    """Return the name of the shift that contains ``timestamp``."""
    hour_offset = pmod(F.hour(timestamp) - FIRST_SHIFT_HOUR, 24)
    return lit(list(SHIFTS))[(hour_offset / SHIFT_HOURS).cast("int")]


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a whole-second timestamp as ``HH:mm:ss``."""
    return substring(as_column(timestamp).cast("string"), -8, 8)


def is_time_of_day(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly ``HH:mm:ss``, with optional fractional seconds."""
    return as_column(text).rlike(_TIME_OF_DAY_PATTERN)


def combine_date_time(date: ColumnOrName, text: ColumnOrName) -> Column:
    """Combine ``date`` with a string that passes ``is_time_of_day``, truncated to seconds."""
    return plus_seconds(as_column(date).cast("timestamp_ntz"), _second_of_day(text))


def date_time_to_second_number(date: ColumnOrName, text: ColumnOrName) -> Column:
    """Compute ``to_second_number(combine_date_time(...))`` without the intermediate timestamp."""
    days = datediff(date, date_literal(dt.date.min)).cast("bigint")
    return days * DAY + _second_of_day(text)


def _second_of_day(text: ColumnOrName) -> Column:
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hours * HOUR + minutes * MINUTE + seconds


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
