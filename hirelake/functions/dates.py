"""Date parsing and calendar arithmetic."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    contains,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    format_string,
    ifnull,
    last_day,
    least,
    lit,
    make_date,
    pmod,
    regexp_replace,
    substring,
    trunc,
    try_to_date,
    when,
)

from hirelake.functions.text import folded, trim_if_matches

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"


def iso_date(text: Column | str) -> Column:
    """Trim and parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    # Spark parses much faster without a format, but then accepts "2024" or a trailing time, so validate by regex first.
    return try_to_date(trim_if_matches(text, _YEAR + "-[0-9]{2}-[0-9]{2}"))


def _parse_slash_date(text: Column | str, pattern: str, iso_replacement: str) -> Column:
    return try_to_date(
        regexp_replace(trim_if_matches(text, pattern), pattern, iso_replacement)
    )


def parse_day_first_date(text: Column | str) -> Column:
    """Trim and parse a day/month/year date, returning null if it is invalid."""
    return _parse_slash_date(text, f"{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1")


def parse_month_first_date(text: Column | str) -> Column:
    """Trim and parse a month/day/year date, returning null if it is invalid."""
    return _parse_slash_date(text, f"{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2")


def mixed_date(text: Column | str) -> Column:
    """Parse a date by trying ISO, day-first and month-first formats in order, so ``05/04/2024`` is 5 April."""
    return coalesce(
        iso_date(text), parse_day_first_date(text), parse_month_first_date(text)
    )


def is_ambiguous_date(text: Column | str) -> Column:
    """Check whether day-first and month-first parsing give two different valid dates. Never returns null."""
    dates_differ = contains(text, lit("/")) & (
        parse_day_first_date(text) != parse_month_first_date(text)
    )
    return ifnull(dates_differ, lit(False))


def date_key(day: Column, start: date, end: date) -> Column:
    """Return the integer ``yyyyMMdd`` key for a date between ``start`` and ``end`` inclusive, otherwise null."""
    return when(
        day.between(start, end),
        F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day),
    )


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between ``start`` and ``end``, so 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, such as ``2025-03``."""
    return date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label in the finance plan's format, such as ``Q1_2025``."""
    return format_string("Q%d_%04d", F.quarter(day), F.year(day))


def quarter_start(label: Column | str) -> Column:
    """Parse a case-insensitive ``Qn_YYYY`` label into the quarter's first day, returning null if it is invalid."""
    normalized = folded(label)
    quarter = substring(normalized, 2, 1).try_cast("int")
    year = substring(normalized, 4, 4).try_cast("int")
    return when(
        normalized.rlike(rf"^q[1-4]_{_YEAR}\z"),
        make_date(year, quarter * 3 - 2, lit(1)),
    )


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the calendar quarter containing the date."""
    return last_day(add_months(trunc(day, "quarter"), 2))


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(day, dayofweek(day) - 1)


def working_days(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""

    def count_weekdays_through(day: Column | str) -> Column:
        days_since_ref_monday = datediff(day, lit(date(2024, 1, 1)))
        return floor(days_since_ref_monday / 7) * 5 + least(
            pmod(days_since_ref_monday, 7) + 1, lit(5)
        )

    return (count_weekdays_through(end) - count_weekdays_through(start)).cast("int")


def week_number(day: Column | str) -> Column:
    """Return the non-ISO week of the year, where weeks start on Sunday and week 1 contains 1 January."""
    return (floor(datediff(day, week_start(trunc(day, "year"))) / 7) + 1).cast("int")


def shift_months(day: date, months: int) -> date:
    """Shift a Python date by whole months, clamping the day to the end of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def quarter_ends(min_date: date, max_date: date) -> list[date]:
    """List the calendar quarter-end dates between two Python dates, inclusive."""
    starts = (
        date(year, month, 1)
        for year in range(min_date.year, max_date.year + 1)
        for month in (1, 4, 7, 10)
    )
    ends = (shift_months(start, 3) - timedelta(days=1) for start in starts)
    return [end for end in ends if min_date <= end <= max_date]
