"""Date arithmetic and formatting, with no time zone conversions."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.literals import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400.0


def epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC, as a double."""
    return F.unix_date(date) * _SECONDS_PER_DAY


def is_before(value: ColumnOrName, day: dt.date) -> Column:
    """Check whether a date or timestamp without time zone is before the start of ``day``."""
    return as_column(value) < F.lit(day.isoformat()).cast("date")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_day(date: ColumnOrName) -> Column:
    """Encode the month and day as an MMDD integer, e.g. 331 for 31 March."""
    return F.month(date) * 100 + F.dayofmonth(date)


def split_month_day(value: Column) -> tuple[Column, Column]:
    """Split a ``month_day`` integer into its month and day."""
    return (value / 100).cast("int"), value % 100


def build_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or null if invalid (e.g. 29 February in a non-leap year)."""
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = F.when(month == 2, 28 + is_leap.cast("int")).when(
        month.isin(4, 6, 9, 11), 30
    )
    is_valid = month.between(1, 12) & day.between(1, days_in_month.otherwise(31))
    return F.when(is_valid, F.make_date(year, month, day))


def years_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of calendar years from ``first`` to the later date ``last``, inclusive."""
    return F.sequence(F.year(first), F.year(last))


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp without time zone to the Monday of its week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def quarter_label(date: ColumnOrName) -> Column:
    """Format a date as its calendar quarter, e.g. ``2023Q1``."""
    return F.concat(
        F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string")
    )


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(date).cast("string")
