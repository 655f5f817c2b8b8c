"""Calendar bucketing of request dates: day, week and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.names import _col


def parse_day(c) -> Column:
    """Calendar date of an ISO date or date-time text; a time part is ignored.

    Text that is not an ISO date fails the job (ANSI cast).
    """
    return F.to_date(_col(c))


def weekday(d) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d))


def week_ending(d) -> Column:
    """The Sunday on or after the date (a Sunday maps to itself)."""
    d = _col(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_of(d) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def normalize_period(by: str) -> str:
    """'W' or 'M' in either case; anything else is an error."""
    if not isinstance(by, str) or by.upper() not in ("W", "M"):
        raise ValueError(f"report period must be 'W' or 'M', got {by!r}")
    return by.upper()


def period_label(by: str) -> str:
    return "Weekly" if normalize_period(by) == "W" else "Monthly"


def period_of(day, by: str, week: str = "ending") -> Column:
    """Period text of a date: week as ``yyyy-MM-dd`` or month as ``yyyy-MM``.

    ``week='ending'`` buckets weeks by their Sunday, ``week='start'`` by their Monday.
    """
    if normalize_period(by) == "M":
        return month_of(day)
    bucket = week_ending(day) if week == "ending" else week_start(day)
    return F.date_format(bucket, "yyyy-MM-dd")
