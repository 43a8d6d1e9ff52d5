"""Date arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.settings import PERIOD_START


def event_date(time_col: str = "event_time") -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def date_literal(day: date) -> Column:
    """Build a date literal via a string, since `lit` fails for a mistyped year such as 0214."""
    return F.lit(day.isoformat()).cast("date")


def is_any_of(day: Column, days: Iterable[date]) -> Column:
    """Return whether a date column matches any of the given dates."""
    return day.isin([date_literal(value) for value in days])


def midnight(day: date) -> Column:
    """Return 00:00 on `day` as a literal that allows predicate pushdown."""
    return date_literal(day).cast("timestamp_ntz")


def day_offset(time_col: str = "event_time", origin: date = PERIOD_START) -> Column:
    """Return calendar days from `origin` to a timestamp or date column; negative if earlier."""
    return F.datediff(event_date(time_col), F.lit(origin))


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock hours between two hour-aligned timestamp columns."""
    days = F.datediff(event_date(end_col), event_date(start_col)).cast("long")
    return days * 24 + F.hour(end_col) - F.hour(start_col)


def date_array(days: Iterable[date]) -> Column:
    """Build an array literal, typed as `array<date>` even when empty."""
    return F.lit([day.isoformat() for day in days]).cast("array<date>")
