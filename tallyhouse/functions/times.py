"""Date and time helpers that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if value.tzinfo is not None:
        raise ValueError(
            f"{value} has a time zone, but the warehouse keeps wall-clock times"
        )
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def get_window_start_date(end_date: date, days: int) -> date:
    """Return the start date of a window of ``days`` calendar days ending on ``end_date``, inclusive."""
    if days < 1:
        raise ValueError("a period has at least one day")
    return end_date - timedelta(days=days - 1)


def explode_date_range(end_date: date, days: int) -> Column:
    """Generate one row per date in a window of ``days`` calendar days ending on ``end_date``, inclusive."""
    return F.explode(
        F.sequence(F.lit(get_window_start_date(end_date, days)), F.lit(end_date))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
