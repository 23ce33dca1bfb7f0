"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, datediff, lit, to_date, trunc

from tillroll.model import TIMESTAMP


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def months_before(day: date, months: int) -> date:
    """Subtract whole months from a date. Days past the end of the target month roll over into the next month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1) + timedelta(days=day.day - 1)


def start_of_day(day: date) -> Column:
    """Return the start of the day as a timestamp literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast(TIMESTAMP)


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a formatted string."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    return date_format(to_date(timestamp), "yyyy-MM")


def month_partition(timestamp: str) -> Column:
    """Return a non-null partition value: the month as ``yyyy-MM``, or ``undated`` for null timestamps."""
    return coalesce(month_label(timestamp), lit("undated"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
