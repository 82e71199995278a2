"""Date expressions that are independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import as_column

SECONDS_PER_YEAR = 31_557_600  # 365.25 days


def local_time(moment: datetime | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    timestamp_str = moment.isoformat() if isinstance(moment, datetime) else moment
    return F.lit(timestamp_str).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: Column | str) -> Column:
    """Convert a yyyymmdd integer key to a date."""
    key = as_column(key)
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def year_and_quarter(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``quarter`` columns from a date."""
    return [F.year(date_col).alias("year"), F.quarter(date_col).alias("quarter")]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of elapsed 365.25-day years, truncated toward zero."""
    return F.call_function(
        "div", seconds_between(start, end), F.lit(SECONDS_PER_YEAR)
    ).cast("int")
