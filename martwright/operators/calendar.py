"""Daily date spines and date dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_key


def build_date_spine(
    df: DataFrame,
    column: str,
    fallback: date,
    max_days: int = 10_000,
    truncate_to_years: int = 10,
) -> DataFrame:
    """Return one ``calendar_date`` per day from the minimum to the maximum date in ``column``.

    A range longer than ``max_days`` is treated as a data entry error and truncated to end
    ``truncate_to_years`` years after its start. With no dates, return one row for ``fallback``.
    """
    start_date = F.coalesce(F.min(column), F.lit(fallback))
    end_date = F.coalesce(F.max(column), F.lit(fallback))
    truncated_end = F.when(
        F.datediff(end_date, start_date) > max_days,
        F.add_months(start_date, 12 * truncate_to_years),
    )
    range_df = df.agg(
        F.sequence(start_date, truncated_end.otherwise(end_date)).alias("days")
    )
    return range_df.select(F.explode("days").alias("calendar_date"))


def build_sparse_date_spine(
    df: DataFrame, column: str, max_gap: int = 10_000
) -> DataFrame:
    """Return each distinct date in ``column`` as ``calendar_date``, filling the gaps between them.

    Gaps longer than ``max_gap`` days are left unfilled, so an outlier such as a mistyped century
    adds one row and drops none.
    """
    dates_df = df.agg(
        F.sort_array(F.collect_set(column)).alias("days")
    )  # At most one element per day
    intervals_df = dates_df.selectExpr(
        "inline(arrays_zip(days, slice(days, 2, size(days)))) AS (day, next)"
    )
    fill_end = F.when(F.datediff("next", "day") <= max_gap, F.date_sub("next", 1))
    return intervals_df.select(
        F.explode(F.sequence("day", F.coalesce(fill_end, "day"))).alias("calendar_date")
    )


def with_date_attributes(
    dates_df: DataFrame, month_names: Sequence[str], day_names: Sequence[str]
) -> DataFrame:
    """Derive the key and attributes of each ``calendar_date``. ``day_names`` starts on Monday."""
    day = F.col("calendar_date")
    return dates_df.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        F.lit(list(month_names))[F.month(day) - 1].alias("month_name"),
        F.lit(list(day_names))[F.weekday(day)].alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )
