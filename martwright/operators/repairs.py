"""Data repairs with an audit trail.

Repairing ``region`` adds the audit column ``region_fix``. It is null for unchanged rows, and
otherwise holds the old value and the repair method. The repaired table and its fix log are derived
from the same rows, so they are always consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trace_of(column: str) -> str:
    """Return the name of the audit column that records repairs to ``column``."""
    return f"{column}_fix"


def repair(
    df: DataFrame,
    column: str,
    is_invalid: Column,
    replacement: Column,
    method: Column | str,
) -> DataFrame:
    """Set ``column`` to ``replacement`` where ``is_invalid`` holds and it is not a null replacement."""
    old_value = F.col(column)
    should_repair = is_invalid & replacement.isNotNull()
    audit_record = F.struct(old_value.alias("old_value"), F.lit(method).alias("method"))
    return df.withColumns(
        {
            column: F.when(should_repair, replacement).otherwise(old_value),
            trace_of(column): F.when(should_repair, audit_record),
        }
    )


def was_repaired(column: str) -> Column:
    """True if ``column`` was repaired in the row."""
    return F.col(trace_of(column)).isNotNull()


def repair_method(column: str) -> Column:
    """Return the method used to repair ``column``, or null if it was not repaired."""
    return F.col(trace_of(column))["method"]


def value_before_repair(column: str) -> Column:
    """Return the value of ``column`` before any repair."""
    old_value = F.col(trace_of(column))["old_value"]
    return F.when(was_repaired(column), old_value).otherwise(F.col(column))


def repaired_columns(df: DataFrame) -> list[str]:
    """List the columns that have a repair audit column."""
    return [name for name in df.columns if trace_of(name) in df.columns]


def drop_repair_metadata(df: DataFrame) -> DataFrame:
    """Drop the audit columns, restoring the original schema."""
    return df.drop(*map(trace_of, repaired_columns(df)))


def fix_log(
    df: DataFrame, column: str, row_key: Column, display_type: str = "string"
) -> DataFrame:
    """Return one row per repaired value of ``column``, with the old and new values as strings.

    Values are cast to ``display_type`` before being cast to string.
    """
    return df.filter(was_repaired(column)).select(
        row_key.cast("string").alias("row_key"),
        F.lit(column).alias("column_name"),
        value_before_repair(column)
        .try_cast(display_type)
        .cast("string")
        .alias("old_value"),
        F.col(column).try_cast(display_type).cast("string").alias("new_value"),
        repair_method(column).alias("method"),
    )
