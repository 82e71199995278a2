"""Column expressions for strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(column) if isinstance(column, str) else column


def sql_text(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    if value is None:
        return "string(NULL)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_to_empty(column: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column, F.lit(""))


def is_null_or_empty(column: Column | str) -> Column:
    """Return true for null or empty strings. A string of spaces is not empty."""
    return null_to_empty(column) == ""


def is_blank(column: Column | str) -> Column:
    """Return true for null, empty or space-only strings. Tabs do not count as blank."""
    return F.trim(null_to_empty(column)) == ""


def strip_whitespace(column: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(column, F.lit(" \t\r\n"))


def recode(
    column: Column | str, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Replace exact matches using a small mapping; other values are kept, or set to ``default``."""
    column = as_column(column)
    replacements = [F.when(column == old, new) for old, new in mapping.items()]
    return F.coalesce(*replacements, column if default is None else default)


def to_snake_case(
    header: Column | str,
    overrides: Mapping[str, str] | None = None,
    split_id: bool = True,
) -> Column:
    """The column name for a header such as ``orderID``, ``Order ID`` or ``Density (P/Km2)``.

    ``overrides`` renames lower-cased names whose words cannot be told apart. ``split_id`` turns
    ``orderid`` into ``order_id``; switch it off for headers such as ``paid``.
    """
    header = as_column(header)
    without_unit = F.regexp_replace(
        F.substring_index(header, "(", 1), r"(?U)\A\s+|\s+\z", ""
    )
    name = F.when(header.contains("("), without_unit).otherwise(header)
    name = F.regexp_replace(name, r"(?U)[-\s./:]+|(?<=[a-z0-9])(?=[A-Z])", "_")
    if split_id:
        name = F.regexp_replace(name, r"(?<=[A-Za-z])(?=[iI][dD]\z)", "_")
    # Bind the name to a lambda variable so it is evaluated once, not once per override.
    name = F.transform(
        F.array(F.lower(name)), lambda lowered: recode(lowered, overrides or {})
    )[0]
    return F.regexp_replace(name, "__+", "_")
