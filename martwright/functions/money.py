"""Exact decimal arithmetic for monetary amounts.

Floating-point sums depend on summation order, which can break a tie in a ranking. Amounts
therefore stay decimal until the final output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import as_column

_DIGIT_GROUP_BASE = 10**8
_NUM_DIGIT_GROUPS = 5


def line_amount(struct_col: str | None = None) -> Column:
    """Compute the unrounded ``unit_price * quantity * (1 - discount)`` of a row or struct column."""
    prefix = f"{struct_col}." if struct_col else ""
    return F.expr(
        f"CAST({prefix}unit_price * {prefix}quantity * (1 - {prefix}discount) AS decimal(30,6))"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(part: Column | str, total: Column | str, default: float = 0.0) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``default`` if ``total`` is null or <= 0."""
    part, total = as_column(part), as_column(total)
    return F.when(
        total > 0, (part * 100).cast("double") / total.cast("double")
    ).otherwise(default)


def divide_and_round(total: Column | str, count: Column | str) -> Column:
    """Round the exact value of ``total / count`` to two decimal places, half away from zero.

    Decimal division already rounds, and double rounding can be off by a cent. Subtracting the
    remainder first makes the quotient exact at three decimal places.
    """
    total, count = as_column(total), as_column(count)
    return F.round((total - total % (count * Decimal("0.001"))) / count, 2).cast(
        "decimal(38,2)"
    )


def ratio_sort_keys(numerator: Column | str, denominator: Column | str) -> list[Column]:
    """Return sort keys for the exact ratio of a non-negative amount to a positive amount.

    The keys hold the quotient to 40 decimal places, computed by long division. That distinguishes
    any two unequal ratios of amounts below 10**14 with scale 6; a double holds only 16 digits.
    """
    divisor = as_column(denominator).cast("decimal(29,6)")
    base = F.lit(_DIGIT_GROUP_BASE).cast("decimal(9,0)")
    remainder = as_column(numerator).cast("decimal(29,6)")
    digit_groups = []
    for _ in range(_NUM_DIGIT_GROUPS):
        dividend = remainder * base
        remainder = dividend % divisor
        digit_groups.append((dividend - remainder) / divisor)
    return [digit_groups[0], *(group.cast("bigint") for group in digit_groups[1:])]
