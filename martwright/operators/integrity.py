"""Referential integrity checks, since Parquet does not enforce foreign keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.rows import with_match_flag, build_lookup_table


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``child.column`` is null or references a ``parent.parent_column`` value."""

    child: str
    column: str
    parent: str
    parent_column: str


def is_rejected() -> Column:
    """True if ``validate_foreign_keys`` found a violation in the row."""
    return F.size("reasons") > 0


def validate_foreign_keys(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parents: Mapping[str, DataFrame],
    unique_parents: Collection[str] = (),
) -> DataFrame:
    """Add ``reasons``, the row's violated foreign key columns sorted by name, and ``cascaded``.

    If a parent table has itself been validated, a reference to one of its rejected rows is also a
    violation. ``cascaded`` is true when all of a row's violations are of that kind. Tables listed
    in ``unique_parents`` are known to have unique keys, so they skip deduplication.
    """
    joined, reasons, parents_exist = df, [], []
    for fk in sorted(foreign_keys, key=lambda fk: fk.column):
        parent = parents[fk.parent]
        accepted_column = f"_{fk.column}_accepted"
        is_accepted = ~is_rejected() if "reasons" in parent.columns else F.lit(True)
        parent_keys = parent.select(
            F.col(fk.parent_column).alias(fk.column), is_accepted.alias(accepted_column)
        )
        if fk.parent not in unique_parents:
            parent_keys = build_lookup_table(
                parent_keys, [fk.column], F.max(accepted_column).alias(accepted_column)
            )
        joined = joined.join(parent_keys, fk.column, "left")
        is_null = F.col(fk.column).isNull()
        reasons.append(F.when(~F.coalesce(accepted_column, is_null), fk.column))
        parents_exist.append(is_null | F.col(accepted_column).isNotNull())
    violations = F.array_except(F.array(*reasons), F.array(F.lit(None))).cast(
        "array<string>"
    )
    cascaded = reduce(and_, parents_exist, F.size(violations) > 0)
    return joined.select(
        *df.columns, violations.alias("reasons"), cascaded.alias("cascaded")
    )


def nullify_dangling_references(
    df: DataFrame, column: str, key: str, clear_all: bool = False
) -> DataFrame:
    """Set a self-referencing ``column`` to null where it matches no row's unique ``key``.

    ``clear_all`` nullifies every reference, for sources whose hierarchy is unreliable.
    """
    if clear_all:
        return df.withColumn(column, F.lit(None).cast(df.schema[column].dataType))
    flagged = with_match_flag(df, df.select(F.col(key).alias(column)), "_found")
    return flagged.withColumn(column, F.when(F.col("_found"), F.col(column))).drop(
        "_found"
    )
