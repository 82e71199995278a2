"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.runtime import materialize

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_row_numbers(df: DataFrame, column: str, after: int = 0) -> DataFrame:
    """Materialize the rows and number them ``after + 1, after + 2, ...`` in physical order.

    A global ``row_number`` would send every row through one task. Instead, each partition numbers
    its own rows, offset by the sizes of the preceding partitions. Materializing first keeps the
    numbers stable across later reads, even if executors are lost.
    """
    materialized = materialize(df.withColumn(column, F.monotonically_increasing_id()))
    row_number = F.col(column) % (1 << _ROW_BITS) + (after + 1)
    if len(materialized.inputFiles()) > 1:
        partition_id = F.shiftright(column, _ROW_BITS).cast("int")
        sizes = dict(
            materialized.groupBy(partition_id).count().collect()
        )  # one row per partition
        offsets = accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
        )
        row_number += F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id
        ]
    return materialized.select(row_number.alias(column), *df.columns)


def with_surrogate_keys(
    df: DataFrame, column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive keys from ``after + 1``, sorted by ``order_by`` ascending, nulls first."""
    return with_row_numbers(df.orderBy(*order_by), column, after)


def get_max_key(df: DataFrame, column: str) -> int:
    """Return the maximum key, or 0 for an empty table."""
    return df.agg(F.max(column)).first()[0] or 0
