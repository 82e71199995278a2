"""Small relational helpers shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows without a Python worker."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    parsed = F.from_json(rows_json, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters don't recompute them.

    Spark pushes a filter below a projection by inlining each expression wherever it is referenced.
    It cannot push such a filter below a generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast exact amounts to double. Use only as the last step before returning a result."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``.

    Partial aggregation reduces hot keys before the shuffle.
    """
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_values)


def build_lookup_table(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a large table that may be skewed on that key.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle, and a plain ``groupBy(key)`` would feed the join without one. Grouping by a
    struct of the key gives the same rows but makes the join do its own shuffle. A small result is
    broadcast as usual.
    """
    key_struct = F.struct(*key).alias("_key")
    if not aggregates:
        return df.select(key_struct).distinct().select("_key.*")
    grouped = df.groupBy(key_struct).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate the output of a join whose key may be skewed.

    A plain ``distinct`` would reuse the join's partitioning, which prevents AQE from splitting
    skewed partitions.
    """
    return build_lookup_table(df, df.columns)


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct values of a column as a lookup table, optionally renamed to ``alias``."""
    alias = alias or column
    return build_lookup_table(df.select(F.col(column).alias(alias)), [alias])


def with_match_flag(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true if the row matches one of the distinct ``keys``. Nulls never match."""
    joined = df.join(keys.withColumn(flag_column, F.lit(True)), keys.columns, "left")
    return joined.select(*df.columns, F.col(flag_column).isNotNull().alias(flag_column))


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    other_keys = other.select(*(F.col(name).alias(f"_known_{name}") for name in key))
    join_conditions = [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in key]
    return df.join(other_keys, join_conditions, "left_anti")
