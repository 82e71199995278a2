"""Descriptive statistics and outlier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.functions.text import as_column
from martwright.operators.ranking import order_statistics
from martwright.operators.rows import create_literal_df, build_lookup_table, union_all
from martwright.runtime import materialize

# 2**14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_SKETCH_PRECISION = 14

_COLUMN_KEY = ["entity", "column_name"]


def distinct_sketch(column: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    column = as_column(column)
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_PRECISION
    )


def column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``non_null`` count and ``approx_distinct`` count in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("estimate"),
        )
        for name in df.columns
    ]
    return (
        df.agg(F.array(*column_stats).alias("measures"))
        .select(F.inline("measures"))
        .selectExpr(
            "column_name", "non_null", "least(estimate, non_null) AS approx_distinct"
        )
    )


def describe_columns(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact statistics of numeric columns as (entity, column_name, metric, value) rows.

    Each table is scanned once to build a histogram, from which all eight metrics are derived.
    """
    column_keys = [
        (entity, name) for entity, names in columns.items() for name in names
    ]

    def count_values(entity: str) -> DataFrame:
        first_index = column_keys.index((entity, columns[entity][0]))
        unpivoted = tables[entity].select(F.posexplode(F.array(*columns[entity])))
        counts = unpivoted.groupBy("pos", "col").count()
        return counts.selectExpr(
            f"pos + {first_index} AS number", "double(col) AS value", "count"
        )

    histogram = materialize(union_all(map(count_values, columns)))
    column_labels = create_literal_df(
        histogram.sparkSession,
        (
            {"number": n, "entity": e, "column_name": name}
            for n, (e, name) in enumerate(column_keys)
        ),
        "number int, entity string, column_name string",
    )
    median_positions = {
        "low": F.expr("(total + 1) div 2"),
        "high": F.expr("total div 2 + 1"),
    }
    medians = order_statistics(
        histogram.dropna(subset="value"), ["number"], median_positions
    )

    # Center on the median before squaring to avoid losing precision when the mean is large.
    count = F.col("count")
    non_null_count = F.max("total")
    deviation = F.col("value") - F.col("low")
    sum_of_squares = (
        F.sum(count * deviation * deviation)
        - F.pow(F.sum(count * deviation), 2) / non_null_count
    )
    metrics = {
        "rows": sum_or_zero(count),
        "nulls": sum_or_zero(F.when(F.col("value").isNull(), count)),
        "distinct": F.count("value"),
        "min": F.min("value"),
        "max": F.max("value"),
        "mean": F.sum(count * F.col("value")) / non_null_count,
        "stddev": F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)),
        "median": F.max((F.col("low") + F.col("high")) / 2),
    }
    with_medians = histogram.join(
        F.broadcast(medians), "number", "left"
    )  # one median per column
    return (
        union_all([with_medians, column_labels])
        .groupBy("number")
        .agg(
            *(F.max(label).alias(label) for label in _COLUMN_KEY),
            *(metric.cast("double").alias(name) for name, metric in metrics.items()),
        )
        .unpivot(_COLUMN_KEY, list(metrics), "metric", "value")
    )


def compute_iqr_fences(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    min_rows: int = 8,
    iqr_multiplier: int = 3,
    min_iqr_ratio: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Compute outlier fences for each measure, per group with at least ``min_rows`` rows.

    Each ``<measure>_fence`` holds the exact quartiles ``q1`` and ``q3``, and the bounds ``low`` and
    ``high``, which lie ``iqr_multiplier`` IQRs beyond them. The IQR is ``q3 - q1``, but at least
    ``min_iqr_ratio * abs(q3)``, so that near-constant groups do not flag every deviation.
    """
    unpivoted = df.select(
        *group_by, F.posexplode(F.array(*measures)).alias("measure", "value")
    )
    histogram = materialize(unpivoted.groupBy(*group_by, "measure", "value").count())
    positions = {
        "q1": F.expr("(total + 3) div 4"),
        "q3": F.expr("(3 * total + 3) div 4"),
    }
    quartiles = order_statistics(histogram, [*group_by, "measure"], positions)
    q1, q3 = F.col("q1"), F.col("q3")
    margin = F.greatest(q3 - q1, F.abs(q3) * min_iqr_ratio) * iqr_multiplier
    fence = F.struct(q1, q3, (q1 - margin).alias("low"), (q3 + margin).alias("high"))
    fences = [
        F.max(F.when(F.col("measure") == index, fence)).alias(f"{name}_fence")
        for index, name in enumerate(measures)
    ]
    return build_lookup_table(
        quartiles.filter(F.col("total") >= min_rows), group_by, *fences
    )


def find_outliers(
    df: DataFrame, fences: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return a row for each outlying ``measure``, with its ``value``, quartiles and ``side``."""

    def build_side_sql(name: str) -> str:
        return (
            f"CASE WHEN {name} < {name}_fence.low THEN 'low' "
            f"WHEN {name} > {name}_fence.high THEN 'high' END"
        )

    measure_structs = ", ".join(
        f"struct('{name}' AS measure, double({name}) AS value, double({name}_fence.q1) AS q1, "
        f"double({name}_fence.q3) AS q3, {build_side_sql(name)} AS side)"
        for name in measures
    )
    return (
        df.join(fences, list(group_by))
        .filter(f"coalesce({', '.join(map(build_side_sql, measures))}) IS NOT NULL")
        .selectExpr(*df.columns, f"inline(array({measure_structs}))")
        .filter("side IS NOT NULL")
    )
