"""Exact ranks and order statistics within groups of any size.

A window function sorts each group in a single task. To avoid that, rows are first aggregated into
value counts, and the distinct values are assigned to narrow, ordered buckets (``_band``). Each
group has a bounded number of buckets, so a window over bucket totals is safe, and values are only
sorted within their bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.runtime import materialize

# Buckets are log-scaled, with a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1000


@dataclass(frozen=True)
class RankSpec:
    """The sort order of a ranking: non-null expressions, the first of which must be numeric."""

    by: Sequence[Column]
    descending: bool = False


def _band(value: Column) -> Column:
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def _count_preceding_rows(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")


def _bucket_offsets(bucketed: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each bucket's start and end row offsets in its group, and the group's ``total``."""
    start_offset = _count_preceding_rows(group_by, ["_band"])
    return (
        bucketed.groupBy(*group_by, "_band")
        .agg(F.sum("count").alias("count"))
        .select(
            *group_by,
            "_band",
            start_offset.alias("_band_start"),
            (start_offset + F.col("count")).alias("_band_end"),
            F.sum("count").over(Window.partitionBy(*group_by)).alias("total"),
        )
    )


def with_ranks(
    df: DataFrame, group_by: Sequence[str], rankings: Mapping[str, RankSpec]
) -> DataFrame:
    """Add one rank column per ranking within each non-null group; ties behave as in SQL ``RANK``.

    The input is materialized once. All rankings share one value-to-rank lookup table, in which
    each row populates only the sort key of its own ranking. That table is joined back to the input.
    """
    sort_keys = {
        f"_by_{name}": F.struct(
            *(part.alias(f"part{i}") for i, part in enumerate(ranking.by))
        )
        for name, ranking in rankings.items()
    }
    keyed = materialize(df.withColumns(sort_keys))
    ranking_id = F.col("_ranking")
    partition_by = [*group_by, "_ranking"]
    bucketed = (
        keyed.withColumn("_ranking", F.explode(F.lit(list(sort_keys))))
        .groupBy(
            *partition_by,
            *(
                F.when(ranking_id == key, value).alias(key)
                for key, value in sort_keys.items()
            ),
        )
        .count()
        .withColumn(
            "_band", F.coalesce(*(_band(F.col(key)["part0"]) for key in sort_keys))
        )
    )
    rows_below = F.col("_band_start") + _count_preceding_rows(
        [*partition_by, "_band"], list(sort_keys)
    )
    is_descending = ranking_id.isin(
        [f"_by_{name}" for name, ranking in rankings.items() if ranking.descending]
    )
    preceding_rows = F.when(
        is_descending, F.col("total") - rows_below - F.col("count")
    ).otherwise(rows_below)
    # The window needs the values shuffled by bucket anyway, so a broadcast would save nothing.
    with_offsets = bucketed.join(
        _bucket_offsets(bucketed, partition_by).hint("merge"), [*partition_by, "_band"]
    )
    ranks = materialize(
        with_offsets.select(
            *partition_by, *sort_keys, (preceding_rows + 1).cast("int").alias("_rank")
        )
    )

    ranked = keyed
    for name, key in zip(rankings, sort_keys, strict=True):
        rank_lookup = ranks.filter(ranking_id == key).select(
            *group_by, key, F.col("_rank").alias(name)
        )
        ranked = ranked.join(rank_lookup, [*group_by, key], "left")
    return ranked.select(*df.columns, *rankings)


def order_statistics(
    histogram: DataFrame, group_by: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``total`` row count and exact values at the given ascending positions.

    ``histogram`` holds the group columns, a non-null ``value`` and its ``count``. It is read more
    than once, so it should be materialized. Positions are 1-based expressions over ``total``. Only
    the buckets that contain a requested position are sorted.
    """
    bucketed = histogram.withColumn("_band", _band(F.col("value")))
    start = F.col("_band_start")
    end = F.col("_band_end")
    contains_position = reduce(
        or_, ((start < pos) & (pos <= end) for pos in positions.values())
    )
    candidates = bucketed.join(
        _bucket_offsets(bucketed, group_by).filter(contains_position),
        [*group_by, "_band"],
    )
    with_offsets = candidates.withColumn(
        "_below", start + _count_preceding_rows([*group_by, "_band"], ["value"])
    )
    rows_below = F.col("_below")
    value_aggs = [
        F.max(
            F.when(
                (rows_below < pos) & (pos <= rows_below + F.col("count")),
                F.col("value"),
            )
        ).alias(name)
        for name, pos in positions.items()
    ]
    return with_offsets.groupBy(*group_by).agg(
        F.max("total").alias("total"), *value_aggs
    )
