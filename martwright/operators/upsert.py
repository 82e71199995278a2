"""Upserts of a keyed table from any number of ordered batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.rows import union_all


def build_upsert_changelog(
    existing: DataFrame, changes: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to the ``existing`` rows in batch order and return a changelog.

    ``changes`` must be unique on ``key`` and ``loaded_at``. If the key already exists at that point,
    the change updates only its ``measures``. Otherwise it is inserted, unless its ``blocker`` column
    holds a reject reason. ``existing`` only needs to contain the changed keys.

    The result has one row per change: its ``action`` (``update``, ``insert`` or ``reject``), the
    columns of ``existing`` after the change, the previous measures (``before``), the running update
    count (``overwrites``), and ``is_last``, which flags the final change of each key. All batches
    share one shuffle, and each window partition holds one row per batch.
    """
    immutable_columns = [
        name for name in existing.columns if name not in (*key, *measures)
    ]
    key_window = Window.partitionBy(*key).orderBy("loaded_at")
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    insert_candidate = F.when(
        F.col("blocker").isNull(), F.struct("loaded_at", *immutable_columns)
    )
    action = (
        F.when(F.col("_origin").isNull(), "reject")
        .when(F.col("_origin.loaded_at").eqNullSafe(F.col("loaded_at")), "insert")
        .otherwise("update")
    )
    is_update = F.col("action") == "update"
    return (
        union_all([existing, changes])
        .withColumn(
            "_origin", F.first(insert_candidate, ignorenulls=True).over(running_window)
        )
        .withColumn("action", action)
        .withColumns(
            {
                **{name: F.col("_origin")[name] for name in immutable_columns},
                "before": F.when(
                    is_update, F.lag(F.struct(*measures)).over(key_window)
                ),
                "overwrites": F.count_if(is_update).over(running_window).cast("int"),
                "is_last": F.lead("loaded_at").over(key_window).isNull(),
            }
        )
        .filter("loaded_at IS NOT NULL")
        .drop("_origin")
    )


def merge_additive_totals(
    stored: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to a stored additive aggregate, keeping only the columns of ``increments``."""
    combined = stored.select(*increments.columns).unionByName(increments)
    sums = [F.sum(name).alias(name) for name in combined.columns if name not in key]
    return combined.groupBy(*key).agg(*sums)
