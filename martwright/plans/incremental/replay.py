"""Rollback and replay support for late-arriving batches.

The warehouse retains every delta row it has received and the values each merge overwrote, which is
enough to roll the star schema back to before any batch. Replaying the retained rows then gives the
same result as an in-order merge, at a cost that scales with those batches, not the whole warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.mart import Run
from martwright.operators import checks
from martwright.operators.rows import build_lookup_table, union_all
from martwright.plans.incremental.batches import (
    between,
    has_pending_batches,
    get_latest_batch,
    filter_from_batch,
)
from martwright.plans.incremental.facts import amount_delta
from martwright.plans.sales import CUSTOMER_HISTORY, LINE_KEY, MEASURES, with_amount
from martwright.plans.star.facts import FACT_KEYS
from martwright.plans.star.load import (
    CANCELLED_TABLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    MERGE_LOG,
    REJECTED_LINES,
)
from martwright.runtime import ParallelTasks, run_in_parallel, materialize
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store
from martwright.sources.tables import Tables

RECEIVED_TABLES = {name: f"history/{name}" for name in DELTA_BATCH_ENTITIES}
FACT_CHANGES = "history/fact_changes"
REGION_PATCHES = "history/region_patches"

# Tables with one row per batch and event. A rollback just deletes the rolled-back batches' rows.
_LOG_TABLES = (
    MERGE_LOG,
    REJECTED_LINES,
    FACT_CHANGES,
    REGION_PATCHES,
    *CANCELLED_TABLES.values(),
)


def fact_changes(changelog: DataFrame) -> DataFrame:
    """Return applied changelog rows with their old measures (``before``) and amount ``change``."""
    keys = [name for name in FACT_KEYS if name in changelog.columns]
    columns = (
        "loaded_at",
        *LINE_KEY,
        *keys,
        "action",
        "before",
        amount_delta().alias("change"),
    )
    return changelog.filter("action != 'reject'").select(*columns)


def keep_received(store: Store, name: str, rows: DataFrame, through: str) -> None:
    """Append a delta table's new batches, up to ``through``, to its history table."""
    if has_pending_batches(store, RECEIVED_TABLES[name], through):
        store.append(
            RECEIVED_TABLES[name],
            between(rows, store.mark(RECEIVED_TABLES[name]), through),
            through,
        )


def unmerged_rows(store: Store, name: str, incoming: DataFrame) -> DataFrame:
    """Return history rows past the fact watermark and incoming rows past the history watermark."""
    history_watermark = store.mark(RECEIVED_TABLES[name])
    new_rows = between(incoming, history_watermark)
    if not has_pending_batches(store, FACT_SALES, history_watermark):
        return new_rows
    return between(
        store.read(RECEIVED_TABLES[name]), store.mark(FACT_SALES)
    ).unionByName(new_rows)


def store_late_rows(store: Store, run: Run, incoming: Tables) -> str | None:
    """Store and report late-arriving rows. Return the earliest affected batch, if any."""

    def find_late_rows(name: str) -> DataFrame:
        candidates = between(incoming[name], None, store.mark(RECEIVED_TABLES[name]))
        unseen_rows = candidates.join(
            store.read(RECEIVED_TABLES[name]), ["loaded_at", "row_id"], "left_anti"
        )
        return materialize(unseen_rows.select(*candidates.columns))

    if not all(map(store.exists, RECEIVED_TABLES.values())):
        return None
    late_rows = run_in_parallel(store.spark, RECEIVED_TABLES, find_late_rows)
    batch_times = union_all(df.select("loaded_at") for df in late_rows.values())
    earliest_batch = batch_times.agg(F.min("loaded_at").cast("string")).first()[0]
    if earliest_batch:
        late_counts = batch_times.groupBy("loaded_at").agg(
            *(F.count("*").alias(n) for n in ("total", "violations"))
        )
        findings = checks.with_check_key(late_counts, "star", "batch_in_order")
        run.record(
            checks.apply_grading(
                findings, checks.grade_on_any_violation(checks.WARNING)
            )
        )
        run_in_parallel(
            store.spark,
            late_rows,
            lambda name: store.append(RECEIVED_TABLES[name], late_rows[name]),
        )
    return earliest_batch


def roll_back_to_before(store: Store, batch: str) -> None:
    """Roll the star schema and its logs back to before ``batch``. Earlier rows keep their keys."""

    def filter_before_batch(df: DataFrame, column: str = "loaded_at") -> DataFrame:
        return df.filter(F.col(column).isNull() | (F.col(column) < local_time(batch)))

    with ParallelTasks(store.spark) as tasks:
        if store.exists(FACT_CHANGES):
            tasks.submit(
                _roll_back_fact_changes,
                store,
                filter_from_batch(store.read(FACT_CHANGES), batch),
            )
        patches = (
            filter_from_batch(store.read(REGION_PATCHES), batch)
            if store.exists(REGION_PATCHES)
            else None
        )
        tasks.submit(_roll_back_versions, store, batch, patches)
        if store.exists(DIM_GEOGRAPHY):
            tasks.submit(
                store.rewrite,
                DIM_GEOGRAPHY,
                lambda df: filter_before_batch(df, "first_loaded_at"),
            )
        for log_table in filter(store.exists, _LOG_TABLES):
            tasks.submit(store.rewrite, log_table, filter_before_batch)
        batch_times = union_all(
            store.read(table).select("loaded_at") for table in RECEIVED_TABLES.values()
        )
        previous_batch = get_latest_batch(filter_before_batch(batch_times)) or ""
    for table in filter(
        store.exists, (DIM_DATE, DIM_GEOGRAPHY, DIM_CUSTOMER, FACT_SALES)
    ):
        store.advance(table, min(previous_batch, store.mark(table) or ""))
    store.forget("progress/")


def _roll_back_fact_changes(store: Store, changes: DataFrame) -> None:
    earliest_values = [
        F.min_by(name, "loaded_at").alias(name) for name in ("action", "before")
    ]
    undo_records = materialize(
        changes.groupBy(*LINE_KEY).agg(*earliest_values, F.count("*").alias("undone"))
    )
    restored_columns = {name: F.coalesce(f"before.{name}", name) for name in MEASURES}
    restored_columns["updates"] = F.expr("int(updates - coalesce(undone, 0))")

    def restore_facts(facts: DataFrame) -> DataFrame:
        retained_facts = facts.join(undo_records, LINE_KEY, "left").filter(
            "action IS DISTINCT FROM 'insert'"
        )
        return with_amount(retained_facts.withColumns(restored_columns)).select(
            *facts.columns
        )

    store.rewrite(FACT_SALES, restore_facts, near=undo_records, key=LINE_KEY)


def _roll_back_versions(store: Store, batch: str, patches: DataFrame | None) -> None:
    affected_dfs = [
        filter_from_batch(store.read(DIM_CUSTOMER), batch),
        *([] if patches is None else [patches]),
    ]

    def restore_versions(versions: DataFrame) -> DataFrame:
        prior_versions = CUSTOMER_HISTORY.as_before(versions, local_time(batch))
        if patches is None:
            return prior_versions
        join_key = ["customer_id", "version"]
        earliest_patch = F.min_by(F.struct("old_value"), "loaded_at")
        joined = prior_versions.join(
            build_lookup_table(patches, join_key, earliest_patch.alias("patch")),
            join_key,
            "left",
        )
        restored_region = F.expr("if(patch IS NULL, region, patch.old_value)")
        return joined.withColumn("region", restored_region).select(*versions.columns)

    store.rewrite(
        DIM_CUSTOMER,
        restore_versions,
        union_all(df.select("customer_id") for df in affected_dfs),
    )
