"""Incrementally update a stored star schema from the delta batches.

All pending batches are merged in one pass, with the same result as merging them sequentially. Only
the fact partitions affected by their order lines are read and rewritten. The dimensions are
committed first, then the facts, each with a watermark recording the last merged batch. If a run
fails at any point, the next run reads the watermarks and processes only the remaining work.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_from_key, local_time
from martwright.functions.money import sum_or_zero
from martwright.mart import Run, logged_run
from martwright.operators import checks
from martwright.operators.keys import with_row_numbers
from martwright.operators.rows import cast_to_double, distinct_keys, union_all
from martwright.plans.incremental import audit, facts, repairs, replay
from martwright.plans.incremental.batches import (
    availability_results,
    summarize_batches,
    between,
    has_pending_batches,
    get_latest_batch,
)
from martwright.plans.incremental.customers import merge_customers
from martwright.plans.incremental.dimensions import extend_calendar, extend_geography
from martwright.plans.sales import LINE_KEY, MEASURES
from martwright.plans.star.facts import ORDER_COLUMNS, resolve_order_dimension_keys
from martwright.plans.star.load import (
    CANCELLED_TABLES,
    CORE_DIMENSIONS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    MERGE_LOG,
    REJECTED_LINES,
    build_star,
    register_star,
    read_stored_dimensions,
)
from martwright.runtime import ParallelTasks, materialize, attach_observation
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables


class UpdateStoppedError(BaseException):
    """Raised when an update is stopped on request. Like an interrupt, leaves the run in progress."""


@dataclass(frozen=True)
class _MergePass:
    """A single merge pass over the batches after the fact table's watermark."""

    store: Store
    run: Run
    cancel_on_negatives: bool
    repair: bool
    precedence: Sequence[str]
    stop_before_facts: bool

    def take_in(
        self, tables: Tables, through: str | None, previous_log: DataFrame | None = None
    ) -> None:
        """Merge up to ``through``. Batches in ``previous_log`` keep their ``applied`` status."""
        store = self.store
        run = self.run
        watermark = self.store.mark(FACT_SALES)
        unmerged = {
            name: replay.unmerged_rows(store, name, tables[name])
            for name in DELTA_BATCH_ENTITIES
        }
        batch_summary = between(summarize_batches(unmerged), None, through)
        is_applied = (
            F.col("negative_lines") == 0 if self.cancel_on_negatives else F.lit(True)
        )
        if previous_log is not None:
            batch_summary = batch_summary.join(
                previous_log.select("loaded_at", "applied"), "loaded_at", "left"
            )
            is_applied = F.coalesce("applied", is_applied)
        pending_batches, observation = attach_observation(
            batch_summary.withColumn("applied", is_applied),
            last=F.max("loaded_at").cast("string"),
            cancelled=F.count_if(~F.col("applied")),
        )
        batches, through = materialize(pending_batches), observation.get["last"]
        if through is None:
            return
        run.record(availability_results(batches))

        received = {name: between(df, None, through) for name, df in unmerged.items()}
        pending_tables = ChainMap(dict(received), tables)
        cancelled_tables = {}
        if self.cancel_on_negatives:
            run.record(_batch_acceptance_results(batches))
        if observation.get["cancelled"]:
            for name, df in received.items():
                pending_tables[name], cancelled_tables[CANCELLED_TABLES[name]] = (
                    _split_cancelled(df, batches)
                )
        if self.repair:
            pending_tables.update(repairs.repair_batches(store, run, pending_tables))
        self._merge_dimensions(pending_tables, received, through)
        if self.stop_before_facts:
            if previous_batch := get_latest_batch(
                batches.filter(F.col("loaded_at") < local_time(through))
            ):
                self._merge_facts(
                    pending_tables, cancelled_tables, batches, previous_batch
                )
            raise UpdateStoppedError(f"Stopped before the facts of batch {through}.")
        rewritten_facts = self._merge_facts(
            pending_tables, cancelled_tables, batches, through
        )

        new_log_entries = between(audit.merge_log(store), watermark).withColumn(
            "entity", F.lit("star")
        )
        run.measure_columns(
            new_log_entries, *audit.CHANGE_COLUMNS, *audit.TOTAL_COLUMNS
        )
        run.meanwhile(self._register)
        run.record(audit.integrity_results(rewritten_facts, store.read(DIM_CUSTOMER)))

    def _merge_dimensions(self, tables: Tables, received: Tables, through: str) -> None:
        """Commit the dimension updates and the raw received rows in one transaction."""
        with self.store.together() as store, ParallelTasks(store.spark) as tasks:
            for name, df in received.items():
                tasks.submit(replay.keep_received, store, name, df, through)
            if store.exists(DIM_DATE) and has_pending_batches(store, DIM_DATE, through):
                tasks.submit(
                    extend_calendar, store, tables["order_headers_delta"], through
                )
            if store.exists(DIM_GEOGRAPHY) and has_pending_batches(
                store, DIM_GEOGRAPHY, through
            ):
                tasks.submit(extend_geography, store, tables, through)
            if self.repair:
                repairs.merge_repaired_customers(store, self.run, tables, through)
            else:
                merge_customers(store, tables["customers_delta"], through)

    def _merge_facts(
        self, tables: Tables, cancelled_tables: Tables, batches: DataFrame, through: str
    ) -> DataFrame:
        """Commit order lines up to ``through`` with their logs, and return the rewritten facts."""
        with self.store.together() as store, ParallelTasks(store.spark) as tasks:
            totals_future = tasks.submit(audit.latest_totals, self.store)
            for table, df in cancelled_tables.items():
                tasks.submit(store.append, table, between(df, None, through))

            dimensions = read_stored_dimensions(store)
            customer_versions = dimensions["dim_customer"]
            products = dimensions["dim_product"].select("product_id", "product_key")
            lines = between(tables["order_details_delta"], None, through)
            stored_facts = store.read(FACT_SALES, near=lines)
            headers = facts.versioned_delta_orders(
                tables, customer_versions, "customer_key", *ORDER_COLUMNS
            )
            orders = resolve_order_dimension_keys(headers, dimensions)
            matched_facts = facts.filter_facts_by_lines(stored_facts, lines)
            previous_totals = totals_future.result()
            row_counts = {
                "dim_customer": previous_totals.customer_rows,
                "fact_sales": previous_totals.fact_rows,
            }
            self.run.count_rows(row_counts, "rows_before")
            changelog = with_row_numbers(
                facts.build_fact_changelog(
                    matched_facts, lines, orders, products, self.precedence
                ),
                "next_key",
                after=previous_totals.highest_sale_key,
            ).withColumn("sale_key", F.coalesce("sale_key", "next_key"))

            changed_df = facts.changed_facts(changelog, stored_facts.columns)
            upsert_future = tasks.submit(
                store.upsert, FACT_SALES, changed_df, LINE_KEY, through
            )
            rejected_df = facts.rejected_lines(lines, products, changelog)
            tasks.submit(store.append, REJECTED_LINES, rejected_df)
            tasks.submit(
                store.append, replay.FACT_CHANGES, replay.fact_changes(changelog)
            )
            report = audit.build_batch_report(
                between(batches, None, through),
                customer_versions,
                changelog,
                previous_totals,
            )
            store.append(MERGE_LOG, report)
        return store.written(upsert_future.result())

    def _register(self) -> None:
        totals = audit.latest_totals(self.store)
        row_counts = {
            "dim_customer": totals.customer_rows,
            "fact_sales": totals.fact_rows,
        }
        for table in filter(self.store.exists, (DIM_DATE, DIM_GEOGRAPHY)):
            row_counts[table.removeprefix("star/")] = self.store.read(table).count()
        register_star(self.run, row_counts)


def _split_cancelled(df: DataFrame, batches: DataFrame) -> list[DataFrame]:
    """Split ``df`` into rows from applied batches and rows from cancelled batches."""
    cancelled = F.broadcast(
        batches.filter("NOT applied").select("loaded_at")
    )  # one row per batch
    splits = (
        df.join(cancelled, "loaded_at", how) for how in ("left_anti", "left_semi")
    )
    return [split_df.select(*df.columns) for split_df in splits]


def _batch_acceptance_results(batches: DataFrame) -> DataFrame:
    check_counts = batches.selectExpr(
        "loaded_at",
        "'order_details_delta' AS entity",
        "'batch_admitted' AS check_name",
        "line_rows AS total",
        "negative_lines AS violations",
    )
    return checks.apply_grading(check_counts, checks.grade_on_any_violation())


def update_warehouse(
    store: Store,
    tables: Tables,
    *,
    through: str | None = None,
    cancel_on_negatives: bool = False,
    repair: bool = False,
    precedence: Sequence[str] = ("row_id",),
    stop_before_facts: bool = False,
) -> DataFrame:
    """Merge pending batches into the date, geography and customer dimensions, then the facts.

    Returns the merge log. Rows that were already merged have no effect. Late-arriving rows trigger
    a ``batch_in_order`` warning and a replay: in a single commit, the star schema is rolled back
    to before their batch, and that batch and all later ones are merged again with this run's
    options.

    :param through: the last batch to merge, as a timestamp string; defaults to all batches.
    :param cancel_on_negatives: cancel an entire batch if it has a negative price or quantity.
    :param repair: validate and repair each batch before merging it.
    :param precedence: the columns that break ties between a batch's lines for the same fact.
    :param stop_before_facts: raise ``UpdateStoppedError`` between the last batch's dimension and
        fact merges, to test recovery.
    """
    with logged_run(store, "update_warehouse") as run:
        merge_pass = _MergePass(
            store, run, cancel_on_negatives, repair, precedence, stop_before_facts
        )
        input_tables = ChainMap(
            {n: between(tables[n], None, through) for n in DELTA_BATCH_ENTITIES}, tables
        )
        with store.together() as replay_store:
            if first_late_batch := replay.store_late_rows(
                replay_store, run, input_tables
            ):
                replay.roll_back_to_before(replay_store, first_late_batch)
                replace(merge_pass, store=replay_store).take_in(
                    input_tables, None, audit.merge_log(store)
                )
        if not first_late_batch:
            merge_pass.take_in(input_tables, through)
    return audit.merge_log(store)


def middle_batch(tables: Tables) -> str | None:
    """Return the timestamp of batch ceil(n / 2), used to simulate failures and late arrivals."""
    batch_times = F.sort_array(F.collect_list("loaded_at"))  # one element per batch
    middle_time = F.get(batch_times, F.floor((F.count("*") - 1) / 2).cast("int"))
    return summarize_batches(tables).agg(middle_time.cast("string")).first()[0]


def incremental_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial star schema, merge all delta batches, and report the changes per batch."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "update")
    build_star(store, tables)
    merge_log = update_warehouse(store, tables).select(
        "loaded_at", *audit.CHANGE_COLUMNS, *audit.TOTAL_COLUMNS
    )
    return cast_to_double(merge_log, "total_amount")


def cancel_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the update with an all-or-nothing policy that cancels any batch with a negative line."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "cancel-batches")
    build_star(store, tables, only=CORE_DIMENSIONS)
    merge_log = cast_to_double(
        update_warehouse(store, tables, cancel_on_negatives=True), "total_amount"
    )
    return merge_log.select(
        "loaded_at", "negative_lines", "applied", *audit.TOTAL_COLUMNS
    )


def check_merge_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and return integrity check results for fact keys and customer history."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "merge-integrity")
    build_star(store, tables, only=CORE_DIMENSIONS)
    update_warehouse(store, tables)
    results = audit.integrity_results(store.read(FACT_SALES), store.read(DIM_CUSTOMER))
    return results.select(
        *checks.CHECK_KEY_COLUMNS, "total", "violations", "status", "severity"
    )


def customer_totals(store: Store) -> DataFrame:
    """Return each stored customer's version counts and fact totals across all versions."""
    sales = (
        store.read(FACT_SALES)
        .groupBy("customer_key")
        .agg(F.count("*").alias("facts"), F.sum("amount").alias("amount"))
    )
    return (
        store.read(DIM_CUSTOMER)
        .join(sales, "customer_key", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
            sum_or_zero("facts").alias("facts"),
            sum_or_zero("amount").cast("double").alias("amount"),
        )
    )


def resume_stopped_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop the update during the middle batch, then resume in a second run.

    The second run relies only on persisted state. Returns each customer's version counts, fact
    count and amount, which match those of an uninterrupted update.
    """
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "resume-update")
    with ParallelTasks(spark) as tasks:
        tasks.submit(build_star, store, tables, only=CORE_DIMENSIONS)
        stop_batch = middle_batch(tables)
    try:
        update_warehouse(store, tables, through=stop_batch, stop_before_facts=True)
    except UpdateStoppedError:
        store = Store(spark, store.root)
        update_warehouse(store, tables)
    return customer_totals(store)


def replay_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a late arrival: merge all batches except the middle one, then merge it separately.

    Returns each final fact with its customer version, matching an in-order merge, alongside its
    amount and version after the first run. Customer versions without facts get their own row.
    """
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "late-batch")
    with ParallelTasks(spark) as tasks:
        tasks.submit(build_star, store, tables)
        is_late = F.col("loaded_at").eqNullSafe(local_time(middle_batch(tables)))
    version_columns = ("customer_id", "version", "valid_from", "valid_to")

    def merge_batches(condition: Column) -> DataFrame:
        delta_tables = {
            name: tables[name].filter(condition) for name in DELTA_BATCH_ENTITIES
        }
        update_warehouse(Store(spark, store.root), ChainMap(delta_tables, tables))
        versions = store.read(DIM_CUSTOMER).select("customer_key", *version_columns)
        sales = store.read(FACT_SALES)
        unused_versions = versions.join(
            distinct_keys(sales, "customer_key"), "customer_key", "left_anti"
        )
        return union_all(
            [sales.join(versions, "customer_key", "left"), unused_versions]
        )

    first_run_df = merge_batches(~is_late).filter("order_id IS NOT NULL")
    before_df = first_run_df.selectExpr(
        *LINE_KEY, "amount AS amount_before", "version AS version_before"
    )
    comparison_df = merge_batches(is_late).join(before_df, LINE_KEY, "left")
    return cast_to_double(comparison_df, "amount", "amount_before").select(
        *LINE_KEY,
        *version_columns,
        date_from_key("date_key").alias("order_date"),
        "freight",
        *MEASURES,
        "amount",
        "inserted_at",
        "updates",
        "amount_before",
        "version_before",
    )


def repair_and_merge_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, repair and merge every batch, and report the effect on each customer version."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "repair-and-merge")
    build_star(store, tables)
    update_warehouse(store, tables, repair=True)
    return repairs.repaired_versions(store)
