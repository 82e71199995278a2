"""SCD Type 2 history for the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.mart import logged_run
from martwright.operators import checks
from martwright.operators.as_of import with_nearest_events
from martwright.operators.checks import Check
from martwright.operators.history import has_inverted_validity
from martwright.operators.keys import get_max_key, with_surrogate_keys
from martwright.operators.rows import get_latest_records
from martwright.plans.incremental.batches import (
    between,
    has_pending_batches,
    get_latest_batch,
)
from martwright.plans.sales import CUSTOMER_HISTORY, standardize_country_names
from martwright.plans.star.dimensions import (
    customer_dimension,
    build_initial_customer_versions,
)
from martwright.plans.star.load import DIM_CUSTOMER
from martwright.runtime import materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

_HISTORY_CHECKS = [
    Check("single_current_version", "is_current", "current_versions > 1"),
    Check("validity_dates", "valid_to", "inverted_versions", cells="versions"),
]


def customer_versions(tables: Tables) -> DataFrame:
    """Build the full history from the initial load and all deltas, without surrogate keys."""
    updates = standardize_country_names(tables["customers_delta"])
    return CUSTOMER_HISTORY.extend(
        build_initial_customer_versions(tables), updates
    ).drop("is_new")


def current_versions(store: Store, updates: DataFrame) -> DataFrame:
    """Return the stored current version of each customer in ``updates``."""
    current = store.read(DIM_CUSTOMER).filter("is_current")
    return current.join(
        updates.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def upsert_versions(store: Store, versions: DataFrame, through: str) -> None:
    """Upsert changed and new versions, continuing the surrogate key sequence in batch order."""
    dimension = store.read(DIM_CUSTOMER)
    # New versions have a null key, so they sort first and get the next keys in the sequence.
    order_by = ["customer_key", "loaded_at", "customer_id"]
    numbered = with_surrogate_keys(
        versions, "_next", order_by, get_max_key(dimension, "customer_key")
    )
    keyed = numbered.withColumn("customer_key", F.coalesce("customer_key", "_next"))
    store.upsert(
        DIM_CUSTOMER, keyed.select(*dimension.columns), ["customer_key"], through
    )


def merge_customers(store: Store, updates: DataFrame, through: str | None) -> None:
    """Merge pending batches up to ``through`` into the stored dimension in a single commit."""
    if has_pending_batches(store, DIM_CUSTOMER, through):
        pending = standardize_country_names(
            between(updates, store.mark(DIM_CUSTOMER), through)
        )
        versions = CUSTOMER_HISTORY.extend(current_versions(store, pending), pending)
        upsert_versions(store, versions.filter("is_new OR NOT is_current"), through)


def history_results(violations: DataFrame) -> DataFrame:
    """Check ``History.faults`` output for multiple current versions and inverted validity dates."""
    return checks.run_checks(violations, "dim_customer", _HISTORY_CHECKS)


def check_history(store: Store, versions: DataFrame) -> DataFrame:
    """Record the results of both history checks and return the customers that fail either."""
    violations = CUSTOMER_HISTORY.faults(versions)
    with logged_run(store, "check_customer_history") as run:
        run.record(history_results(violations))
    return violations.filter("current_versions > 1 OR inverted_versions > 0")


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge: label delta customers new, changed or unchanged and list changed fields."""
    tables = read_source_tables(spark, data_dir)
    updates = standardize_country_names(tables["customers_delta"])
    return CUSTOMER_HISTORY.preview(build_initial_customer_versions(tables), updates)


def scd2_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delta batches and return the stored customer dimension with its full history."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "merge-customers")
    store.replace(DIM_CUSTOMER, customer_dimension(tables))
    merge_customers(
        store, tables["customers_delta"], get_latest_batch(tables["customers_delta"])
    )
    return store.read(DIM_CUSTOMER).drop("loaded_at")


def customer_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to a tracked customer field, with its old value, new value and batch."""
    return CUSTOMER_HISTORY.field_changes(
        customer_versions(read_source_tables(spark, data_dir))
    )


def customer_as_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delta order to the customer version that was valid on its order date.

    An order that predates the customer's history falls back to version 1 as an ``earliest`` match.
    """
    tables = read_source_tables(spark, data_dir)
    attributes = F.struct("version", "company_name", "city", "country").alias("shown")
    versions = materialize(
        customer_versions(tables).select(
            "customer_id", "valid_from", "valid_to", attributes
        )
    )
    valid_versions = versions.filter(
        ~has_inverted_validity() | F.col("valid_to").isNull()
    )
    first_versions = versions.filter("shown.version = 1").drop("valid_to")
    order_columns = ("order_id", "customer_id", "order_date")
    headers = tables["order_headers_delta"].dropna(subset="order_id")
    order_rows = headers.select(*order_columns, "loaded_at", "row_id")
    matched = with_nearest_events(
        get_latest_records(order_rows, ["order_id"], ["loaded_at", "row_id"]).select(
            *order_columns
        ),
        valid_versions.withColumnRenamed("valid_from", "order_date"),
        "customer_id",
        "order_date",
    ).join(first_versions, "customer_id", "left")
    is_valid = F.expr(
        "before IS NOT NULL AND order_date <= coalesce(before.valid_to, order_date)"
    )
    is_early = F.expr("order_date < valid_from")
    return matched.select(
        *order_columns,
        F.when(is_valid, "valid")
        .when(is_early, "earliest")
        .otherwise("none")
        .alias("match_kind"),
        F.when(is_valid, F.col("before.shown"))
        .when(is_early, F.col("shown"))
        .alias("chosen"),
    ).select(*order_columns, "match_kind", "chosen.*")
