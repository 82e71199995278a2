"""The end-to-end warehouse pipeline, from delivered CSV files to published data products.

Stages share state only through the store, so each can run on its own from earlier stages' output.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.mart import CATALOG, MART_TABLES, logged_run, overlapping_runs
from martwright.operators.keys import with_surrogate_keys
from martwright.operators.rows import (
    cast_to_double,
    create_literal_df,
    build_lookup_table,
)
from martwright.plans.incremental.audit import merge_log
from martwright.plans.incremental.replay import FACT_CHANGES
from martwright.plans.incremental.update import update_warehouse
from martwright.plans.ingest import deliveries
from martwright.plans.ingest.conformance import conform
from martwright.plans.ingest.countries import link_countries
from martwright.plans.ingest.staging import load_first_batch
from martwright.plans.products.employees import (
    EMPLOYEE_PERFORMANCE,
    build_employee_performance_from_star,
)
from martwright.plans.products.extracts import export_extracts
from martwright.plans.products.logistics import (
    SHIPPER_LOGISTICS,
    build_shipper_logistics_from_star,
)
from martwright.plans.products.monthly import MONTHLY_SALES, refresh_published_sales
from martwright.plans.remediation.issues import FIRST_BATCH_ISSUES
from martwright.plans.remediation.run import remediate
from martwright.plans.sales import FIRST_LOAD_DATE, LINE_KEY, MEASURES
from martwright.plans.star.gate import GateClosed
from martwright.plans.star.load import (
    DEFAULT_LAYOUT,
    DIM_CUSTOMER,
    FACT_SALES,
    Layout,
    load_star,
)
from martwright.runtime import ParallelTasks
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

STAGES = (
    "stage_first_batch",
    "conform",
    "link_countries",
    "repair_first_batch",
    "load_star",
    "stage_delta",
    "merge_delta",
    "publish",
    "export",
)

# Files are unordered, so duplicate lines within a delivery are resolved by the highest values.
_LINE_TIEBREAK_COLUMNS = ("quantity", "unit_price", "discount", "row_id")


def publish_products(store: Store) -> None:
    """Refresh the three data products from the stored star schema and catalog the mart tables."""
    star_tables = store.layer("star")
    with ParallelTasks(store.spark) as tasks:
        tasks.submit(refresh_published_sales, store)
        tasks.submit(
            EMPLOYEE_PERFORMANCE.publish,
            store,
            lambda: build_employee_performance_from_star(star_tables),
        )
        tasks.submit(
            SHIPPER_LOGISTICS.publish,
            store,
            lambda: build_shipper_logistics_from_star(star_tables),
        )
        with logged_run(store, "catalog_mart") as run:
            run.register(MART_TABLES)


def export_products(store: Store) -> None:
    """Write the dashboards' CSV extracts from the stored tables of the same names."""
    tables = ChainMap(*map(store.layer, ("products", "star", "mart")))
    export_extracts(store, lambda name: tables[name])


@dataclass(frozen=True)
class Warehouse:
    """A warehouse in ``store``, loaded from ``files``: a table of files or a folder listing.

    ``country_regions`` is the lookup table used for remediation, with the columns position, name
    and region. If it is omitted, remediation is skipped.
    """

    store: Store
    files: DataFrame
    country_regions: DataFrame | None = None
    load_date: date = FIRST_LOAD_DATE
    layout: Layout = DEFAULT_LAYOUT

    def run(self, stages: Iterable[str] = STAGES) -> None:
        """Run the stages in order. A gate failure raises ``GateClosed`` and stops the run."""
        ordered_stages = sorted(stages, key=STAGES.index)
        with overlapping_runs(self.store):
            for stage in ordered_stages:
                if stage != "export":
                    getattr(self, stage)()
        if (
            "export" in ordered_stages
        ):  # Export reads the mart, so all other runs must finish first
            self.export()

    def stage_first_batch(self) -> DataFrame:
        """Load the first batch's files into typed staging tables."""
        return load_first_batch(self.store, self.files)

    def conform(self) -> DataFrame:
        """Promote the staged first batch to the conformed layer, enforcing foreign keys."""
        return conform(self.store, self.store.layer("staging"))

    def link_countries(self) -> DataFrame:
        """Standardize country names in the conformed tables."""
        return link_countries(self.store, self.store.layer("conformed"))

    def repair_first_batch(self) -> None:
        """Fill missing values before the star schema is built, so that it includes the repairs."""
        if self._repairs:
            remediate(
                self.store, self._tables("linked", "conformed"), FIRST_BATCH_ISSUES
            )

    def load_star(self) -> DataFrame:
        """Run the quality gate on the first batch and build the star schema from it."""
        return load_star(self.store, self._first_batch(), self.load_date, self.layout)

    def stage_delta(self) -> None:
        """Register new delta files as a delivery and stage the earliest unmerged delivery."""
        deliveries.register_new_files(self.store, self.files)
        for loaded_at in deliveries.get_unmerged_batch_times(self.store)[:1]:
            deliveries.stage(self.store, self.files, loaded_at)

    def merge_delta(self) -> DataFrame:
        """Merge each pending delivery as one batch, in order, and return the merge log."""
        for loaded_at in deliveries.get_unmerged_batch_times(self.store):
            deliveries.stage(self.store, self.files, loaded_at)
            tables = ChainMap(
                deliveries.read_staged_batch(self.store, loaded_at), self._first_batch()
            )
            update_warehouse(
                self.store,
                tables,
                repair=self._repairs,
                precedence=_LINE_TIEBREAK_COLUMNS,
            )
            self.store.advance(deliveries.MERGED_PREFIX, loaded_at)
        return merge_log(self.store)

    def publish(self) -> None:
        """Publish the three data products."""
        publish_products(self.store)

    def export(self) -> None:
        """Write the dashboards' CSV extracts."""
        export_products(self.store)

    @property
    def _repairs(self) -> bool:
        return self.country_regions is not None

    def _tables(self, *layers: str) -> Tables:
        """Resolve each table from the first layer that contains it, and add the region lookup."""
        return ChainMap(
            {"country_region": self.country_regions}, *map(self.store.layer, layers)
        )

    def _first_batch(self) -> Tables:
        return self._tables("repaired" if self._repairs else "linked", "conformed")


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the delivered files and return the published monthly sales.

    The result is empty if the first batch fails the quality gate.
    """
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "warehouse")
    try:
        Warehouse(store, tables["landing_files"], tables["country_region"]).run()
    except GateClosed:
        schema = "year int, month int, category_name string, country string, total_sales double"
        return create_literal_df(spark, [], schema)
    return cast_to_double(store.read(MONTHLY_SALES.table), "total_sales")


def merge_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delta files in half by file id and merge them in two runs, without remediation.

    Returns each final fact with the customer version it references, the customer's latest version,
    and the ``delivery`` that last wrote it (0 for the first batch). The result is empty if the
    first batch fails the quality gate.
    """
    files = read_source_tables(spark, data_dir)["landing_files"]
    store = Store.fresh(spark, "deliveries")
    numbered_files = with_surrogate_keys(
        deliveries.delta_files(files).select("file_id"), "n", ["file_id"]
    )
    second_half = numbered_files.filter(F.col("n") > (numbered_files.count() + 1) // 2)
    try:
        first_run_files = files.join(second_half, "file_id", "left_anti")
        Warehouse(store, first_run_files).run(STAGES[: STAGES.index("publish")])
    except GateClosed:
        schema = (
            "order_id bigint, product_id bigint, customer_id string, version int, "
            "latest_version int, unit_price decimal(12,2), quantity int, discount decimal(5,4), "
            "amount double, delivery int"
        )
        return create_literal_df(spark, [], schema)
    Warehouse(Store(spark, store.root), files).run(["stage_delta", "merge_delta"])

    facts = store.read(FACT_SALES)
    versions = store.read(DIM_CUSTOMER)
    current_versions = versions.filter("is_current").selectExpr(
        "customer_id", "version AS latest_version"
    )
    customers = versions.select("customer_key", "customer_id", "version").join(
        current_versions, "customer_id"
    )
    delivery = F.lit(0)
    if store.exists(FACT_CHANGES):
        fact_changes = store.read(FACT_CHANGES).join(
            deliveries.list_deliveries(store), "loaded_at"
        )
        latest_deliveries = build_lookup_table(
            fact_changes, LINE_KEY, F.max("delivery").alias("delivery")
        )
        facts = facts.join(latest_deliveries, LINE_KEY, "left")
        delivery = F.coalesce("delivery", delivery)
    return facts.join(customers, "customer_key", "left").select(
        *LINE_KEY,
        "customer_id",
        "version",
        "latest_version",
        *MEASURES,
        F.col("amount").cast("double"),
        delivery.alias("delivery"),
    )


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema without the quality gate, publish the products and return the catalog."""
    store = Store.fresh(spark, "catalog")
    with overlapping_runs(store):
        load_star(store, read_source_tables(spark, data_dir), gated=False)
        publish_products(store)
    return store.read(CATALOG)
