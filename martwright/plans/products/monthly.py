"""Monthly sales by product category and destination country."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_from_key, year_and_month
from martwright.operators.rows import cast_to_double, distinct_rows
from martwright.plans.incremental.batches import between
from martwright.plans.incremental.facts import (
    amount_delta,
    delta_orders,
    resent_lines,
    build_source_changelog,
)
from martwright.plans.incremental.replay import FACT_CHANGES
from martwright.plans.products.publishing import DataProduct
from martwright.plans.sales import (
    DESTINATION_COLUMNS,
    LINE_KEY,
    MEASURES,
    get_order_lines,
    product_categories,
    standard_country,
    with_amount,
)
from martwright.plans.star.load import FACT_SALES
from martwright.runtime import ParallelTasks, materialize, estimate_partition_count
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

MONTHLY_SALES = DataProduct(
    "monthly_sales",
    "Sales per month, product category and destination country.",
    sorted_by=("year", "month"),
    then_largest="total_sales",
)
GRAIN_COLUMNS = ["year", "month", "category_name", "country"]


def _select_order_grain(headers_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each order's year, month and country. Country is null if the destination is incomplete."""
    has_complete_destination = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in DESTINATION_COLUMNS)
    )
    country = F.when(has_complete_destination, standard_country("ship_country")).alias(
        "country"
    )
    return headers_df.select(
        "order_id", *year_and_month("order_date"), country, *extra_cols
    )


def _get_orders_with_complete_grain(tables: Tables) -> DataFrame:
    return distinct_rows(_select_order_grain(tables["order_headers"]).dropna())


def join_grain_columns(lines_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``GRAIN_COLUMNS`` to order lines, dropping unmatched lines."""
    matched_lines_df = lines_df.join(
        _get_orders_with_complete_grain(tables), "order_id"
    )
    return matched_lines_df.join(product_categories(tables), "product_id")


def monthly_sales(lines_df: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``GRAIN_COLUMNS``, excluding lines with a null grain column."""
    return (
        lines_df.dropna(subset=GRAIN_COLUMNS)
        .groupBy(*GRAIN_COLUMNS)
        .agg(F.sum("amount").alias("total_sales"))
    )


def build_monthly_sales_from_star(star: Tables) -> DataFrame:
    """Build monthly sales from a star schema."""
    facts_df = star["fact_sales"].select(
        *year_and_month(date_from_key("date_key")),
        "product_key",
        "geography_key",
        "amount",
    )
    products_df = star["dim_product"].select("product_key", "category_name")
    geography_df = star["dim_geography"].select("geography_key", "country")
    return monthly_sales(
        facts_df.join(products_df, "product_key").join(geography_df, "geography_key")
    )


def _apply_sales_changes(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return monthly_sales(
        stored_df.unionByName(changes_df).withColumnRenamed("total_sales", "amount")
    )


def refresh_published_sales(store: Store) -> DataFrame:
    """Incrementally refresh the published monthly sales table and return it.

    Only changes merged since the last publish are applied, without reading the fact table. A full
    load or a replay invalidates the watermark, which forces a rebuild from the star schema.
    """
    star = store.layer("star")
    watermark = store.mark(MONTHLY_SALES.progress)

    def compute() -> DataFrame:
        if watermark is None or not store.exists(FACT_CHANGES):
            return build_monthly_sales_from_star(star)
        fact_deltas_df = between(store.read(FACT_CHANGES), watermark).withColumnRenamed(
            "change", "amount"
        )
        changes_df = build_monthly_sales_from_star(
            ChainMap({"fact_sales": fact_deltas_df}, star)
        )
        return _apply_sales_changes(store.read(MONTHLY_SALES.table), changes_df)

    return MONTHLY_SALES.publish(store, compute, store.mark(FACT_SALES) or "")


def publish_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial batch's sales per month, product category and destination country."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "monthly-sales")
    lines_df = join_grain_columns(get_order_lines(tables), tables)
    return cast_to_double(
        MONTHLY_SALES.publish(store, lambda: monthly_sales(lines_df)), "total_sales"
    )


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delta batches to stored monthly sales and return each total before and after.

    The refresh is incremental: only the amount deltas from the fact upsert are added.
    """
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "refresh-monthly-sales")
    lines_df = get_order_lines(tables)
    with ParallelTasks(spark) as tasks:
        tasks.submit(
            store.replace,
            MONTHLY_SALES.table,
            monthly_sales(join_grain_columns(lines_df, tables)),
        )
        headers_df = _select_order_grain(tables["order_headers"]).distinct()
        facts_df = resent_lines(tables).join(headers_df, "order_id")
        delta_orders_df = _select_order_grain(
            delta_orders(tables, *DESTINATION_COLUMNS), "loaded_at", "blocker"
        )
        applied_df = build_source_changelog(tables, facts_df, delta_orders_df).filter(
            "action != 'reject'"
        )
        fact_deltas_df = applied_df.withColumn("amount", amount_delta())
        changes_df = materialize(
            monthly_sales(fact_deltas_df.join(product_categories(tables), "product_id"))
        )
    stored_df = store.read(MONTHLY_SALES.table)
    store.replace(MONTHLY_SALES.table, _apply_sales_changes(stored_df, changes_df))
    before_df = stored_df.withColumnRenamed("total_sales", "sales_before")
    change_type = (
        F.when(F.col("sales_before").isNull(), "new")
        .when(F.col("sales_before") != F.col("total_sales"), "changed")
        .otherwise("same")
    )
    comparison_df = before_df.join(
        store.read(MONTHLY_SALES.table), GRAIN_COLUMNS, "right"
    )
    return cast_to_double(
        comparison_df.withColumn("movement", change_type), "sales_before", "total_sales"
    )


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and exact order counts for all twelve drill-down levels of monthly sales.

    An order has one month and one country, so order counts are additive across those dimensions.
    Only categories need a distinct count, so lines are expanded twice instead of twelve times.
    Lines are repartitioned by order once, with a partition count based on their volume, so later
    per-order steps need no shuffle.
    """
    tables = read_source_tables(spark, data_dir)
    category_rollup = F.explode(F.array("category_name", F.lit(None)))
    lines_df = tables["order_details"].select(*LINE_KEY, *MEASURES)
    num_partitions = estimate_partition_count(lines_df)
    headers_df = (
        _select_order_grain(tables["order_headers"])
        .dropna()
        .repartition(num_partitions, "order_id")
    )
    totals_df = (
        lines_df.join(product_categories(tables), "product_id")
        .repartition(num_partitions, "order_id")
        .distinct()
        .transform(with_amount)
        .withColumn("category_name", category_rollup)
        .groupBy("order_id", "category_name")
        .agg(F.sum("amount").alias("amount"))
        .join(headers_df.distinct().hint("merge"), "order_id")
        .groupBy(*GRAIN_COLUMNS)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("orders"))
    )
    grouping_sets = [
        ["category_name", *period_cols, *location_cols]
        for period_cols in (["year", "month"], ["year"], [])
        for location_cols in (["country"], [])
    ]
    return totals_df.groupingSets(grouping_sets, *GRAIN_COLUMNS).agg(
        F.sum("amount").cast("double").alias("total_sales"),
        F.sum("orders").alias("order_count"),
    )
