"""Quarterly employee performance, ranked by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_from_key, year_and_quarter
from martwright.operators.ranking import RankSpec, with_ranks
from martwright.operators.rows import cast_to_double, with_match_flag, distinct_keys
from martwright.plans.incremental.customers import customer_versions
from martwright.plans.incremental.facts import (
    amount_delta,
    resent_lines,
    build_source_changelog,
    versioned_delta_orders,
)
from martwright.plans.products.publishing import DataProduct
from martwright.plans.sales import LINE_KEY, compute_order_totals, orders
from martwright.plans.star.dimensions import build_employee_profiles
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

EMPLOYEE_PERFORMANCE = DataProduct(
    "employee_performance",
    "Orders, sales and reach of each employee per quarter, ranked by sales.",
    sorted_by=("year", "quarter"),
    then_largest="total_sales",
)
QUARTER_COLUMNS = ["year", "quarter"]
_PROFILE_COLUMNS = ("full_name", "title", "age_at_hire", "city", "country")


def _aggregate_quarterly_totals(
    sales_df: DataFrame, employee_col: str, **distinct_counts: list[str]
) -> DataFrame:
    """Aggregate order count, sales and the requested distinct counts by quarter and employee.

    Spark expands each row once per distinct count, so pre-aggregate ``sales_df`` by order.
    """
    return (
        sales_df.filter("order_date IS NOT NULL")
        .groupBy(*year_and_quarter("order_date"), employee_col)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("amount").alias("total_sales"),
            *(
                F.count_distinct(*columns).alias(name)
                for name, columns in distinct_counts.items()
            ),
        )
    )


def _add_sales_rank(totals_df: DataFrame) -> DataFrame:
    sales_rank_spec = RankSpec([F.col("total_sales")], descending=True)
    return with_ranks(totals_df, QUARTER_COLUMNS, {"sales_rank": sales_rank_spec})


def _build_employee_performance(
    order_sales_df: DataFrame,
    lines_df: DataFrame,
    employees_df: DataFrame,
    key_suffix: str,
) -> DataFrame:
    """Build employee performance using natural (``id``) or surrogate (``key``) keys.

    ``key_suffix`` selects the employee, product and customer key columns. Order, sales and customer
    metrics come from ``order_sales_df``; only the distinct product count needs ``lines_df``.
    """
    employee_col = f"employee_{key_suffix}"
    totals_df = _aggregate_quarterly_totals(
        order_sales_df, employee_col, distinct_customers=[f"customer_{key_suffix}"]
    )
    product_counts_df = lines_df.groupBy(
        *year_and_quarter("order_date"), employee_col
    ).agg(F.count_distinct(f"product_{key_suffix}").alias("distinct_products"))
    totals_df = totals_df.join(
        product_counts_df, [*QUARTER_COLUMNS, employee_col], "left"
    ).fillna({"distinct_products": 0})
    enriched_df = totals_df.join(employees_df, employee_col).select(
        *QUARTER_COLUMNS,
        "employee_id",
        *_PROFILE_COLUMNS,
        "order_count",
        "total_sales",
        F.expr("double(total_sales) / order_count AS sales_per_order"),
        "distinct_products",
        "distinct_customers",
    )
    return _add_sales_rank(enriched_df)


def _nullify_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Set the foreign key ``column`` to null where it has no match in ``parent_df``."""
    flagged_df = with_match_flag(df, distinct_keys(parent_df, column), "_known")
    return flagged_df.withColumn(column, F.when(F.col("_known"), F.col(column))).drop(
        "_known"
    )


def _get_orders_with_validated_customer_ids(tables: Tables) -> DataFrame:
    headers_df = orders(tables, "order_date", "employee_id", "customer_id")
    return _nullify_orphan_keys(headers_df, "customer_id", tables["customers"])


def employee_performance(tables: Tables) -> DataFrame:
    """Build employee performance from the initial batch.

    Unknown products and customers contribute to sales but not to their distinct counts.
    """
    order_sales_df = _get_orders_with_validated_customer_ids(tables).join(
        compute_order_totals(tables), "order_id"
    )
    matched_lines_df = (
        tables["order_details"]
        .select(*LINE_KEY)
        .join(tables["products"], "product_id", "semi")
    )
    lines_df = matched_lines_df.join(
        orders(tables, "order_date", "employee_id"), "order_id"
    )
    return _build_employee_performance(
        order_sales_df, lines_df, build_employee_profiles(tables), "id"
    )


def build_employee_performance_from_star(star: Tables) -> DataFrame:
    """Build employee performance from a star schema.

    Each customer dimension version with an order counts as a distinct customer.
    """
    lines_df = star["fact_sales"]
    order_date = date_from_key("date_key")
    grouped_by_order = lines_df.groupBy(
        "order_id", "date_key", "employee_key", "customer_key"
    )
    order_sales_df = grouped_by_order.agg(F.sum("amount").alias("amount")).withColumn(
        "order_date", order_date
    )
    return _build_employee_performance(
        order_sales_df,
        lines_df.withColumn("order_date", order_date),
        star["dim_employee"],
        "key",
    )


def publish_employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each employee's quarterly sales, sales rank, and order, product and customer counts."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "employee-performance")
    published_df = EMPLOYEE_PERFORMANCE.publish(
        store, lambda: employee_performance(tables)
    )
    return cast_to_double(published_df, "total_sales")


def employee_performance_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly sales ranking after merging all delta batches.

    Distinct customers and distinct customer versions are counted separately. A fact keeps the
    customer version it was inserted with, and an update only affects its amount, so the merged
    totals equal the initial batch plus the changelog deltas.
    """
    tables = read_source_tables(spark, data_dir)
    initial_version = F.when(F.col("customer_id").isNotNull(), 1)
    headers_df = _get_orders_with_validated_customer_ids(tables).withColumn(
        "version", initial_version
    )
    facts_df = resent_lines(tables).join(headers_df, "order_id")
    delta_orders_df = versioned_delta_orders(
        tables, customer_versions(tables), "version", "employee_id"
    )
    applied_df = build_source_changelog(tables, facts_df, delta_orders_df).filter(
        "action != 'reject'"
    )
    initial_batch_df = headers_df.join(
        compute_order_totals(tables).select("order_id", "amount"), "order_id"
    )
    changes_df = applied_df.withColumn("amount", amount_delta()).select(
        *initial_batch_df.columns
    )
    totals_df = _aggregate_quarterly_totals(
        initial_batch_df.unionByName(changes_df),
        "employee_id",
        customer_versions=["customer_id", "version"],
        distinct_customers=["customer_id"],
    )
    matched_df = totals_df.join(
        tables["employees"].select("employee_id"), "employee_id"
    )
    return cast_to_double(
        _add_sales_rank(matched_df.select(*totals_df.columns)), "total_sales"
    )
