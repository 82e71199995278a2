"""Fill missing ship-to fields on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import year_and_quarter
from martwright.functions.money import sum_or_zero
from martwright.functions.text import is_null_or_empty
from martwright.operators.imputation import mode_by_context
from martwright.operators.repairs import repair, trace_of, was_repaired
from martwright.operators.rows import build_lookup_table
from martwright.plans.remediation.regions import infer_regions, map_regions
from martwright.plans.sales import (
    DESTINATION_COLUMNS,
    compute_order_totals,
    orders,
    standard_country,
)
from martwright.runtime import materialize
from martwright.sources.tables import Tables, read_source_tables


def fill_from_delta_customers(
    headers_df: DataFrame, repaired_customers_df: DataFrame
) -> DataFrame:
    """Fill delta orders' null ship regions and postal codes from the same batch's customer row."""
    join_keys = ["loaded_at", "customer_id"]
    fields = ("region", "postal_code")
    customer_lookup_df = build_lookup_table(
        repaired_customers_df,
        join_keys,
        *(F.max_by(field, "row_id").alias(field) for field in fields),
    )
    filled_df = headers_df.join(customer_lookup_df, join_keys, "left").select(
        *headers_df.columns, *fields
    )
    for field in fields:
        column = f"ship_{field}"
        filled_df = repair(
            filled_df, column, F.col(column).isNull(), F.col(field), "delta_customer"
        )
    return filled_df.drop(*fields)


def inherit_regions(
    headers_df: DataFrame, repaired_customers_df: DataFrame
) -> DataFrame:
    """Deduplicate orders and fill null ship regions with the customer's region."""
    regions_df = repaired_customers_df.select("customer_id", "region")
    joined_df = headers_df.distinct().join(regions_df, "customer_id", "left")
    is_null = F.col("ship_region").isNull()
    repaired_df = repair(joined_df, "ship_region", is_null, F.col("region"), "customer")
    return repaired_df.select(*headers_df.columns, trace_of("ship_region"))


def _get_orders_with_regions(tables: Tables, *columns: str) -> DataFrame:
    headers_df = tables["order_headers"].select(
        "order_id", "customer_id", "ship_region", *columns
    )
    regions_df = materialize(infer_regions(tables).select("customer_id", "region"))
    return inherit_regions(headers_df, regions_df)


def fill_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the ship region and postal code of delta orders, and flag pending shipments.

    A null ship date means the order has not shipped yet, so it is never filled.
    """
    tables = read_source_tables(spark, data_dir)
    customers_df = map_regions(tables, "customers_delta")
    return fill_from_delta_customers(
        tables["order_headers_delta"], customers_df
    ).select(
        "row_id",
        "order_id",
        "ship_region",
        "ship_postal_code",
        was_repaired("ship_region").alias("region_filled"),
        was_repaired("ship_postal_code").alias("postal_code_filled"),
        F.col("shipped_date").isNull().alias("pending"),
    )


def inherit_ship_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ship regions on first-batch orders from the repaired customer records."""
    return _get_orders_with_regions(read_source_tables(spark, data_dir)).select(
        "order_id",
        "customer_id",
        "ship_region",
        was_repaired("ship_region").alias("inherited"),
    )


def infer_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes with the mode for the order's address, or else for its city."""
    headers_df = orders(
        read_source_tables(spark, data_dir), "ship_postal_code", *DESTINATION_COLUMNS
    )
    is_missing = is_null_or_empty("ship_postal_code")
    keys_by_method = {
        "address": DESTINATION_COLUMNS,
        "city": ["ship_city", "ship_country"],
    }
    candidates_df = headers_df.filter(is_missing)
    for method, join_keys in keys_by_method.items():
        modes_df = mode_by_context(
            headers_df.filter(~is_missing), join_keys, "ship_postal_code", method
        )
        candidates_df = candidates_df.join(modes_df, join_keys, "left")
    best_match = F.coalesce(*keys_by_method)
    method_labels = [
        F.when(F.col(method).isNotNull(), method) for method in keys_by_method
    ]
    return candidates_df.select(
        "order_id",
        best_match["value"].alias("ship_postal_code"),
        F.coalesce(*method_labels, F.lit("none")).alias("method"),
        F.coalesce(best_match["support"], F.lit(0)).alias("support"),
    )


def sales_by_repaired_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly sales by country and repaired ship region.

    ``repaired_sales`` is the amount from orders whose ship region was imputed.
    """
    tables = read_source_tables(spark, data_dir)
    repaired_amount = F.when(was_repaired("ship_region"), F.col("amount"))
    return (
        _get_orders_with_regions(tables, "order_date", "ship_country")
        .dropna(subset=["order_date", "ship_country"])
        .join(compute_order_totals(tables), "order_id")
        .groupBy(
            *year_and_quarter("order_date"),
            standard_country("ship_country").alias("country"),
            F.col("ship_region").alias("region"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").cast("double").alias("total_sales"),
            sum_or_zero(repaired_amount).cast("double").alias("repaired_sales"),
        )
    )
