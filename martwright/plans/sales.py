"""Shared constants and helpers for the sales model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import line_amount
from martwright.functions.text import recode
from martwright.operators.history import Scd2History
from martwright.operators.integrity import ForeignKey
from martwright.operators.rows import distinct_keys
from martwright.sources.schemas import LOCATION_COLUMNS
from martwright.sources.store import hash_partitioning, range_partitioning
from martwright.sources.tables import Tables

FIRST_LOAD_DATE = date(2024, 1, 1)

# Maps country aliases to the standard names used in the country statistics.
STANDARD_COUNTRIES = {
    "UK": "United Kingdom",
    "USA": "United States",
    "Ireland": "Republic of Ireland",
}

# First-batch tables with address columns.
ADDRESS_TABLES = ("customers", "employees", "suppliers", "order_headers")

LINE_KEY = ["order_id", "product_id"]
MEASURES = ["unit_price", "quantity", "discount"]

# Default partitioning for mutable tables. An update rewrites only the affected partitions.
ORDER_PARTITIONING = range_partitioning("order_id", 1_000_000, 1024)
CUSTOMER_PARTITIONING = hash_partitioning("customer_id", 8)

# Ship-to columns required to map an order to the geography dimension.
DESTINATION_COLUMNS = ["ship_address", "ship_city", "ship_country"]

FOREIGN_KEYS = (
    ForeignKey("territory", "region_id", "sales_region", "region_id"),
    ForeignKey("products", "category_id", "category", "category_id"),
    ForeignKey("products", "supplier_id", "suppliers", "supplier_id"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("order_headers", "employee_id", "employees", "employee_id"),
    ForeignKey("order_headers", "ship_via", "shipper", "shipper_id"),
    ForeignKey("order_details", "order_id", "order_headers", "order_id"),
    ForeignKey("order_details", "product_id", "products", "product_id"),
    ForeignKey("employee_territories", "employee_id", "employees", "employee_id"),
    ForeignKey("employee_territories", "territory_id", "territory", "territory_id"),
)

# Parent tables whose source data never contains duplicate keys.
UNIQUE_KEY_PARENT_TABLES = (
    "category",
    "shipper",
    "sales_region",
    "suppliers",
    "employees",
    "products",
)

# A change to company_name alone does not create a new SCD2 version.
CUSTOMER_HISTORY = Scd2History(
    key="customer_id",
    attributes=("company_name", "contact_name", "contact_title", *LOCATION_COLUMNS),
    tracked=("contact_name", "contact_title", *LOCATION_COLUMNS),
)


def get_foreign_keys(entity: str) -> list[ForeignKey]:
    """Return the foreign keys whose child table is ``entity``."""
    return [key for key in FOREIGN_KEYS if key.child == entity]


def standard_country(column: Column | str) -> Column:
    """Map country aliases to their standard names, leaving all other values unchanged."""
    return recode(column, STANDARD_COUNTRIES)


def get_country_column(df: DataFrame) -> str:
    """Return the name of the table's country column."""
    return "ship_country" if "ship_country" in df.columns else "country"


def standardize_country_names(df: DataFrame) -> DataFrame:
    """Standardise the names in the table's country column, if it has one."""
    column = get_country_column(df)
    return (
        df.withColumn(column, standard_country(column)) if column in df.columns else df
    )


def get_order_lines(tables: Tables) -> DataFrame:
    """Return the deduplicated first-batch order lines with their ``amount``."""
    return with_amount(tables["order_details"].select(*LINE_KEY, *MEASURES).distinct())


def with_amount(lines: DataFrame) -> DataFrame:
    """Add each line's ``amount``. Recomputing it after a join keeps it out of the shuffle."""
    return lines.withColumn("amount", line_amount())


def orders(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated first-batch orders with the given columns and standard country names."""
    if not columns:
        return distinct_keys(tables["order_headers"], "order_id")
    return standardize_country_names(
        tables["order_headers"].select("order_id", *columns)
    ).distinct()


def sales_lines(tables: Tables, *order_columns: str) -> DataFrame:
    """Inner join order lines to their orders, adding the given order columns."""
    return with_amount(
        get_order_lines(tables).join(orders(tables, *order_columns), "order_id")
    )


def compute_order_totals(tables: Tables) -> DataFrame:
    """Aggregate order lines by order ID into a count (``lines``), ``units`` and ``amount``."""
    return (
        get_order_lines(tables)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("amount"),
        )
    )


def product_categories(tables: Tables) -> DataFrame:
    """Return ``product_id`` and ``category_name`` for products with a matching category."""
    joined_df = tables["products"].join(tables["category"], "category_id")
    return joined_df.select("product_id", "category_name")
