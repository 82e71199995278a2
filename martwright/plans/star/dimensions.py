"""The six dimension tables. A full load assigns surrogate keys from 1 in natural key order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import local_time, whole_years_between
from martwright.operators.calendar import build_date_spine, with_date_attributes
from martwright.operators.keys import with_surrogate_keys
from martwright.operators.rows import build_lookup_table, union_all
from martwright.plans.sales import (
    ADDRESS_TABLES,
    CUSTOMER_HISTORY,
    FIRST_LOAD_DATE,
    standard_country,
    standardize_country_names,
)
from martwright.sources.schemas import LOCATION_COLUMNS, SHIP_TO_COLUMNS
from martwright.sources.tables import Tables, read_source_tables

# Month and day names are in Spanish; the week starts on Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

COUNTRY_METRICS = ("density", "gdp", "life_expectancy")


def date_dimension(tables: Tables, load_date: date = FIRST_LOAD_DATE) -> DataFrame:
    """Build one row per day from the earliest to the latest order date.

    If there are no orders, the only row is January 1 of the load year.
    """
    date_spine = build_date_spine(
        tables["order_headers"], "order_date", date(load_date.year, 1, 1)
    )
    return with_date_attributes(date_spine, MONTH_NAMES, DAY_NAMES)


def build_initial_customer_versions(
    tables: Tables, load_date: date = FIRST_LOAD_DATE
) -> DataFrame:
    """Build version 1 of every first-batch customer, without surrogate keys."""
    return CUSTOMER_HISTORY.first_versions(
        standardize_country_names(tables["customers"]), load_date
    )


def customer_dimension(tables: Tables, load_date: date = FIRST_LOAD_DATE) -> DataFrame:
    """Build the customer dimension: version 1 of each customer, valid from the load date."""
    versions = build_initial_customer_versions(tables, load_date)
    return with_surrogate_keys(versions, "customer_key", ["customer_id"])


def product_dimension(tables: Tables) -> DataFrame:
    """Denormalize products with their category and supplier; unmatched lookups yield nulls."""
    categories = tables["category"].selectExpr(
        "category_id", "category_name", "description AS category_description"
    )
    suppliers = tables["suppliers"].select(
        "supplier_id",
        F.col("company_name").alias("supplier_name"),
        standard_country("country").alias("supplier_country"),
    )
    products = (
        tables["products"]
        .join(categories, "category_id", "left")
        .join(suppliers, "supplier_id", "left")
        .select(
            "product_id",
            "product_name",
            "quantity_per_unit",
            "unit_price",
            "category_name",
            "category_description",
            "supplier_name",
            "supplier_country",
            "discontinued",
        )
    )
    return with_surrogate_keys(products, "product_key", ["product_id"])


def build_employee_profiles(tables: Tables) -> DataFrame:
    """Return employees with their full name, age at hire and standardized country."""
    return standardize_country_names(tables["employees"]).select(
        "employee_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "title",
        "birth_date",
        "hire_date",
        whole_years_between("birth_date", "hire_date").alias("age_at_hire"),
        "city",
        "region",
        "country",
        "reports_to",
    )


def employee_dimension(tables: Tables) -> DataFrame:
    """Join employees to their managers. An unmatched ``reports_to`` yields a null manager."""
    profiles = build_employee_profiles(tables)
    managers = profiles.selectExpr(
        "employee_id AS manager_id", "full_name AS manager_name"
    )
    employees = profiles.join(
        managers, F.col("reports_to") == F.col("manager_id"), "left"
    )
    return with_surrogate_keys(
        employees.drop("reports_to"), "employee_key", ["employee_id"]
    )


def shipper_dimension(tables: Tables) -> DataFrame:
    """Build the shipper dimension with company name and phone."""
    shippers = tables["shipper"].select("shipper_id", "company_name", "phone")
    return with_surrogate_keys(shippers, "shipper_key", ["shipper_id"])


def extract_locations(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each row's location (the ship-to columns, if present) and standardize its country.

    Rows whose address, city and country are all null are dropped.
    """
    columns = SHIP_TO_COLUMNS if SHIP_TO_COLUMNS[0] in df.columns else LOCATION_COLUMNS
    locations = df.select(*columns, *extra_columns).toDF(
        *LOCATION_COLUMNS, *extra_columns
    )
    return standardize_country_names(
        locations.dropna(how="all", subset=["address", "city", "country"])
    )


def get_first_batch_locations(tables: Tables) -> DataFrame:
    """Return the distinct locations of customers, employees, suppliers and orders."""
    return union_all(
        extract_locations(tables[name]) for name in ADDRESS_TABLES
    ).distinct()


def build_keyed_locations(tables: Tables) -> DataFrame:
    """Return the first batch's locations with their ``geography_key`` surrogate key."""
    return with_surrogate_keys(
        get_first_batch_locations(tables), "geography_key", LOCATION_COLUMNS
    )


def join_country_metrics(df: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Left join metrics on ``country``, taking each metric's maximum for duplicate countries."""
    metrics = build_lookup_table(
        country_stats,
        ["country"],
        *(F.max(name).alias(name) for name in COUNTRY_METRICS),
    )
    return df.join(metrics, "country", "left").select(*df.columns, *COUNTRY_METRICS)


def geography_dimension(tables: Tables) -> DataFrame:
    """Build one row per distinct first-batch location, enriched with country metrics.

    ``first_loaded_at`` is null here; locations added by a delta batch get that batch's timestamp.
    """
    locations = build_keyed_locations(tables).withColumn(
        "first_loaded_at", local_time(None)
    )
    return join_country_metrics(locations, tables["country_stats"])


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension spanning the order dates, including days without orders."""
    return date_dimension(read_source_tables(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial SCD Type 2 customer dimension: one current version per customer."""
    return customer_dimension(read_source_tables(spark, data_dir)).drop(
        "version", "loaded_at"
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, denormalized with category and supplier."""
    return product_dimension(read_source_tables(spark, data_dir))


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee dimension, with age at hire and the manager's name."""
    return employee_dimension(read_source_tables(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography dimension: addresses from four tables, with country metrics."""
    return geography_dimension(read_source_tables(spark, data_dir)).drop(
        "first_loaded_at"
    )


def dim_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipper dimension, including shippers without orders."""
    return shipper_dimension(read_source_tables(spark, data_dir))
