"""Queries for inspecting and parsing the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.plans.ingest.staging import load_entity, receive_files
from martwright.sources import csv_files
from martwright.sources.schemas import (
    COUNTRY_STATS,
    CUSTOMERS,
    DELTA_BATCH_ENTITIES,
    FIRST_BATCH_ENTITIES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    Entity,
)
from martwright.sources.store import Store
from martwright.sources.tables import read_source_tables


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source_tables(spark, data_dir)["landing_files"]


def _stage_entity(spark: SparkSession, data_dir: str, entity: Entity) -> Store:
    """Return a new store containing one entity's staging and quarantine tables."""
    store = Store.fresh(spark, f"stage-{entity.name}")
    receive_files(store, _read_landing_files(spark, data_dir), [entity], entity.name)
    load_entity(store, entity.name, entity)
    return store


def check_file_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and grade each CSV file before loading, reporting encoding, size and duplicates.

    A file fails if it has no records, or if 1% or more of its records are duplicates.
    """
    files = _read_landing_files(spark, data_dir).filter(
        F.col("file_name").endswith(".csv")
    )
    distinct_count = F.size(
        F.array_distinct(F.transform("records", csv_files.canonical_record))
    )
    file_stats = csv_files.decode_files(files).select(
        "file_id",
        "file_name",
        "encoding",
        F.size("header").alias("column_count"),
        F.size("records").cast("bigint").alias("total"),
        (F.size("records") - distinct_count).cast("bigint").alias("violations"),
    )
    return (
        checks.apply_grading(
            file_stats, checks.grade_on_violation_rate(1, empty=checks.FAIL)
        )
        .withColumnsRenamed({"total": "records", "violations": "copies"})
        .drop("value", "severity")
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's snake_case name, and whether it is in the schema or is duplicated."""
    entities = [*FIRST_BATCH_ENTITIES.values(), *DELTA_BATCH_ENTITIES.values()]
    parsed_files = csv_files.parse_file_headers(
        _read_landing_files(spark, data_dir), entities
    )
    headers = parsed_files.select(
        "*", F.posexplode("names").alias("index", "normalized")
    )
    normalized_name = F.col("normalized")
    return headers.select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        F.get("header", "index").alias("original"),
        normalized_name,
        F.array_contains("declared", normalized_name).alias("declared"),
        (F.size(F.filter("names", lambda name: name == normalized_name)) > 1).alias(
            "collides"
        ),
    )


def csv_read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable customer files into one table, preserving their text values."""
    records = csv_files.read_records(_read_landing_files(spark, data_dir), CUSTOMERS)
    return records.filter("fields IS NOT NULL").select("file_id", *CUSTOMERS.columns)


def csv_conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that satisfy the schema and key constraints, and quarantine the rest."""
    return _stage_entity(spark, data_dir, ORDER_HEADERS).read("staging/order_headers")


def csv_reject_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected order line with its file ID, rejection reason and raw fields."""
    store = _stage_entity(spark, data_dir, ORDER_DETAILS)
    raw_field_exprs = [
        f"fields[{index}] AS {name}_text"
        for index, name in enumerate(ORDER_DETAILS.columns)
    ]
    return store.read("quarantine/order_details_records").selectExpr(
        "file_id", "reason", *raw_field_exprs
    )


def csv_parse_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country files into typed rows, handling currency signs, percent signs and commas.

    Numbers that still cannot be parsed become null and are counted in ``invalid_values``.
    """
    records = csv_files.read_records(
        _read_landing_files(spark, data_dir), COUNTRY_STATS
    )
    return records.filter("fields IS NOT NULL").select(
        "file_id",
        "country",
        "largest_city",
        "density",
        "gdp",
        "life_expectancy",
        "minimum_wage",
        "unemployment_rate",
        "population",
        "invalid_values",
    )
