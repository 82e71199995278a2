"""Data quality reports, one per check type."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.operators.checks import Check, Grade
from martwright.operators.rows import with_match_flag, distinct_keys, union_all
from martwright.plans.quality import rules
from martwright.plans.sales import STANDARD_COUNTRIES
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.tables import read_source_tables

_FIRST_BATCH_TABLES = (
    "order_details",
    "order_headers",
    "customers",
    "products",
    "suppliers",
    "employees",
    "country_stats",
)
_TABLE_NAME_EXPR = "entity AS table_name"
_COUNT_COLUMNS = ("total", "violations")
_GRADE_COLUMNS = ("status", "severity")


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged table's size and exact duplicates. Delta rows are compared per batch."""
    tables = read_source_tables(spark, data_dir)

    def build_report(name: str) -> DataFrame:
        df = tables[name].drop("row_id")
        return checks.duplicate_rows(df, name).selectExpr(
            _TABLE_NAME_EXPR,
            "total",
            f"{len(df.columns)} AS column_count",
            "violations AS copies",
            "value AS copies_pct",
            *_GRADE_COLUMNS,
        )

    table_names = [
        name
        for name in (*_FIRST_BATCH_TABLES, *DELTA_BATCH_ENTITIES)
        if name != "employees"
    ]
    return union_all(map(build_report, table_names))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of each initial-batch column with nulls. A rate of 15% or more fails."""
    tables = read_source_tables(spark, data_dir)
    suite = {
        name: [*map(checks.null_rate, tables[name].columns)]
        for name in _FIRST_BATCH_TABLES
    }
    return (
        checks.run_suite(tables, suite)
        .filter("violations > 0")
        .selectExpr(
            _TABLE_NAME_EXPR,
            "column_name",
            "total",
            "violations AS null_count",
            "value AS null_pct",
            *_GRADE_COLUMNS,
        )
    )


def check_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing regions and shipping fields per delta batch, also graded as business issues.

    Any missing customer region is critical. A shipping field is critical at 50% or more missing.
    """
    tables = read_source_tables(spark, data_dir)
    shipping_grade_sql = checks.build_grading_sql(
        ("2 * violations < total", checks.WARNING), otherwise=Grade("CRITICAL", "HIGH")
    )
    issue_grade = F.when(
        F.col("column_name") != "region", F.expr(shipping_grade_sql)
    ).when(F.col("violations") > 0, F.expr(Grade("CRITICAL", "CRITICAL").sql))
    results_df = checks.run_suite(tables, rules.MISSING_RATE_RULES, by=["loaded_at"])
    return results_df.withColumn("issue", issue_grade).selectExpr(
        "loaded_at",
        _TABLE_NAME_EXPR,
        "column_name",
        "total",
        "violations AS missing",
        "value AS missing_pct",
        *_GRADE_COLUMNS,
        "issue.status AS issue_status",
        "issue.severity AS issue_severity",
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations and grades for the row-level rules on prices, quantities and order dates."""
    results_df = checks.run_suite(read_source_tables(spark, data_dir), rules.ROW_RULES)
    return results_df.selectExpr(
        _TABLE_NAME_EXPR, "check_name AS rule_name", *_COUNT_COLUMNS, *_GRADE_COLUMNS
    )


def check_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range order line prices, quantities and discounts per batch."""
    tables = read_source_tables(spark, data_dir)
    lines_df = union_all([tables["order_details"], tables["order_details_delta"]])
    results_df = checks.check_bounds(
        lines_df, "order_details", rules.LINE_BOUNDS, by=["loaded_at"]
    )
    return results_df.select(
        "loaded_at",
        "column_name",
        "total",
        "too_low",
        "too_high",
        "violations",
        *_GRADE_COLUMNS,
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each critical field's fill rate with its table's completeness score and grade."""
    suite = {
        name: [
            checks.completeness(fields),
            *(replace(checks.completeness([field]), name="filled") for field in fields),
        ]
        for name, fields in rules.CRITICAL_FIELDS.items()
    }
    is_table_level = F.col("check_name") == "completeness"
    field_result = F.struct("column_name", F.col("value").alias("filled_pct"))
    table_result = F.struct(F.col("value").alias("score"), *_GRADE_COLUMNS)
    return (
        checks.run_suite(read_source_tables(spark, data_dir), suite)
        .groupBy("entity")
        .agg(
            F.collect_list(F.when(~is_table_level, field_result)).alias("fields"),
            F.first(F.when(is_table_level, table_result), ignorenulls=True).alias(
                "overall"
            ),
        )
        .selectExpr(_TABLE_NAME_EXPR, "inline(fields)", "overall.*")
    )


def check_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed IDs, postal codes, phone numbers and currency codes, with three samples."""
    tables = read_source_tables(spark, data_dir)
    results_df = checks.run_sampled_suite(
        tables, rules.FORMAT_RULES, samples=3, by_frequency=False
    )
    return results_df.selectExpr(
        _TABLE_NAME_EXPR, "column_name", *_COUNT_COLUMNS, "samples", *_GRADE_COLUMNS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys and affected rows per table, with the three most frequent keys."""
    results_df = checks.unique_keys(
        read_source_tables(spark, data_dir), rules.BUSINESS_KEYS, samples=3
    )
    return results_df.selectExpr(
        _TABLE_NAME_EXPR,
        "total",
        "repeated_keys",
        "violations",
        "samples",
        *_GRADE_COLUMNS,
    )


def check_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent dates within a row, such as a ship date before the order date."""
    results_df = checks.run_suite(
        read_source_tables(spark, data_dir), rules.CROSS_FIELD_RULES
    )
    return results_df.selectExpr(
        _TABLE_NAME_EXPR, "check_name AS rule_name", *_COUNT_COLUMNS, *_GRADE_COLUMNS
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disallowed titles and destination countries, with the five most frequent values."""
    tables = read_source_tables(spark, data_dir)
    known_countries_df = distinct_keys(
        tables["country_stats"], "country", "ship_country"
    )
    headers_df = with_match_flag(
        tables["order_headers"], known_countries_df, "has_statistics"
    )
    suite: dict[str, list[Check]] = {
        "customers": [
            checks.in_domain("contact_title", rules.CONTACT_TITLES, ignore_case=True)
        ],
        "employees": [checks.in_domain("title_of_courtesy", rules.COURTESY_TITLES)],
        "order_headers": [
            checks.in_domain(
                "ship_country", STANDARD_COUNTRIES, also_allowed="has_statistics"
            )
        ],
    }
    tables_to_check = ChainMap({"order_headers": headers_df}, tables)
    results_df = checks.run_sampled_suite(
        tables_to_check, suite, samples=5, by_frequency=True
    )
    return results_df.selectExpr(
        _TABLE_NAME_EXPR, "column_name", *_COUNT_COLUMNS, "samples", *_GRADE_COLUMNS
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each delta batch's latest order and shipment at load time."""
    headers_df = read_source_tables(spark, data_dir)["order_headers_delta"]
    date_cols = ["order_date", "shipped_date"]
    results_df = checks.freshness(
        headers_df,
        "order_headers_delta",
        date_cols,
        as_of=F.col("loaded_at"),
        by=["loaded_at"],
    )
    return results_df.selectExpr(
        "loaded_at",
        "column_name",
        "total",
        "newest",
        "span_days",
        "value AS age_hours",
        *_GRADE_COLUMNS,
    )
