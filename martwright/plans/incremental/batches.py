"""Delta batch helpers. A batch is the rows of the three delta tables that share a ``loaded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.operators import checks
from martwright.operators.rows import union_all
from martwright.plans.quality.rules import NEGATIVE_LINE_CONDITION
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables


def between(df: DataFrame, after: str | None, through: str | None = None) -> DataFrame:
    """Filter to batches where ``after < loaded_at <= through``. A bound of None is ignored."""
    if after:
        df = df.filter(F.col("loaded_at") > local_time(after))
    if through:
        df = df.filter(F.col("loaded_at") <= local_time(through))
    return df


def filter_from_batch(df: DataFrame, first_batch: str) -> DataFrame:
    """Filter to ``first_batch`` and all later batches."""
    return df.filter(F.col("loaded_at") >= local_time(first_batch))


def get_latest_batch(df: DataFrame) -> str | None:
    """Return the maximum ``loaded_at`` as a string, the format used for table watermarks."""
    return df.agg(F.max("loaded_at").cast("string")).first()[0]


def has_pending_batches(store: Store, table: str, through: str | None) -> bool:
    """Return whether the stored table's watermark is earlier than ``through``."""
    return (store.mark(table) or "") < (through or "")


def summarize_batches(tables: Tables) -> DataFrame:
    """Return each batch's row count per delta table, negative line count and order date range."""
    delta_rows = union_all(
        [
            tables["customers_delta"].selectExpr("loaded_at", "true AS is_customer"),
            tables["order_headers_delta"].selectExpr(
                "loaded_at", "true AS is_header", "order_date"
            ),
            tables["order_details_delta"].selectExpr(
                "loaded_at",
                "true AS is_line",
                f"{NEGATIVE_LINE_CONDITION} AS is_negative",
            ),
        ]
    )
    return delta_rows.groupBy("loaded_at").agg(
        F.count("*").alias("rows_received"),
        F.count("is_customer").alias("customer_rows"),
        F.count("is_header").alias("header_rows"),
        F.count("is_line").alias("line_rows"),
        F.count_if("is_negative").alias("negative_lines"),
        F.count("order_date").alias("dated_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def availability_results(batch_summary: DataFrame) -> DataFrame:
    """Convert ``summarize_batches`` output to check results that warn on missing delta tables."""
    counts = batch_summary.selectExpr(
        "loaded_at",
        "'available' AS check_name",
        "stack(3, 'customers_delta', customer_rows, 'order_headers_delta', header_rows, "
        "'order_details_delta', line_rows) AS (entity, total)",
    )
    grading = checks.build_grading_sql(
        ("total > 0", checks.PASS), otherwise=checks.WARNING
    )
    return checks.apply_grading(counts, grading, value="total")


def check_delta_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch has rows in all three delta tables, and its order date range."""
    return summarize_batches(read_source_tables(spark, data_dir)).selectExpr(
        "loaded_at",
        "customer_rows",
        "header_rows",
        "line_rows",
        "if(least(customer_rows, header_rows, line_rows) = 0, 'WARNING', 'PASS') AS status",
        "dated_orders",
        "first_order_date",
        "last_order_date",
        "if(dated_orders = 0, 'WARNING', 'INFO') AS date_status",
    )
