"""Source data profiling: summary statistics, cardinalities, quantiles and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import year_and_quarter
from martwright.mart import logged_run
from martwright.operators import profiling
from martwright.operators.rows import distinct_rows, union_all
from martwright.plans.sales import (
    LINE_KEY,
    MEASURES,
    get_order_lines,
    orders,
    product_categories,
)
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

PROFILED_COLUMNS = {
    "order_details": MEASURES,
    "order_details_delta": MEASURES,
    "order_headers": ["freight"],
    "order_headers_delta": ["freight"],
    "products": ["unit_price", "units_in_stock"],
}
PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def record_entity_metrics(store: Store, tables: Tables) -> DataFrame:
    """Append summary statistics for ``PROFILED_COLUMNS`` to the mart and return them."""
    with logged_run(store, "entity_metrics") as run:
        metrics_future = run.measure(
            profiling.describe_columns(tables, PROFILED_COLUMNS)
        )
    return metrics_future.result().select("entity", "column_name", "metric", "value")


def entity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean, standard deviation and exact median for each numeric measure."""
    return record_entity_metrics(
        Store.fresh(spark, "metrics"), read_source_tables(spark, data_dir)
    )


def detect_line_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price or quantity is outside the IQR fences for their product."""
    tables = read_source_tables(spark, data_dir)
    group_cols = ["product_id"]
    measure_cols = ["unit_price", "quantity"]
    fences_df = profiling.compute_iqr_fences(
        get_order_lines(tables), group_cols, measure_cols
    )
    outliers_df = profiling.find_outliers(
        tables["order_details"], fences_df, group_cols, measure_cols
    )
    return distinct_rows(outliers_df.drop(*MEASURES))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the three large source tables."""
    tables = read_source_tables(spark, data_dir)
    return union_all(
        profiling.column_cardinalities(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("order_details", "order_headers", "customers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount percentiles per category, for setting range and outlier thresholds."""
    tables = read_source_tables(spark, data_dir)
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles)
    return (
        get_order_lines(tables)
        .join(product_categories(tables), "product_id")
        .groupBy("category_name")
        .agg(F.count("*").alias("line_count"), amount_by_percentile.alias("by_pct"))
        .select("*", F.explode("by_pct").alias("pct", "approx_amount"))
        .select("category_name", "pct", "line_count", "approx_amount")
    )


def approx_employee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and customers per employee by quarter, by year and overall.

    HyperLogLog sketches are built once at quarterly grain and merged for the longer periods.
    """
    tables = read_source_tables(spark, data_dir)
    headers_df = orders(tables, "order_date", "employee_id", "customer_id").dropna(
        subset="order_date"
    )
    quarterly_sketches_df = (
        tables["order_details"]
        .select(*LINE_KEY)
        .distinct()
        .join(
            headers_df.join(tables["employees"], "employee_id", "left_semi"), "order_id"
        )
        .groupBy("employee_id", *year_and_quarter("order_date"))
        .agg(
            F.count("*").alias("lines"),
            profiling.distinct_sketch("product_id").alias("products"),
            profiling.distinct_sketch("customer_id").alias("customers"),
        )
    )
    group_cols = ["employee_id", "year", "quarter"]
    return quarterly_sketches_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
