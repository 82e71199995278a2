"""CSV extracts for dashboards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import divide_and_round
from martwright.plans.ingest.conformance import census
from martwright.plans.products.employees import employee_performance
from martwright.plans.star.dimensions import employee_dimension, shipper_dimension
from martwright.runtime import run_in_parallel
from martwright.sources.csv_extracts import export_csv
from martwright.sources.store import Store
from martwright.sources.tables import read_source_tables

# Maps each extract name to its CSV field separator.
EXTRACT_SEPARATORS = {
    "employee_performance": ";",
    "dim_employee": ",",
    "dim_shipper": ",",
    "entity_metrics": ";",
}
_COUNTED_TABLES = (
    "order_headers",
    "order_details",
    "products",
    "customers",
    "employees",
)


def _round_currency_columns(performance_df: DataFrame) -> DataFrame:
    return performance_df.withColumns(
        {
            "total_sales": F.round("total_sales", 2).cast("decimal(38,2)"),
            "sales_per_order": divide_and_round("total_sales", "order_count"),
        }
    )


def export_extracts(
    store: Store, build_extract: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each extract in ``EXTRACT_SEPARATORS`` with ``build_extract(name)`` and read it back."""

    def export(name: str) -> DataFrame:
        df = (
            _round_currency_columns(build_extract(name))
            if name == "employee_performance"
            else build_extract(name)
        )
        return export_csv(store, name, df, EXTRACT_SEPARATORS[name])

    return run_in_parallel(store.spark, EXTRACT_SEPARATORS, export)


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial batch's extracts and return employee performance as read back from CSV."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "extracts")
    builders = {
        "employee_performance": employee_performance,
        "dim_employee": employee_dimension,
        "dim_shipper": shipper_dimension,
        "entity_metrics": lambda source_tables: census(
            spark, source_tables, _COUNTED_TABLES
        ).selectExpr("entity", "'rows' AS metric", "total AS value"),
    }
    return export_extracts(store, lambda name: builders[name](tables))[
        "employee_performance"
    ]
