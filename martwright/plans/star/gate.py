"""The ingestion quality gate: critical checks that block an entire batch from being loaded."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.mart import Run, logged_run
from martwright.operators import checks
from martwright.operators.checks import Check
from martwright.operators.rows import union_all
from martwright.plans.quality.rules import BUSINESS_KEYS, NEGATIVE_LINE_CONDITION
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

_FIRST_BATCH_TABLES = (
    "order_headers",
    "order_details",
    "products",
    "customers",
    "employees",
)


class GateClosed(Exception):
    """Raised when a batch fails the quality gate. The check results are in the indicator log."""


def _build_gate_suite(table_names: Iterable[str]) -> dict[str, list[Check]]:
    suite = {}
    for name in table_names:
        key = BUSINESS_KEYS[name][0]
        suite[name] = [Check("null_key", key, f"{key} IS NULL")]
        if name.startswith("order_details"):
            suite[name].append(Check("negative_values", None, NEGATIVE_LINE_CONDITION))
    return suite


def evaluate_first_batch_gate(tables: Tables) -> DataFrame:
    """Run the quality gate checks on the first batch."""
    return checks.run_suite(tables, _build_gate_suite(_FIRST_BATCH_TABLES))


def evaluate_delta_gate(tables: Tables) -> DataFrame:
    """Run the quality gate checks on each delta batch."""
    return checks.run_suite(
        tables, _build_gate_suite(DELTA_BATCH_ENTITIES), by=["loaded_at"]
    )


def record_gate_results(run: Run, results: DataFrame) -> DataFrame:
    """Persist the gate results and the checked tables' row counts; return the stored results."""
    stored_results = run.record(results).result()
    row_counts = stored_results.filter("check_name = 'null_key'").withColumnRenamed(
        "total", "rows"
    )
    run.measure_columns(row_counts, "rows")
    return stored_results


def ingestion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch passes the gate: no null keys and no negative prices or quantities.

    The first batch has a null ``loaded_at``. Tables with no rows in a batch are omitted.
    """
    tables = read_source_tables(spark, data_dir)
    with logged_run(Store.fresh(spark, "ingestion-gate"), "ingestion_gate") as run:
        stored_results = record_gate_results(
            run,
            union_all([evaluate_first_batch_gate(tables), evaluate_delta_gate(tables)]),
        )
    return checks.with_failure_count(
        stored_results.filter("total > 0"), "failures", ["loaded_at"]
    ).select(
        "loaded_at",
        F.col("entity").alias("table_name"),
        "check_name",
        "total",
        "violations",
        "status",
        (F.col("failures") == 0).alias("batch_admitted"),
    )
