"""Data quality suite for delta batches, with run logging and trend reporting.

Each batch is logged as a separate run, but all batches are validated in the same scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.mart import (
    INDICATORS,
    RUN_EVENTS,
    append_to_mart,
    new_run_id,
    now_literal,
    derive_run_outcome,
    run_log,
)
from martwright.operators import checks
from martwright.operators.rows import union_all
from martwright.plans.quality import rules
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

PROCESS_NAME = "delta_quality_suite"

_STATUS_ORDER = ["PASS", "WARNING", "FAIL"]


def _build_run_id_column() -> Column:
    return F.concat(
        F.lit(f"{new_run_id(PROCESS_NAME)}@"), F.col("loaded_at").cast("string")
    )


def evaluate_delta_suite(tables: Tables) -> DataFrame:
    """Run the suite on every delta batch and return the graded results."""
    business_keys = {name: rules.BUSINESS_KEYS[name] for name in DELTA_BATCH_ENTITIES}
    return union_all(
        [
            checks.run_suite(tables, rules.DELTA_SUITE, by=["loaded_at"]),
            checks.unique_keys(tables, business_keys, by=["loaded_at"]),
        ]
    )


def record_delta_checks(
    store: Store, tables: Tables, run_id: Column | None = None
) -> DataFrame:
    """Append the check results for every batch to the indicator log and return them."""
    run_id = _build_run_id_column() if run_id is None else run_id
    return append_to_mart(
        store, INDICATORS, evaluate_delta_suite(tables).withColumn("run_id", run_id)
    )


def check_delta_batches(store: Store, tables: Tables) -> DataFrame:
    """Log a start event, the check results, and an end event with the outcome for each batch.

    Returns the stored check results.
    """
    run_id = _build_run_id_column()
    batches_df = union_all(
        tables[name].select("loaded_at") for name in DELTA_BATCH_ENTITIES
    ).distinct()
    start_events_df = batches_df.withColumns(
        {"run_id": run_id, "process": F.lit(PROCESS_NAME), "started_at": now_literal()}
    )
    append_to_mart(store, RUN_EVENTS, start_events_df)

    results_df = record_delta_checks(store, tables, run_id)

    run_metrics = F.expr("""map(
            'tables_present', count_if(check_name = 'min_rows'),
            'rows_checked', sum(if(check_name = 'min_rows', total, 0)),
            'passed', count_if(status = 'PASS'),
            'warned', count_if(status = 'WARNING'),
            'failed', count_if(status = 'FAIL'))""")
    is_partial = run_metrics["tables_present"] < len(DELTA_BATCH_ENTITIES)
    outcome = derive_run_outcome(
        run_metrics["failed"], is_partial, run_metrics["warned"]
    )
    end_events_df = results_df.groupBy("run_id", "loaded_at").agg(
        run_metrics.alias("figures"), outcome.alias("outcome")
    )
    end_events_df = end_events_df.withColumns(
        {"process": F.lit(PROCESS_NAME), "ended_at": now_literal()}
    )
    append_to_mart(store, RUN_EVENTS, end_events_df)
    return results_df


def quality_trends(store: Store) -> DataFrame:
    """Compute each check's batch-over-batch trend from the stored indicator log.

    If a batch was checked more than once, only the worst result of each check is kept.
    """
    status_level = F.array_position(F.lit(_STATUS_ORDER), F.col("status"))
    results_df = (
        store.read(INDICATORS)
        .filter(F.col("run_id").startswith(PROCESS_NAME))
        .groupBy("loaded_at", F.col("entity").alias("table_name"), "check_name")
        .agg(
            F.max(F.struct(status_level.alias("level"), "value", "status")).alias(
                "worst"
            )
        )
        .select("loaded_at", "table_name", "check_name", "worst.*")
    )
    check_window = Window.partitionBy("table_name", "check_name").orderBy("loaded_at")
    level_change = F.col("level") - F.lag("level").over(check_window)
    trend = (
        F.when(level_change < 0, "better")
        .when(level_change > 0, "worse")
        .when(level_change == 0, "same")
    )
    last_non_failing_row = F.max(F.expr("if(status = 'FAIL', 0, turn)")).over(
        check_window
    )
    return results_df.withColumn("turn", F.row_number().over(check_window)).select(
        "loaded_at",
        "table_name",
        "check_name",
        "value",
        "status",
        F.lag("status").over(check_window).alias("previous_status"),
        (F.col("value") - F.lag("value").over(check_window)).alias("value_change"),
        trend.otherwise("first").alias("trend"),
        (F.col("turn") - last_non_failing_row).alias("fail_streak"),
    )


def delta_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all delta checks on every batch and return the results stored in the indicator log."""
    stored_df = record_delta_checks(
        Store.fresh(spark, "delta-suite"), read_source_tables(spark, data_dir)
    )
    return stored_df.selectExpr(
        "run_id",
        "loaded_at",
        "entity AS table_name",
        "check_name",
        "value",
        "status",
        "severity",
    )


def quality_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delta checks and return the stored run log, with one run and outcome per batch."""
    store = Store.fresh(spark, "run-log")
    check_delta_batches(store, read_source_tables(spark, data_dir))
    return run_log(store).selectExpr(
        "run_id",
        "loaded_at",
        "int(figures.tables_present) AS tables_present",
        *(
            f"figures.{name} AS {name}"
            for name in ("rows_checked", "passed", "warned", "failed")
        ),
        "outcome",
        "started_at",
        "ended_at",
        "duration_s",
    )


def quality_trend_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delta check's status trend and consecutive failure count per batch."""
    store = Store.fresh(spark, "quality-trends")
    record_delta_checks(store, read_source_tables(spark, data_dir))
    return quality_trends(store)
