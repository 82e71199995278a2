"""Run all repairs as a single job, with a fix log, verification and a summary report."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import percent, sum_or_zero
from martwright.mart import logged_run
from martwright.operators import repairs
from martwright.operators.rows import create_literal_df, union_all
from martwright.plans.incremental.customers import customer_versions
from martwright.plans.remediation.issues import (
    CATEGORIES,
    DELTA_ISSUES,
    ISSUES,
    PENDING_SHIPMENTS_ISSUE,
    Issue,
    group_issues_by_entity,
    evaluate_issues,
)
from martwright.runtime import ParallelTasks, materialize
from martwright.sources.store import Store
from martwright.sources.tables import LazyTables, Tables, read_source_tables

FIX_LOG = "mart/fix_log"
FIX_COUNTS = "reports/fix_counts"
REPAIR_REPORT = "reports/repairs"

SUCCESS_PCT, PARTIAL_SUCCESS_PCT = 83, 50


def repair_tables(
    spark: SparkSession,
    tables: Tables,
    issues: Iterable[Issue],
    persist_fn: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Repair the affected tables in parallel; ``persist_fn`` controls how each result is stored."""
    futures: dict[str, Future] = {}
    repaired_tables = LazyTables(lambda entity: futures[entity].result())

    def repair_entity(entity: str, entity_issues: list[Issue]) -> DataFrame:
        working_tables = ChainMap({}, tables)
        for repair_fn in dict.fromkeys(issue.repair for issue in entity_issues):
            working_tables[entity] = repair_fn(working_tables, repaired_tables)
        return persist_fn(entity, working_tables[entity])

    with ParallelTasks(spark) as tasks:
        for entity, entity_issues in group_issues_by_entity(issues).items():
            futures[entity] = tasks.submit(repair_entity, entity, entity_issues)
    return {entity: repaired_tables[entity] for entity in futures}


def build_fix_log_rows(
    df: DataFrame,
    entity: str,
    column: str,
    category: str | None,
    value_type: str = "string",
) -> DataFrame:
    """Build the fix log rows for one column from its repair metadata.

    Customer dimension rows are keyed by customer ID and version, other rows by their first column.
    """
    row_key = (
        F.concat_ws("#", "customer_id", "version")
        if entity == "dim_customer"
        else df[0]
    )
    labels = F.lit(category).cast("string").alias("category"), F.lit(entity).alias(
        "entity"
    )
    return repairs.fix_log(df, column, row_key, value_type).select(*labels, "*")


def fix_log(repaired_tables: Tables, issues: Collection[Issue]) -> DataFrame:
    """Return every cell changed by the repairs for ``issues``. Region patches have no category."""
    log_dfs = [
        build_fix_log_rows(
            repaired_tables[i.entity], i.entity, i.column, i.category, i.logged_as
        )
        for i in issues
    ]
    if "dim_customer" in group_issues_by_entity(issues):
        patches_df = build_fix_log_rows(
            repaired_tables["dim_customer"], "dim_customer", "region", None
        )
        log_dfs.append(patches_df.filter("old_value IS DISTINCT FROM new_value"))
    return union_all(log_dfs)


def fix_counts(repaired_tables: Tables, issues: Iterable[Issue]) -> DataFrame:
    """Count affected cells by category, entity, column and method. A null method means unfixed."""

    def get_affected_cells(entity: str, entity_issues: list[Issue]) -> DataFrame:
        issue_structs = [
            F.when(
                repairs.was_repaired(issue.column) | F.expr(issue.condition),
                F.struct(
                    F.lit(issue.category).alias("category"),
                    F.lit(issue.column).alias("column_name"),
                    repairs.repair_method(issue.column).alias("method"),
                ),
            )
            for issue in entity_issues
        ]
        return repaired_tables[entity].select(
            F.lit(entity).alias("entity"), F.inline(F.array(*issue_structs))
        )

    return (
        union_all(
            get_affected_cells(entity, entity_issues)
            for entity, entity_issues in group_issues_by_entity(issues).items()
        )
        .filter("category IS NOT NULL")
        .groupBy("category", "entity", "column_name", "method")
        .agg(F.count("*").alias("cells"))
    )


def repair_report(counts_df: DataFrame) -> DataFrame:
    """Summarise issues and fixes per category.

    The overall status is based on the percentage of affected categories with at least one fix.
    """
    category_rows = ({"category": name} for name in CATEGORIES)
    all_categories_df = create_literal_df(
        counts_df.sparkSession, category_rows, "category string"
    )
    fixed_cells = F.when(F.col("method").isNotNull(), F.col("cells"))
    resolution_pct = percent(
        F.count_if(F.col("fixes") > 0), F.count_if(F.col("issues") > 0), 100.0
    )
    status = (
        F.when(resolution_pct >= SUCCESS_PCT, "SUCCESS")
        .when(resolution_pct >= PARTIAL_SUCCESS_PCT, "PARTIAL_SUCCESS")
        .otherwise("FAILED")
    )
    return (
        union_all([counts_df, all_categories_df])
        .groupBy("category")
        .agg(
            sum_or_zero("cells").alias("issues"),
            sum_or_zero(fixed_cells).alias("fixes"),
        )
        .agg(
            F.collect_list(F.struct("category", "issues", "fixes")).alias("categories"),
            resolution_pct.alias("resolution_pct"),
            percent(F.sum("fixes"), F.sum("issues"), 100.0).alias("improvement_pct"),
            status.alias("status"),
        )
        .select(F.inline("categories"), "resolution_pct", "improvement_pct", "status")
    )


def remediate(
    store: Store, tables: Tables, issues: Collection[Issue] = ISSUES
) -> DataFrame:
    """Repair, write and verify the tables affected by ``issues``, and return the fix log.

    The ``repaired`` layer stores repair metadata for every changed cell. Placeholder contact data
    is logged with the method ``generated``; exclude the ``contact`` issues to avoid generating it.
    """

    def write_repaired(entity: str, df: DataFrame) -> DataFrame:
        return store.written(store.replace(f"repaired/{entity}", df))

    def append_with_run_id(table: str, df: DataFrame) -> DataFrame:
        return store.written(
            store.append(table, df.withColumn("run_id", F.lit(run.id)))
        )

    def write_reports() -> None:
        append_with_run_id(
            REPAIR_REPORT,
            repair_report(
                append_with_run_id(FIX_COUNTS, fix_counts(repaired_tables, issues))
            ),
        )

    with logged_run(store, "remediate") as run:
        repaired_tables = repair_tables(store.spark, tables, issues, write_repaired)
        run.meanwhile(write_reports)
        run.meanwhile(lambda: run.record(evaluate_issues(repaired_tables, issues)))
        return append_with_run_id(FIX_LOG, fix_log(repaired_tables, issues))


def _add_customer_history(tables: Tables) -> ChainMap:
    return ChainMap({"dim_customer": customer_versions(tables)}, tables)


def remediate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all six repair categories and return every changed cell, including region patches."""
    fix_log_df = remediate(
        Store.fresh(spark, "remediate"),
        _add_customer_history(read_source_tables(spark, data_dir)),
    )
    return fix_log_df.drop("method", "run_id")


def remediation_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delta issues before and after repair, with a status for each and for the total.

    Verification fails only if a customer version still has ``valid_from > valid_to``.
    """
    tables = _add_customer_history(read_source_tables(spark, data_dir))
    repaired_tables = repair_tables(spark, tables, DELTA_ISSUES, lambda _, df: df)
    reported_issues = (*DELTA_ISSUES, PENDING_SHIPMENTS_ISSUE)
    before_df = evaluate_issues(tables, reported_issues).selectExpr(
        "check_name", "violations AS before_count"
    )
    after_df = evaluate_issues(repaired_tables, reported_issues).selectExpr(
        "check_name",
        "violations AS after_count",
        "if(entity = 'order_headers_delta', 'INFO', status) AS status",
    )
    total_label = F.when(F.col("check_name") != PENDING_SHIPMENTS_ISSUE.name, "total")
    determines_status = "issue = check_name OR check_name = 'inverted_intervals'"
    return (
        union_all([before_df, after_df])
        .withColumn(
            "issue", F.explode(F.array_compact(F.array("check_name", total_label)))
        )
        .groupBy("issue")
        .agg(
            F.sum("before_count").alias("before_count"),
            F.sum("after_count").alias("after_count"),
            F.max(F.when(F.expr(determines_status), F.col("status"))).alias("status"),
        )
    )


def remediation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issue and fix counts for the six repair categories, with an overall run status."""
    tables = _add_customer_history(read_source_tables(spark, data_dir))
    store = Store.fresh(spark, "repair-report")
    required_columns = ("order_id", "customer_id", "ship_region")
    tables["order_headers"] = tables["order_headers"].select(*required_columns)

    def materialize_if_reused(entity: str, df: DataFrame) -> DataFrame:
        return (
            materialize(df) if entity == "customers" else df
        )  # Reused by the order repair

    counts_df = fix_counts(
        repair_tables(spark, tables, ISSUES, materialize_if_reused), ISSUES
    )
    return repair_report(store.written(store.replace(FIX_COUNTS, counts_df)))
