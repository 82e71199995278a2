"""Build the conformed layer by deduplicating the first batch and enforcing foreign keys."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.mart import logged_run
from martwright.operators import checks
from martwright.operators.integrity import (
    nullify_dangling_references,
    is_rejected,
    validate_foreign_keys,
)
from martwright.operators.rows import create_literal_df, build_lookup_table, union_all
from martwright.plans.quality import rules
from martwright.plans.sales import (
    FOREIGN_KEYS,
    UNIQUE_KEY_PARENT_TABLES,
    get_foreign_keys,
)
from martwright.runtime import ParallelTasks
from martwright.sources.schemas import DELTA_BATCH_ENTITIES, FIRST_BATCH_ENTITIES
from martwright.sources.store import Store
from martwright.sources.tables import (
    LazyTables,
    MissingTable,
    Tables,
    read_source_tables,
)


class RowsRejectedError(Exception):
    """Raised when a strict run finds foreign key violations. The rejected rows are quarantined."""


def census(
    spark: SparkSession, tables: Tables, table_names: Iterable[str]
) -> DataFrame:
    """Return each table's row count as a check result. Missing tables fail; empty tables warn."""
    expected_entities, dfs = [], []
    for name in table_names:
        try:
            dfs.append(tables[name].selectExpr(f"'{name}' AS entity", "1 AS rows"))
            expected_entities.append({"entity": name, "rows": 0, "missing": 0})
        except MissingTable:
            expected_entities.append({"entity": name, "rows": 0, "missing": 1})
    dfs.append(
        create_literal_df(
            spark, expected_entities, "entity string, rows int, missing int"
        )
    )
    row_counts = (
        union_all(dfs)
        .groupBy("entity", F.lit("census").alias("check_name"))
        .agg(F.sum("rows").alias("total"), F.sum("missing").alias("violations"))
    )
    grading = checks.build_grading_sql(
        ("violations > 0", checks.FAIL),
        ("total = 0", checks.WARNING),
        otherwise=checks.PASS,
    )
    return checks.apply_grading(row_counts, grading, value="total")


def integrity_results(tables: Tables) -> DataFrame:
    """Run eight foreign key and five not-null checks on one layer. Violations do not cascade."""
    foreign_keys = [key for key in FOREIGN_KEYS if key.child != "employee_territories"]
    return union_all(
        [
            checks.referential(tables, foreign_keys),
            checks.run_suite(tables, rules.NOT_NULL_RULES),
        ]
    )


def _promote_table(
    store: Store, name: str, source: DataFrame, parents: Iterable[Future]
) -> dict:
    """Wait for parent tables, overwrite the conformed and quarantine tables, and return counts."""
    for parent in parents:
        parent.result()
    df = source.distinct()
    if name == "employees":
        df = nullify_dangling_references(df, "reports_to", "employee_id")
    unique_key_tables = (*UNIQUE_KEY_PARENT_TABLES, "customers", "order_headers")
    validated_df = validate_foreign_keys(
        df, get_foreign_keys(name), store.layer("conformed"), unique_key_tables
    )
    promoted, rejected = store.split(
        validated_df.drop("cascaded"),
        is_rejected(),
        (f"conformed/{name}", source.columns),
        (f"quarantine/{name}_orphans", [*source.columns, "reasons"]),
    )
    return {"entity": name, "promoted": promoted.rows, "rejected": rejected.rows}


def _count_cleared_manager_links(
    store: Store, employees: DataFrame, promotion_future: Future
) -> int:
    """Count the conformed employees whose manager reference was set to null."""
    promotion_future.result()
    without_manager = store.read("conformed/employees").filter("reports_to IS NULL")
    with_manager = employees.filter("reports_to IS NOT NULL")
    return without_manager.join(with_manager, "employee_id", "left_semi").count()


def _promote_all(store: Store, tables: Tables) -> DataFrame:
    """Promote each entity as soon as its parents are written, and return per-entity counts."""
    sources = {
        name: tables[name] for name in FIRST_BATCH_ENTITIES
    }  # fail before any write if one is missing
    futures: dict[str, Future] = {}
    with ParallelTasks(store.spark) as tasks:
        for name, source in sources.items():
            parents = [futures[key.parent] for key in get_foreign_keys(name)]
            futures[name] = tasks.submit(_promote_table, store, name, source, parents)
        cleared_count = _count_cleared_manager_links(
            store, sources["employees"], futures["employees"]
        )
    return create_literal_df(
        store.spark,
        (
            {**future.result(), "cleared": cleared_count if name == "employees" else 0}
            for name, future in futures.items()
        ),
        "entity string, promoted bigint, rejected bigint, cleared bigint",
    )


def _reconciliation_results(report: DataFrame) -> DataFrame:
    discrepancies = report.selectExpr(
        "entity",
        "'reconciliation' AS check_name",
        "source_rows AS total",
        "abs(source_rows - promoted - rejected) AS violations",
    )
    return checks.apply_grading(discrepancies, checks.grade_on_any_violation())


def conform(store: Store, tables: Tables, strict: bool = False) -> DataFrame:
    """Overwrite the twelve conformed tables, parents first, so rejections cascade to children.

    An employee with an unknown manager is kept, with the reference set to null. Returns per-entity
    counts. A missing source table is recorded before ``MissingTable`` is raised. With ``strict``,
    a failing entity raises ``RowsRejectedError`` after all tables are written.
    """
    is_failed = F.expr("rejected > 0 AND entity != 'employee_territories'")
    deduplicated_keys = LazyTables(
        lambda name: tables[name].select(rules.BUSINESS_KEYS.get(name, "*")).distinct()
    )
    with logged_run(store, "conform_ingestion_layer") as run:
        source_counts_future = run.record(
            census(store.spark, deduplicated_keys, FIRST_BATCH_ENTITIES)
        )
        written_counts = _promote_all(store, tables)
        run.meanwhile(lambda: run.record(integrity_results(store.layer("conformed"))))
        source_counts = source_counts_future.result().selectExpr(
            "entity", "total AS source_rows"
        )
        report = source_counts.join(written_counts, "entity")
        run.record(_reconciliation_results(report))
        run.measure_columns(report, "source_rows", "promoted", "rejected", "cleared")
        if strict and not report.filter(is_failed).isEmpty():
            raise RowsRejectedError(f"See the quarantine in {store.root}.")
    status = (
        F.when(F.col("source_rows") == 0, "WARNING")
        .when(is_failed, "FAIL")
        .otherwise("PASS")
    )
    return report.withColumn("status", status)


def check_layer_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every expected source entity. Missing tables fail; empty tables warn."""
    row_counts = census(
        spark,
        read_source_tables(spark, data_dir),
        [*FIRST_BATCH_ENTITIES, *DELTA_BATCH_ENTITIES],
    )
    return row_counts.selectExpr("entity", "total AS row_count", "status", "severity")


def clean_self_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's conformed manager reference, flagging dangling ones set to null."""
    employees = read_source_tables(spark, data_dir)["employees"]
    manager_refs = employees.selectExpr(
        "employee_id", "reports_to", "reports_to AS as_sent"
    )
    return nullify_dangling_references(
        manager_refs, "reports_to", "employee_id"
    ).selectExpr(
        "employee_id", "reports_to", "reports_to IS DISTINCT FROM as_sent AS cleared"
    )


def conform_ingestion_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conformed layer and report promoted and rejected rows per first-batch entity."""
    return conform(Store.fresh(spark, "conform"), read_source_tables(spark, data_dir))


def foreign_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, orders and lines rejected by foreign key checks, with all reasons.

    ``cascaded`` flags otherwise valid rows that are rejected only because a parent was rejected.
    """
    tables = ChainMap({}, read_source_tables(spark, data_dir))
    rejected_dfs = []
    for name in ("products", "order_headers", "order_details"):
        foreign_keys = get_foreign_keys(name)
        tables[name] = validate_foreign_keys(
            tables[name], foreign_keys, tables, UNIQUE_KEY_PARENT_TABLES
        )
        columns = (
            F.lit(name).alias("entity"),
            *FIRST_BATCH_ENTITIES[name].key,
            "reasons",
            "cascaded",
        )
        rejected_dfs.append(tables[name].filter(is_rejected()).select(*columns))
    combined_df = union_all(rejected_dfs).select(
        "entity", "order_id", "product_id", "reasons", "cascaded"
    )
    return combined_df.distinct()


def drop_orphan_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee-territory bridge table, excluding unknown or rejected territories."""
    tables = read_source_tables(spark, data_dir)
    territories_with_region = tables["territory"].join(
        tables["sales_region"], "region_id", "left"
    )
    description_columns = ("territory_description", "region_description")
    territories = build_lookup_table(
        territories_with_region.filter(
            "region_id IS NULL OR region_description IS NOT NULL"
        ),
        ["territory_id"],
        *(F.min_by(name, "serial").alias(name) for name in description_columns),
    )
    bridge = tables["employee_territories"].distinct().join(territories, "territory_id")
    return bridge.select("employee_id", "territory_id", *description_columns)


def integrity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first batch's foreign key and not-null checks, and add an overall suite status."""
    results = checks.with_failure_count(
        integrity_results(read_source_tables(spark, data_dir)), "failed_checks"
    )
    # Territory rows in code_lists store their sales region in parent_id.
    return results.replace("region_id", "parent_id", "column_name").selectExpr(
        "check_name",
        "entity",
        "column_name",
        "total",
        "violations",
        "status",
        "severity",
        "failed_checks",
        "if(failed_checks = 0, 'PASS', 'FAIL') AS suite_status",
    )
