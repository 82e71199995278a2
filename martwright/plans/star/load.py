"""The initial full load of the star schema."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.mart import Run, logged_run
from martwright.operators import checks
from martwright.operators.rows import create_literal_df
from martwright.plans.sales import (
    CUSTOMER_PARTITIONING,
    ORDER_PARTITIONING,
    FIRST_LOAD_DATE,
)
from martwright.plans.star import dimensions
from martwright.plans.star.facts import (
    FACT_KEYS,
    add_initial_audit_columns,
    build_sales_facts,
    add_sale_keys,
)
from martwright.plans.star.gate import (
    GateClosed,
    evaluate_first_batch_gate,
    record_gate_results,
)
from martwright.runtime import run_in_parallel, attach_observation
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store, cluster_by_partition
from martwright.sources.tables import Tables, read_source_tables

STAR_TABLES = {
    "dim_geography": "Every known address, with the statistics of its country.",
    "dim_customer": "Customers, with one version for each change of contact or address.",
    "dim_product": "Products with their category and supplier.",
    "dim_employee": "Employees with their age at hire and their manager.",
    "dim_shipper": "The companies that carry the orders.",
    "dim_date": "One row per calendar day.",
    "fact_sales": "One row per order line, with its dimension keys and amount.",
}
DIMENSIONS = tuple(name for name in STAR_TABLES if name != "fact_sales")

# Dimensions required to merge facts.
CORE_DIMENSIONS = ("dim_customer", "dim_product")

DIM_CUSTOMER = "star/dim_customer"
DIM_DATE = "star/dim_date"
DIM_GEOGRAPHY = "star/dim_geography"
FACT_SALES = "star/fact_sales"

# One row per merged batch, plus an initial row (null loaded_at) with the totals of the full load.
MERGE_LOG = "mart/merge_log"
MERGE_LOG_SCHEMA = (
    "loaded_at timestamp_ntz, rows_received bigint, negative_lines bigint, applied boolean, "
    "customers_modified bigint, customers_new bigint, facts_updated bigint, facts_inserted bigint, "
    "lines_skipped bigint, customer_rows bigint, fact_rows bigint, total_amount decimal(38,6), "
    "highest_sale_key bigint"
)
REJECTED_LINES = "quarantine/fact_sales_lines"
CANCELLED_TABLES = {
    name: f"quarantine/{name}_cancelled" for name in DELTA_BATCH_ENTITIES
}

# Table prefixes that hold the star schema and its merge state. A full load resets them.
_STAR_STATE_PREFIXES = (
    "star/",
    "history/",
    "progress/",
    REJECTED_LINES,
    *CANCELLED_TABLES.values(),
)


class Layout(NamedTuple):
    """Partitioning of the two tables that merges rewrite. Aim for a few gigabytes per partition."""

    facts: str = ORDER_PARTITIONING
    customers: str = CUSTOMER_PARTITIONING


DEFAULT_LAYOUT = Layout()


class LoadStats(NamedTuple):
    """Row counts per table (``rows``) and metrics observed during the fact write (``facts``)."""

    rows: dict[str, int]
    facts: dict[str, int]


def build_star(
    store: Store,
    tables: Tables,
    only: Collection[str] = DIMENSIONS,
    load_date: date = FIRST_LOAD_DATE,
    layout: Layout = DEFAULT_LAYOUT,
) -> LoadStats:
    """Overwrite the dimensions, then the fact table, which looks up its keys in them.

    All tables are committed atomically, so a failed reload leaves the previous star schema intact.
    """
    builders = {
        "dim_geography": dimensions.geography_dimension,
        "dim_customer": partial(dimensions.customer_dimension, load_date=load_date),
        "dim_product": dimensions.product_dimension,
        "dim_employee": dimensions.employee_dimension,
        "dim_shipper": dimensions.shipper_dimension,
        "dim_date": partial(dimensions.date_dimension, load_date=load_date),
    }
    fact_metrics = {
        **{
            key: F.count_if(F.col(key).isNull())
            for key in FACT_KEYS
            if f"dim_{key[:-4]}" in only
        },
        "total_amount": sum_or_zero("amount"),
        "highest_sale_key": F.coalesce(F.max("sale_key"), F.lit(0)),
    }

    def write_dimension(name: str) -> int:
        df, partitioning = builders[name](tables), None
        if name == "dim_customer":
            df = cluster_by_partition(df, layout.customers)
            partitioning = layout.customers
        write_result = txn.replace(f"star/{name}", df, partitioning=partitioning)
        if name == "dim_date":
            max_date_key = txn.written(write_result).agg(F.max("date_key")).first()[0]
            fact_metrics["outside_calendar"] = F.count_if(
                F.col("date_key") > max_date_key
            )
        return write_result.rows

    with store.together() as txn:
        txn.forget(*_STAR_STATE_PREFIXES)
        row_counts = run_in_parallel(store.spark, only, write_dimension)
        facts = add_initial_audit_columns(
            add_sale_keys(build_sales_facts(tables, read_stored_dimensions(txn)))
        )
        has_null_key = " OR ".join(
            f"{key} IS NULL" for key in FACT_KEYS if key in facts.columns
        )
        facts, observation = attach_observation(
            facts, **fact_metrics, unresolved=F.count_if(F.expr(has_null_key))
        )
        row_counts["fact_sales"] = txn.replace(
            FACT_SALES, facts, partitioning=layout.facts
        ).rows
        row_totals = {
            "customer_rows": row_counts["dim_customer"],
            "fact_rows": row_counts["fact_sales"],
        }
        txn.replace(
            MERGE_LOG,
            create_literal_df(
                store.spark, [{**observation.get, **row_totals}], MERGE_LOG_SCHEMA
            ),
        )
    return LoadStats(row_counts, observation.get)


def read_stored_dimensions(store: Store) -> dict[str, DataFrame]:
    """Read the ``DIMENSIONS`` that exist in the store."""
    return {
        name: store.read(f"star/{name}")
        for name in DIMENSIONS
        if store.exists(f"star/{name}")
    }


def register_star(run: Run, row_counts: dict[str, int]) -> None:
    """Register the given star schema tables in the catalog with their row counts."""
    descriptions = {f"star/{name}": STAR_TABLES[name] for name in row_counts}
    run.register(
        descriptions, {f"star/{name}": count for name, count in row_counts.items()}
    )


def _evaluate_load_checks(
    spark: SparkSession, stats: LoadStats, source_line_count: int
) -> DataFrame:
    """Evaluate each table's ``populated`` check and the warning-only integration checks."""
    fact_count = stats.rows["fact_sales"]
    check_rows = [
        *(
            (name, "populated", None, n, 0)
            for name, n in stats.rows.items()
            if name in DIMENSIONS
        ),
        ("fact_sales", "populated", None, fact_count, stats.facts["unresolved"]),
        *(("fact_sales", key, key, fact_count, stats.facts[key]) for key in FACT_KEYS),
        (
            "fact_sales",
            "outside_calendar",
            "date_key",
            fact_count,
            stats.facts["outside_calendar"],
        ),
        (
            "fact_sales",
            "row_count",
            None,
            source_line_count,
            source_line_count - fact_count,
        ),
    ]
    check_metrics = create_literal_df(
        spark,
        (
            dict(
                zip(
                    (*checks.CHECK_KEY_COLUMNS, "total", "violations"), row, strict=True
                )
            )
            for row in check_rows
        ),
        "entity string, check_name string, column_name string, total bigint, violations bigint",
    )
    is_empty = "check_name = 'populated' AND total = 0"
    grading_sql = checks.build_grading_sql(
        (f"{is_empty} AND entity = 'fact_sales'", checks.FAIL),
        (f"{is_empty} OR violations > 0", checks.WARNING),
        otherwise=checks.PASS,
    )
    return checks.apply_grading(
        check_metrics, grading_sql, "if(check_name = 'populated', total, violations)"
    )


def load_star(
    store: Store,
    tables: Tables,
    load_date: date = FIRST_LOAD_DATE,
    layout: Layout = DEFAULT_LAYOUT,
    gated: bool = True,
) -> DataFrame:
    """Run the quality gate on the first batch, then build, validate and register the star schema.

    Returns a row count and status per table. A gate failure is recorded and raises
    ``GateClosed`` before any star table is written. Fact metrics are collected during the
    write, so the fact table is never read back.
    """
    with logged_run(store, "initial_warehouse_load") as run:
        line_count_future = run.meanwhile(tables["order_details"].count)
        if gated:
            if (
                not record_gate_results(run, evaluate_first_batch_gate(tables))
                .filter("status = 'FAIL'")
                .isEmpty()
            ):
                raise GateClosed(
                    "The first batch has null keys or negative prices or quantities."
                )
        stats = build_star(store, tables, load_date=load_date, layout=layout)
        results = _evaluate_load_checks(store.spark, stats, line_count_future.result())
        run.record(results)
        run.count_rows(stats.rows)
        register_star(run, stats.rows)
    return results.filter("check_name = 'populated'").selectExpr(
        "entity AS table_name",
        "total AS row_count",
        "violations AS unresolved_rows",
        "status",
    )


def initial_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and report on its seven tables; all are BLOCKED if the gate fails."""
    try:
        return load_star(
            Store.fresh(spark, "initial-load"), read_source_tables(spark, data_dir)
        )
    except GateClosed:
        table_names = create_literal_df(
            spark, ({"table_name": n} for n in STAR_TABLES), "table_name string"
        )
        return table_names.selectExpr(
            "table_name",
            "0L AS row_count",
            "0L AS unresolved_rows",
            "'BLOCKED' AS status",
        )
