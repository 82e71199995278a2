"""Test the logging, status reporting and idempotency of individual jobs."""

from collections import ChainMap
from datetime import date
from pathlib import Path

import pytest

from martwright.cli import main
from martwright.mart import INDICATORS, RUN_EVENTS, logged_run, run_log
from martwright.operators.repairs import (
    repaired_columns,
    value_before_repair,
    drop_repair_metadata,
)
from martwright.plans.incremental.customers import customer_versions
from martwright.plans.incremental.dimensions import extend_geography
from martwright.plans.ingest.conformance import check_layer_census
from martwright.plans.quality import delta_suite
from martwright.plans.remediation.issues import CATEGORIES, ISSUES
from martwright.plans.remediation.run import remediate, repair_report
from martwright.plans.star.dimensions import (
    customer_dimension,
    geography_dimension,
    product_dimension,
)
from martwright.plans.star.facts import audit_geography_fanout, build_sales_facts
from martwright.plans.star.load import (
    DIM_GEOGRAPHY,
    STAR_TABLES,
    initial_warehouse_load,
)
from martwright.plans.warehouse import entity_catalog
from martwright.registry import discover_queries
from martwright.sources.store import Store
from martwright.sources.tables import read_source_tables
from martwright.statements import load_statement
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.support.datasets import BATCH_TIMESTAMPS, create_df, write_tables
from tests.support.sessions import Crash, CrashingStore
from tests.support.shapes import run_query_and_check_columns


@pytest.fixture
def tables(spark, odd_dir):
    return read_source_tables(spark, odd_dir)


def test_remediation_changes_only_logged_cells_and_is_idempotent(store, tables):
    sources = ChainMap({"dim_customer": customer_versions(tables)}, tables)
    assert not remediate(store, sources).isEmpty()
    repaired_tables = {
        issue.entity: store.read(f"repaired/{issue.entity}") for issue in ISSUES
    }
    for name, df in repaired_tables.items():
        reverted_df = df.withColumns(
            {c: value_before_repair(c) for c in repaired_columns(df)}
        )
        assert_rows_equal(
            drop_repair_metadata(reverted_df).distinct(),
            sources[name].distinct().collect(),
        )
    rerun_sources = {
        name: drop_repair_metadata(df) for name, df in repaired_tables.items()
    }
    assert_rows_equal(remediate(store, ChainMap(rerun_sources, tables)), [])


@pytest.mark.parametrize(
    ("fixed", "status"), [(5, "SUCCESS"), (3, "PARTIAL_SUCCESS"), (2, "FAILED")]
)
def test_repair_status_depends_on_number_of_fixed_categories(spark, fixed, status):
    rows = [
        (name, "some" if i < fixed else None, 1) for i, name in enumerate(CATEGORIES)
    ]
    report_df = repair_report(
        create_df(spark, "category string, method string, cells bigint", rows)
    )
    assert_rows_equal(report_df.select("status").distinct(), [(status,)])


def test_contact_data_is_generated_only_when_requested(store, tables):
    non_contact_issues = [
        i for i in ISSUES if i.entity == "suppliers" and i.category != "contact"
    ]
    assert_rows_equal(
        remediate(store, tables, non_contact_issues).select("column_name").distinct(),
        [("region",)],
    )
    contact_columns = ("supplier_id", "fax", "home_page")
    source_rows = tables["suppliers"].select(*contact_columns).collect()
    assert_rows_equal(
        store.read("repaired/suppliers").select(*contact_columns), source_rows
    )


def test_fanout_audit_matches_extra_facts_from_address_join(spark, tables, odd_dir):
    dimensions = {
        "dim_customer": customer_dimension(tables),
        "dim_product": product_dimension(tables),
        "dim_geography": geography_dimension(tables),
    }
    extra_count = sum(
        row.extra_facts for row in audit_geography_fanout(spark, odd_dir).collect()
    )
    count_with_fanout = build_sales_facts(tables, dimensions, allow_fanout=True).count()
    assert (
        count_with_fanout - build_sales_facts(tables, dimensions).count()
        == extra_count
        > 0
    )


def test_extend_geography_is_idempotent(store, tables):
    initial_count = store.replace(DIM_GEOGRAPHY, geography_dimension(tables)).rows
    added_count = extend_geography(store, tables).count()
    assert added_count and extend_geography(store, tables).isEmpty()
    assert store.read(DIM_GEOGRAPHY).count() == initial_count + added_count


def test_run_log_summarizes_each_batch(spark, data_dir):
    log_df = run_query_and_check_columns(delta_suite.quality_run_log, spark, data_dir)
    ignored_columns = ("run_id", "started_at", "ended_at", "duration_s")
    assert_matches_sql(
        log_df, data_dir, load_statement("delta_run_outcomes"), ignored_columns
    )
    runs = log_df.collect()
    assert len({run.run_id for run in runs}) == len(runs)
    for run in runs:
        assert 0 <= run.duration_s == (run.ended_at - run.started_at).total_seconds()


def test_mart_retains_previous_and_incomplete_check_runs(store, tables, odd_dir):
    with pytest.raises(Crash):
        delta_suite.check_delta_batches(
            CrashingStore(store, RUN_EVENTS, survives=1), tables
        )
    results_df = delta_suite.check_delta_batches(store, tables)
    assert store.read(INDICATORS).count() == 2 * results_df.count()
    outcomes_df = run_log(store).groupBy("outcome").count()
    assert_rows_equal(
        outcomes_df,
        [("IN_PROGRESS", len(BATCH_TIMESTAMPS)), ("FAILED", len(BATCH_TIMESTAMPS))],
    )
    trends_df = delta_suite.quality_trends(store)
    assert_matches_sql(trends_df, odd_dir, load_statement("quality_trend_dashboard"))


@pytest.mark.parametrize(
    ("statuses", "is_partial", "outcome"),
    [
        (["PASS", "INFO"], False, "SUCCESS"),
        (["PASS", "WARNING"], False, "SUCCESS_WITH_WARNINGS"),
        (["WARNING"], True, "PARTIAL"),
        (["WARNING", "FAIL"], True, "FAILED"),
    ],
)
def test_run_outcome_reflects_most_severe_check_status(
    spark, store, statuses, is_partial, outcome
):
    with logged_run(store, "job") as run:
        run.is_partial = is_partial
        run.record(create_df(spark, "status string", zip(statuses)))
    assert_rows_equal(run_log(store).select("outcome"), [(outcome,)])


def test_catalog_lists_all_tables_with_row_counts(spark, odd_dir):
    statement_names = {("DWH", name): name for name in STAR_TABLES} | {
        ("DWH", "fact_sales"): "sales_lines"
    }
    for name in ("monthly_sales", "employee_performance", "shipper_logistics"):
        statement_names["DataProduct", name] = f"publish_{name}"
    expected = [
        (*entry, len(run_sql(odd_dir, load_statement(name))))
        for entry, name in statement_names.items()
    ]
    expected += [
        ("DQM", name, None) for name in ("run_log", "entity_metrics", "indicator_log")
    ]
    catalog_df = run_query_and_check_columns(entity_catalog, spark, odd_dir)
    complete_df = catalog_df.filter(
        "description != '' AND created_by != '' AND created_at IS NOT NULL"
    )
    assert_rows_equal(complete_df.select("layer", "table_name", "row_count"), expected)


def test_cli_reports_failed_checks_and_facts_outside_truncated_calendar(
    spark, tmp_path
):
    line = {"product_id": 1, "unit_price": 1, "quantity": 1, "discount": 0}
    data_dir = write_tables(
        tmp_path / "data",
        order_headers=[
            {"order_id": year, "order_date": date(year, 5, 1)} for year in (1923, 2023)
        ],
        order_details=[{"order_id": year, **line} for year in (1923, 2023)],
    )
    store = Store(spark, str(tmp_path / "store"))
    assert main(["load", "--data", data_dir, "--store", store.root]) == 0
    calendar_check_df = store.read(INDICATORS).filter("check_name = 'outside_calendar'")
    assert_rows_equal(
        calendar_check_df.select("violations", "status"), [(1, "WARNING")]
    )
    assert (
        main(
            ["load", "--data", write_tables(tmp_path / "empty"), "--store", store.root]
        )
        == 3
    )


def test_negative_quantity_blocks_entire_load(spark, tmp_path):
    line = {
        "order_id": 1,
        "product_id": 1,
        "unit_price": 1,
        "quantity": -1,
        "discount": 0,
    }
    report_df = initial_warehouse_load(
        spark, write_tables(tmp_path, order_details=[line])
    )
    assert_rows_equal(report_df, [(name, 0, 0, "BLOCKED") for name in STAR_TABLES])


def test_missing_source_table_fails_row_count_check(spark, odd_dir, tmp_path):
    for table_path in Path(odd_dir).iterdir():
        if table_path.stem != "products":
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    results_df = check_layer_census(spark, str(tmp_path))
    assert_rows_equal(
        results_df.filter("status != 'PASS'"), [("products", 0, "FAIL", "HIGH")]
    )


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "dim_product", "--data", odd_dir, "--output", output_path]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), odd_dir, load_statement("dim_product")
    )
    assert main(["runs", "--store", str(tmp_path / "nothing")]) == 1
    assert "MissingTable" in capsys.readouterr().err
