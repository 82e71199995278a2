"""Test physical plan properties that affect scalability, such as skew handling and scan counts."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.operators.rows import distinct_rows, with_match_flag, distinct_keys
from martwright.plans.ingest.files import csv_conform_orders
from martwright.plans.products import employees, logistics
from martwright.plans.products.monthly import publish_monthly_sales, join_grain_columns
from martwright.plans.quality import rules
from martwright.plans.sales import get_order_lines, sales_lines
from martwright.plans.star.facts import build_sales_facts
from martwright.registry import discover_queries
from martwright.sources.tables import read_source_tables
from tests.support.sessions import with_settings

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def final_plan(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet, in write order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_match_flag_lookup_with_duplicate_keys_uses_skew_join(spark, final_plan):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    with with_settings(spark, LARGE_TABLE_CONF):
        flagged_df = distinct_rows(with_match_flag(df, distinct_keys(df, "k"), "known"))
        assert "skew=true" in final_plan(flagged_df.agg(F.count_if("known")))


def test_sales_lines_uses_skew_join_for_hot_order_id(spark, final_plan):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    line_exprs = (
        "id AS product_id",
        "1.5 AS unit_price",
        "1 AS quantity",
        "0.0 AS discount",
    )
    tables = {
        "order_details": ids_df.selectExpr(
            "if(id % 2 = 0, 0, id) AS order_id", *line_exprs
        ),
        "order_headers": ids_df.selectExpr(
            "id div 2 AS order_id", "id div 20 AS employee_id"
        ),
    }
    with with_settings(spark, LARGE_TABLE_CONF):
        for columns in ([], ["employee_id"]):
            assert "skew=true" in final_plan(
                sales_lines(tables, *columns).agg(F.sum("product_id"))
            )


def test_build_sales_facts_shuffles_lines_three_times_with_skew_joins(
    spark, odd_dir, final_plan
):
    ids_df = spark.range(0, 60_000, numPartitions=6)
    key_exprs = (
        "if(id % 3 = 0, 0, id) AS order_id",
        "if(id % 3 = 1, 0, id) AS product_id",
    )
    headers_df = read_source_tables(spark, odd_dir)["order_headers"]
    tables = {
        "order_details": ids_df.selectExpr(
            *key_exprs, "1.5 AS unit_price", "id AS quantity", "0.0 AS discount"
        ),
        "order_headers": headers_df.limit(0).unionByName(ids_df.toDF("order_id"), True),
    }
    dimensions = {
        "dim_customer": ids_df.selectExpr(
            "string(id) AS customer_id", "id AS customer_key"
        ),
        "dim_product": ids_df.selectExpr("id AS product_id", "id AS product_key"),
    }
    with with_settings(spark, LARGE_TABLE_CONF):
        plan = final_plan(build_sales_facts(tables, dimensions))
    assert (
        plan.count("SortMergeJoin(skew=true)") == 3
    )  # Skewed on product, order and null customer
    assert plan.partition("AS quantity")[0].count("Exchange") == 3


def test_employee_performance_expands_at_order_grain(spark, odd_dir, written_plans):
    with with_settings(spark, LARGE_TABLE_CONF):
        employees.employee_performance(read_source_tables(spark, odd_dir))
    [expand_node] = re.findall("Expand.*", written_plans[0])
    assert "product_id" not in expand_node


def test_logistics_ranks_share_one_materialized_input(
    spark, odd_dir, written_plans, final_plan
):
    with with_settings(spark, LARGE_TABLE_CONF):
        plan = final_plan(
            logistics.shipper_logistics(read_source_tables(spark, odd_dir))
        )
    totals_plan, ranks_plan = written_plans
    assert "Window" not in totals_plan + plan and "quantity" not in ranks_plan + plan


def test_csv_ingest_scans_raw_content_and_records_once(spark, odd_dir, written_plans):
    csv_conform_orders(spark, odd_dir)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(written_plans))
    for column in ("content#", "records#"):
        assert sum(column in scan for scan in scans) == 1


def test_key_deduplication_does_not_shuffle_full_records(spark, odd_dir, written_plans):
    csv_conform_orders(spark, odd_dir)
    *_, duplicate_keys_plan, load_plan = written_plans
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, \d", duplicate_keys_plan
    ) == ["order_id"]
    assert (
        "SortAggregate" not in duplicate_keys_plan
        and "hashpartitioning" not in load_plan
    )


def test_row_checks_share_one_scan_per_table(spark, odd_dir, final_plan):
    results_df = checks.run_suite(
        read_source_tables(spark, odd_dir), rules.DELTA_SUITE, by=["loaded_at"]
    )
    assert final_plan(results_df).count("FileScan") == len(rules.DELTA_SUITE)


@pytest.mark.parametrize(
    ("name", "tables"), [("check_formats", 5), ("check_unique_keys", 9)]
)
def test_violation_samples_use_single_scan_and_partial_group_limit(
    spark, odd_dir, final_plan, name, tables
):
    plan = final_plan(discover_queries()[name](spark, odd_dir))
    assert plan.count("FileScan") == tables
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_order_header_scan_prunes_unused_columns(spark, odd_dir, final_plan):
    tables = read_source_tables(spark, odd_dir)
    scans = re.findall(
        r"FileScan.*", final_plan(join_grain_columns(get_order_lines(tables), tables))
    )
    [header_scan] = [scan for scan in scans if "order_date" in scan]
    assert "IsNotNull(order_id)" in header_scan
    assert "ship_name" not in header_scan and "freight" not in header_scan


@pytest.mark.parametrize(
    "name", ["infer_customer_region", "suggest_country_names", "csv_read_customers"]
)
def test_matching_and_parsing_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_dir, final_plan, name
):
    plan = final_plan(discover_queries()[name](spark, odd_dir))
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan)


def test_monthly_sales_is_written_in_sort_order(spark, odd_dir):
    files = sorted(publish_monthly_sales(spark, odd_dir).inputFiles())
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["year"], row["month"], -row["total_sales"]) for row in rows]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)
