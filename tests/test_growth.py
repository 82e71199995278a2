"""Test on synthetic data that shuffles scale with the change size and task sizes stay bounded."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright import runtime
from martwright.functions.dates import local_time
from martwright.operators.key_filter import split_by_bloom_filter
from martwright.operators.matching import substring_join
from martwright.operators.ranking import RankSpec, with_ranks
from martwright.plans.incremental import replay
from martwright.plans.incremental.facts import fact_upsert, filter_facts_by_lines
from martwright.plans.incremental.repairs import repaired_versions
from martwright.plans.products import logistics
from martwright.plans.products.monthly import sales_dashboard_totals
from martwright.plans.remediation.run import FIX_LOG
from martwright.plans.sales import LINE_KEY, MEASURES, with_amount
from martwright.plans.star.dimensions import customer_dimension
from martwright.plans.star.facts import (
    add_initial_audit_columns,
    build_sales_facts,
    resolve_order_dimension_keys,
)
from martwright.plans.star.load import (
    CORE_DIMENSIONS,
    DIM_CUSTOMER,
    FACT_SALES,
    build_star,
)
from martwright.sources.store import Store, range_partitioning
from martwright.sources.tables import read_source_tables
from tests.support.compare import assert_rows_equal
from tests.support.datasets import BATCH_TIMESTAMPS, create_df, write_tables
from tests.support.sessions import with_settings
from tests.support.traffic import executed_plan, get_shuffle_row_counts, written_frames

ORDER_LINE_COUNT = 6000
RANGE_PARTITIONING = range_partitioning("order_id", 500, 8)


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Write orders with three lines each and a delta batch that updates every 100th line."""
    measures = {"unit_price": Decimal(2), "quantity": 1, "discount": Decimal(0)}
    lines = [
        {"order_id": n // 3, "product_id": n % 3, **measures}
        for n in range(ORDER_LINE_COUNT)
    ]
    address = {"ship_address": "1 Oak", "ship_city": "Bonn", "ship_country": "Germany"}
    header = {"customer_id": "A", "order_date": date(2023, 5, 1), **address}
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        order_details=lines,
        order_headers=[{"order_id": n, **header} for n in range(ORDER_LINE_COUNT // 3)],
        customers=[{"customer_id": "A", "company_name": "A"}],
        products=[
            {"product_id": n, "product_name": "Tea", "category_id": 1} for n in range(3)
        ],
        code_lists=[{"list_name": "category", "id": 1, "name": "Drinks"}],
        order_details_delta=[
            {**line, "row_id": n, "loaded_at": BATCH_TIMESTAMPS[0], "quantity": 5}
            for n, line in enumerate(lines[::100])
        ],
    )


@pytest.fixture
def tables(spark, sales_dir):
    return read_source_tables(spark, sales_dir)


@pytest.fixture
def facts(store, tables):
    lines_df = with_amount(tables["order_details"]).withColumn("customer_key", F.lit(1))
    return store.written(
        store.replace(
            FACT_SALES,
            add_initial_audit_columns(lines_df),
            partitioning=RANGE_PARTITIONING,
        )
    )


def test_upsert_and_rollback_shuffle_only_affected_facts(store, facts):
    affected_df = facts.filter("order_id % 100 = 0")
    changes_df = affected_df.withColumns(
        {
            "loaded_at": local_time(BATCH_TIMESTAMPS[0]),
            "action": F.lit("update"),
            "before": F.struct(*MEASURES),
        }
    )
    with written_frames() as writes:
        updates_df = affected_df.withColumns(
            {"quantity": F.lit(5), "updates": F.lit(1)}
        )
        store.upsert(FACT_SALES, updates_df, LINE_KEY)
        assert_rows_equal(
            store.read(FACT_SALES).groupBy("quantity").count(),
            [(1, ORDER_LINE_COUNT - 60), (5, 60)],
        )
        replay._roll_back_fact_changes(store, changes_df)
    assert_rows_equal(store.read(FACT_SALES), facts.collect())
    assert max(get_shuffle_row_counts(*writes)) < ORDER_LINE_COUNT / 20


def test_only_orders_with_multiple_geographies_are_reaggregated(spark, facts):
    extra_columns = {
        "date_key": F.lit(20230501),
        "shipper_key": F.lit(1),
        "geography_key": F.expr("if(order_id < 10, product_id, 0)"),
        "freight": F.col("unit_price"),
    }
    star = {
        "fact_sales": facts.withColumns(extra_columns),
        "dim_geography": create_df(
            spark,
            "geography_key int, country string, region string, city string, density int, gdp int",
            [
                (n, "Germany", None, city, 1, 1)
                for n, city in enumerate(["Bonn", "Bonn", "Ulm"])
            ],
        ).withColumn("life_expectancy", F.lit(80)),
        "dim_shipper": create_df(
            spark,
            "shipper_key int, shipper_id int, company_name string, phone string",
            [(1, 1, "Swift", None)],
        ),
    }
    with written_frames() as writes:
        logistics_df = logistics.build_shipper_logistics_from_star(star)
    expected = [("Bonn", ORDER_LINE_COUNT // 3, ORDER_LINE_COUNT - 10), ("Ulm", 10, 10)]
    assert_rows_equal(logistics_df.select("city", "shipments", "units"), expected)
    [totals_df] = [df for df in writes if "shipments" in df.columns]
    assert (
        sum(count > ORDER_LINE_COUNT / 6 for count in get_shuffle_row_counts(totals_df))
        == 2
    )


def test_merge_target_tables_use_zstd_compression(facts):
    assert (
        pq.read_metadata(facts.inputFiles()[0]).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_dashboard_partition_count_scales_with_order_line_count(
    spark, sales_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    totals_df = sales_dashboard_totals(spark, sales_dir)
    assert_rows_equal(
        totals_df.select("total_sales", "order_count"),
        [(2.0 * ORDER_LINE_COUNT, ORDER_LINE_COUNT // 3)] * 12,
    )
    large_shuffles = sorted(
        count
        for count in get_shuffle_row_counts(totals_df)
        if count > ORDER_LINE_COUNT / 6
    )
    assert large_shuffles == [ORDER_LINE_COUNT // 3, ORDER_LINE_COUNT, ORDER_LINE_COUNT]
    num_partitions = runtime.estimate_partition_count(
        read_source_tables(spark, sales_dir)["order_details"]
    )
    assert num_partitions > ORDER_LINE_COUNT / 200
    assert (
        f", {num_partitions}), REPARTITION_BY_NUM"
        in totals_df._jdf.queryExecution().toString()
    )


def test_only_inserted_facts_are_joined_to_repaired_headers(
    spark, store, tables, facts
):
    batch_ts = local_time(BATCH_TIMESTAMPS[0])
    store.replace(
        FACT_SALES,
        facts.withColumn("inserted_at", F.when(F.col("order_id") < 2, batch_ts)),
    )
    store.replace(DIM_CUSTOMER, customer_dimension(tables))
    headers_df = spark.range(2).selectExpr("id AS row_id", "id AS order_id")
    store.replace(
        replay.RECEIVED_TABLES["order_headers_delta"],
        headers_df.withColumn("loaded_at", batch_ts),
    )
    fixes_df = create_df(
        spark, "entity string, row_key string", [("order_headers_delta", "1")]
    )
    store.replace(FIX_LOG, fixes_df)
    counts_df = repaired_versions(store).select("facts", "filled_facts")
    assert_rows_equal(counts_df, [(ORDER_LINE_COUNT, 3)])
    assert max(get_shuffle_row_counts(counts_df)) < ORDER_LINE_COUNT / 20


def test_filter_facts_by_lines_shuffles_few_unmatched_rows(tables, facts):
    lines_df = tables["order_details_delta"]
    matched_df = filter_facts_by_lines(facts, lines_df)
    assert_rows_equal(
        matched_df.select(*LINE_KEY), lines_df.select(*LINE_KEY).collect()
    )
    assert max(get_shuffle_row_counts(matched_df)) < ORDER_LINE_COUNT / 20


def test_multi_pass_merge_avoids_full_table_shuffle(store, facts):
    with written_frames() as writes:
        for pass_number in (1, 2):
            updates_df = facts.filter(f"order_id % 100 = {pass_number}").withColumn(
                "updates", F.lit(pass_number)
            )
            store.upsert(FACT_SALES, updates_df, LINE_KEY, mark=pass_number)
    counts_df = store.read(FACT_SALES).groupBy("updates").count()
    assert_rows_equal(counts_df, [(0, ORDER_LINE_COUNT - 120), (1, 60), (2, 60)])
    assert max(get_shuffle_row_counts(*writes)) < ORDER_LINE_COUNT / 20


@pytest.mark.parametrize("orders", [ORDER_LINE_COUNT // 9, ORDER_LINE_COUNT // 3])
def test_sales_fact_partition_size_is_bounded(spark, tables, monkeypatch, orders):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    tables["order_details"] = tables["order_details"].filter(F.col("order_id") < orders)
    dimensions = {
        "dim_customer": create_df(
            spark, "customer_id string, customer_key int", [("A", 1)]
        ),
        "dim_product": spark.range(3).selectExpr(
            "id AS product_id", "id AS product_key"
        ),
    }
    facts_df = build_sales_facts(tables, dimensions).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = facts_df.groupBy("task").count().collect()
    assert sum(count for _, count in partition_sizes) == 3 * orders
    assert max(count for _, count in partition_sizes) < 400


def test_full_load_writes_fact_files_of_bounded_size(store, tables, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    build_star(store, tables)
    facts_df = store.read(FACT_SALES)
    assert facts_df.select("sale_key").distinct().count() == ORDER_LINE_COUNT
    assert max(pq.read_metadata(file).num_rows for file in facts_df.inputFiles()) < 400


def test_saturated_bloom_filter_has_no_false_negatives_with_mixed_key_types(
    spark, facts, monkeypatch
):
    monkeypatch.setattr("martwright.operators.key_filter._MAX_BLOCKS", 4)
    keys_df = create_df(spark, "order_id int", zip([None, 0, *range(500)]))
    candidates_df, unmatched_df = split_by_bloom_filter(facts, keys_df, ["order_id"])
    assert_rows_equal(candidates_df.union(unmatched_df), facts.collect())
    assert unmatched_df.agg(F.min("order_id")).first()[0] >= 500


def test_core_dimension_load_writes_fact_files_of_bounded_size(
    store, tables, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    assert (
        build_star(store, tables, only=CORE_DIMENSIONS).rows["fact_sales"]
        == ORDER_LINE_COUNT
    )
    files = store.read(FACT_SALES).inputFiles()
    assert max(pq.read_metadata(file).num_rows for file in files) < 400


def test_fact_upsert_avoids_full_shuffle_after_initial_load(spark, sales_dir):
    with written_frames() as writes:
        upserted_df = fact_upsert(spark, sales_dir)
    counts_df = upserted_df.groupBy("amount", "updates").count()
    assert_rows_equal(counts_df, [(2.0, 0, ORDER_LINE_COUNT - 60), (10.0, 1, 60)])
    assert max(get_shuffle_row_counts(*writes[1:])) < ORDER_LINE_COUNT / 20


def test_substring_address_and_rank_joins_do_not_broadcast(spark, tables, facts):
    headers_df = tables["order_headers"]
    geography_df = headers_df.limit(1).selectExpr(
        "ship_address address",
        "ship_city city",
        "ship_country country",
        "7 geography_key",
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        pairs_df = substring_join(
            geography_df, "country", create_df(spark, "part string", [("man",)]), "part"
        )
        keyed_df = resolve_order_dimension_keys(
            headers_df, {"dim_geography": geography_df}
        )
        with written_frames() as writes:
            with_ranks(facts, ["product_id"], {"rank": RankSpec([F.col("order_id")])})
        for df in (pairs_df, keyed_df, *writes):
            assert "Broadcast" not in executed_plan(df)
    assert_rows_equal(pairs_df.select("country", "part"), [("Germany", "man")])
    assert_rows_equal(
        keyed_df.groupBy("geography_key").count(), [(7, ORDER_LINE_COUNT // 3)]
    )


def test_header_deduplication_aggregates_in_partitions_of_bounded_size(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    tables["order_headers"] = tables["order_headers"].union(tables["order_headers"])
    dimensions = {
        "dim_customer": create_df(
            spark, "customer_id string, customer_key int", [("A", 1)]
        ),
        "dim_product": spark.range(3).selectExpr(
            "id AS product_id", "id AS product_key"
        ),
    }
    facts_df = build_sales_facts(tables, dimensions)
    assert_rows_equal(
        facts_df.select(*LINE_KEY), tables["order_details"].select(*LINE_KEY).collect()
    )
    plan = facts_df._jdf.queryExecution().executedPlan().toString()
    aggregate_input = plan.rpartition("HashAggregate")[2].splitlines()[1]
    exchange_match = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", aggregate_input
    )
    assert exchange_match and int(exchange_match[1]) > 2 * (ORDER_LINE_COUNT // 3) / 200


def test_upsert_copies_unchanged_rows_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    store = Store(spark, str(tmp_path / "100% of sales"))
    num_files = 6 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 200 * num_files, numPartitions=num_files).withColumn(
        "updates", F.lit(0)
    )
    store.replace("t", df, partitioning=range_partitioning("id", 100 * num_files, 2))
    store.upsert("t", df.filter("id % 100 = 0").withColumn("updates", F.lit(1)), ["id"])
    assert_rows_equal(
        store.read("t"), [(n, int(n % 100 == 0)) for n in range(200 * num_files)]
    )
    file_row_counts = store.read("t").groupBy("_metadata.file_path").count().collect()
    assert max(count for _, count in file_row_counts) <= 400

    monkeypatch.setattr("martwright.sources.store._MAX_SCANS", 2)
    store.upsert("t", df.filter("id % 100 = 0"), ["id"])
    assert_rows_equal(store.read("t"), df.collect())
