"""Single-pass star schema updates match batch-by-batch merges, even with failures or late data."""

from collections import ChainMap
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.mart import INDICATORS, run_log
from martwright.plans.incremental.audit import integrity_results, merge_log
from martwright.plans.incremental.update import UpdateStoppedError, update_warehouse
from martwright.plans.products import employees, logistics, monthly
from martwright.plans.sales import (
    CUSTOMER_HISTORY,
    FIRST_LOAD_DATE,
    MEASURES,
    STANDARD_COUNTRIES,
    get_order_lines,
)
from martwright.plans.star.load import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    MERGE_LOG,
    REJECTED_LINES,
    Layout,
    build_star,
)
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store, hash_partitioning, range_partitioning
from martwright.sources.tables import read_source_tables
from tests.support.compare import assert_rows_equal
from tests.support.datasets import BATCH_TIMESTAMPS, read_table
from tests.support.sessions import Crash, CrashingStore, copy_store

MERGED_TABLES = (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    REJECTED_LINES,
    MERGE_LOG,
)
SMALL_PARTITION_LAYOUT = Layout(
    range_partitioning("order_id", 30, 8), hash_partitioning("customer_id", 3)
)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return read_source_tables(spark, odd_dir)


@pytest.fixture(scope="module")
def copy_of_star(spark, tables, tmp_path_factory):
    """Return a factory for stores preloaded with the first batch's star schema."""
    base_store = Store(spark, str(tmp_path_factory.mktemp("star")))
    build_star(base_store, tables, layout=SMALL_PARTITION_LAYOUT)
    return lambda: copy_store(base_store, tmp_path_factory.mktemp("star"))


@pytest.fixture(scope="module")
def merged(copy_of_star, tables):
    store = copy_of_star()
    update_warehouse(store, tables)
    return store


def assert_same_warehouse(store, expected_store):
    for table in MERGED_TABLES:
        actual_df, expected_df = (
            s.read(table).drop("sale_key", "highest_sale_key")
            for s in (store, expected_store)
        )
        assert_rows_equal(actual_df, expected_df.collect())
    keys = store.read(FACT_SALES).select("sale_key").collect()
    assert len(set(keys)) == len(keys)


def filter_delta_rows(tables, condition):
    """Return all source tables, with the delta tables filtered by the condition."""
    return ChainMap(
        {name: tables[name].filter(condition) for name in DELTA_BATCH_ENTITIES}, tables
    )


def compute_expected_merge(data_dir):
    """Compute the expected customer versions and facts by applying each batch in order."""

    def get_latest_batch_rows(
        table_name, loaded_at, key_func, is_valid=lambda row: True
    ):
        rows = sorted(read_table(data_dir, table_name), key=lambda row: row["row_id"])
        return {
            key_func(row): row
            for row in rows
            if row["loaded_at"] == loaded_at and is_valid(row)
        }

    def get_tracked_values(row):
        row = {**row, "country": STANDARD_COUNTRIES.get(row["country"], row["country"])}
        return [row[name] or "" for name in CUSTOMER_HISTORY.tracked]

    def get_line_key(row):
        return row["order_id"], row["product_id"]

    def build_fact(line, header):
        history = versions.get(header["customer_id"])
        version_key = (header["customer_id"], len(history)) if history else (None, None)
        return [*version_key, header["freight"], *(line[name] for name in MEASURES)]

    customers = read_table(data_dir, "customers")
    versions = {
        row["customer_id"]: [[get_tracked_values(row), FIRST_LOAD_DATE, None]]
        for row in customers
    }
    product_ids = {row["product_id"] for row in read_table(data_dir, "products")}
    orders = {row["order_id"]: row for row in read_table(data_dir, "order_headers")}
    facts = {
        get_line_key(line): build_fact(line, orders[line["order_id"]])
        for line in read_table(data_dir, "order_details")
        if line["order_id"] in orders
    }
    for batch_ts in BATCH_TIMESTAMPS:
        for customer_id, row in get_latest_batch_rows(
            "customers_delta", batch_ts, lambda r: r["customer_id"]
        ).items():
            if customer_id is not None and (
                customer_id not in versions
                or versions[customer_id][-1][0] != get_tracked_values(row)
            ):
                if customer_id in versions:
                    versions[customer_id][-1][2] = batch_ts.date() - timedelta(1)
                versions.setdefault(customer_id, []).append(
                    [get_tracked_values(row), batch_ts.date(), None]
                )
        headers = get_latest_batch_rows(
            "order_headers_delta", batch_ts, lambda row: row["order_id"]
        )
        lines = get_latest_batch_rows(
            "order_details_delta",
            batch_ts,
            get_line_key,
            lambda row: None not in row.values(),
        )
        for key, line in lines.items():
            header = headers.get(key[0], {})
            if key[1] not in product_ids:
                continue
            if key in facts:
                facts[key][3:] = [line[name] for name in MEASURES]
            elif header.get("order_date") and header["customer_id"] in versions:
                facts[key] = build_fact(line, header)
    return versions, facts


def test_data_products_built_from_star_match_those_built_from_sources(
    copy_of_star, tables
):
    star = copy_of_star().layer("star")
    lines_df = monthly.join_grain_columns(get_order_lines(tables), tables)
    for from_star_df, from_sources_df in (
        (monthly.build_monthly_sales_from_star(star), monthly.monthly_sales(lines_df)),
        (
            employees.build_employee_performance_from_star(star),
            employees.employee_performance(tables),
        ),
        (
            logistics.build_shipper_logistics_from_star(star),
            logistics.shipper_logistics(tables),
        ),
    ):
        assert not from_sources_df.isEmpty()
        assert_rows_equal(from_star_df, from_sources_df.collect())


def test_full_reload_resets_star_or_rolls_back_on_failure(
    merged, copy_of_star, tables, tmp_path
):
    store = copy_store(merged, tmp_path)
    key_shifting_tables = ChainMap(
        {"customers": tables["customers"].filter("customer_id > 'B'")}, tables
    )
    with pytest.raises(Crash):
        build_star(CrashingStore(store, FACT_SALES), key_shifting_tables)
    assert_same_warehouse(store, merged)

    build_star(store, tables)
    assert merge_log(store).isEmpty()
    assert_rows_equal(
        store.read(DIM_CUSTOMER), copy_of_star().read(DIM_CUSTOMER).collect()
    )
    update_warehouse(store, tables)
    assert_same_warehouse(store, merged)


def test_single_pass_merge_matches_row_by_row_merge(merged, odd_dir):
    versions, facts = compute_expected_merge(odd_dir)
    dim_customer_df = merged.read(DIM_CUSTOMER)
    assert_rows_equal(
        dim_customer_df.select("customer_id", "version", "valid_from", "valid_to"),
        [
            (customer_id, n, *v[1:])
            for customer_id, history in versions.items()
            for n, v in enumerate(history, 1)
        ],
    )
    joined_df = merged.read(FACT_SALES).join(dim_customer_df, "customer_key", "left")
    assert_rows_equal(
        joined_df.select(
            "order_id", "product_id", "customer_id", "version", "freight", *MEASURES
        ),
        [(*key, *fact) for key, fact in facts.items()],
    )


@pytest.mark.parametrize(
    ("table", "key", "identity"),
    [
        (
            FACT_SALES,
            "sale_key",
            ["order_id", "product_id", "customer_key", "geography_key"],
        ),
        (DIM_CUSTOMER, "customer_key", ["customer_id", "version"]),
        (
            DIM_GEOGRAPHY,
            "geography_key",
            ["address", "city", "region", "postal_code", "country"],
        ),
        (DIM_DATE, "date_key", ["calendar_date"]),
    ],
)
def test_surrogate_keys_are_stable_and_unique(
    merged, copy_of_star, table, key, identity
):
    rows_before = set(copy_of_star().read(table).select(key, *identity).collect())
    rows_after = merged.read(table).select(key, *identity).collect()
    assert rows_before <= set(rows_after)
    assert len({row[key] for row in rows_after if row[key] > 0}) == len(rows_after)


def test_merged_fact_foreign_keys_exist_in_dimensions(merged):
    facts_df = merged.read(FACT_SALES)
    assert not facts_df.filter(
        "inserted_at IS NOT NULL AND geography_key IS NOT NULL"
    ).isEmpty()
    for name in ("customer", "product", "employee", "date", "geography", "shipper"):
        join_key = f"{name}_key"
        dimension_df = merged.read(f"star/dim_{name}")
        assert (
            facts_df.dropna(subset=join_key)
            .join(dimension_df, join_key, "left_anti")
            .isEmpty()
        )


def test_stopped_run_resumes_and_rerun_is_idempotent(
    spark, merged, copy_of_star, tables
):
    store = copy_of_star()
    with pytest.raises(UpdateStoppedError):
        update_warehouse(
            store, tables, through=str(BATCH_TIMESTAMPS[2]), stop_before_facts=True
        )
    assert merge_log(store).count() == 2
    assert store.mark(DIM_CUSTOMER) > store.mark(FACT_SALES)

    update_warehouse(Store(spark, store.root), tables)
    assert_same_warehouse(store, merged)
    stopped_run, finished_run = run_log(store).orderBy("started_at").collect()
    assert stopped_run.outcome == "IN_PROGRESS" and finished_run.ended_at

    folders_before = [store.folders(table) for table in MERGED_TABLES]
    update_warehouse(store, tables)
    assert [store.folders(table) for table in MERGED_TABLES] == folders_before


def test_crash_before_fact_commit_does_not_duplicate_rejects(
    merged, copy_of_star, tables
):
    store = copy_of_star()
    update_warehouse(store, tables, through=str(BATCH_TIMESTAMPS[0]))
    with pytest.raises(Crash):
        update_warehouse(
            CrashingStore(store, FACT_SALES), tables, through=str(BATCH_TIMESTAMPS[3])
        )
    update_warehouse(store, tables)
    assert_same_warehouse(store, merged)
    assert (
        run_log(store).filter("outcome = 'FAILED' AND comment LIKE 'Crash%'").count()
        == 1
    )


def test_merge_does_not_rewrite_old_order_partitions(merged, copy_of_star):
    partitions_before, partitions_after = (
        {f.split("/star/")[1] for f in s.folders(FACT_SALES)}
        for s in (copy_of_star(), merged)
    )
    assert (
        len(partitions_before & partitions_after) == 3
        and len(partitions_after - partitions_before) == 2
    )


def test_late_arriving_rows_give_same_result_as_in_order_merge(
    merged, copy_of_star, tables
):
    store = copy_of_star()
    loaded_at = F.col("loaded_at")
    is_late = (loaded_at == local_time(BATCH_TIMESTAMPS[2])) | (
        (loaded_at > local_time(BATCH_TIMESTAMPS[0])) & F.expr("row_id % 5 = 0")
    )
    update_warehouse(store, filter_delta_rows(tables, ~is_late))
    monthly.refresh_published_sales(store)
    folders_before = [store.folders(table) for table in MERGED_TABLES]
    with pytest.raises(Crash):
        update_warehouse(
            CrashingStore(store, FACT_SALES), filter_delta_rows(tables, is_late)
        )
    assert [store.folders(table) for table in MERGED_TABLES] == folders_before

    update_warehouse(store, filter_delta_rows(tables, is_late))
    assert_same_warehouse(store, merged)
    expected_sales = monthly.build_monthly_sales_from_star(
        merged.layer("star")
    ).collect()
    assert_rows_equal(monthly.refresh_published_sales(store), expected_sales)
    order_checks_df = store.read(INDICATORS).filter("check_name = 'batch_in_order'")
    assert_rows_equal(
        order_checks_df.select("loaded_at", "status").distinct(),
        ((ts, "WARNING") for ts in BATCH_TIMESTAMPS[1:]),
    )

    folders_before = [store.folders(table) for table in MERGED_TABLES]
    update_warehouse(store, filter_delta_rows(tables, is_late))
    assert [store.folders(table) for table in MERGED_TABLES] == folders_before


def test_earliest_delta_batch_can_arrive_after_stopped_run(
    merged, copy_of_star, tables
):
    store = copy_of_star()
    is_late = F.col("loaded_at") == local_time(BATCH_TIMESTAMPS[0])
    with pytest.raises(UpdateStoppedError):
        update_warehouse(
            store, filter_delta_rows(tables, ~is_late), stop_before_facts=True
        )
    update_warehouse(store, filter_delta_rows(tables, is_late))
    assert_same_warehouse(store, merged)


def test_replay_rolls_back_repairs_from_later_batches(copy_of_star, tables):
    store = copy_of_star()
    in_order_store = copy_of_star()
    update_warehouse(in_order_store, tables, repair=True)
    is_late = F.col("loaded_at") == local_time(BATCH_TIMESTAMPS[1])
    for condition in (~is_late, is_late):
        update_warehouse(store, filter_delta_rows(tables, condition), repair=True)
    assert_same_warehouse(store, in_order_store)


def test_published_sales_refresh_without_reading_fact_table(
    merged, copy_of_star, tables
):
    store = copy_of_star()
    monthly.refresh_published_sales(store)
    update_warehouse(store, tables)
    store.rewrite(FACT_SALES, lambda facts_df: facts_df.limit(0))
    expected_sales = monthly.build_monthly_sales_from_star(
        merged.layer("star")
    ).collect()
    for _ in range(2):
        assert_rows_equal(monthly.refresh_published_sales(store), expected_sales)


def test_integrity_checks_detect_orphan_keys_and_duplicate_current_versions(merged):
    facts_df = merged.read(FACT_SALES)
    versions_df = merged.read(DIM_CUSTOMER)
    removed_key = facts_df.agg(F.min("customer_key")).first()[0]
    duplicate_df = versions_df.filter("is_current AND customer_id = 'C7'").withColumn(
        "customer_key", F.lit(0)
    )
    corrupted_df = versions_df.filter(F.col("customer_key") != removed_key).unionByName(
        duplicate_df
    )

    def run_checks(dimension_df):
        results_df = integrity_results(facts_df, dimension_df)
        selected_df = results_df.filter(
            "check_name IN ('referential', 'single_current_version')"
        )
        return selected_df.select("check_name", "violations", "status")

    orphan_count = facts_df.filter(F.col("customer_key") == removed_key).count()
    assert_rows_equal(
        run_checks(versions_df),
        [("referential", 0, "PASS"), ("single_current_version", 0, "PASS")],
    )
    assert_rows_equal(
        run_checks(corrupted_df),
        [("referential", orphan_count, "FAIL"), ("single_current_version", 1, "FAIL")],
    )


def test_cancelled_batches_are_fully_quarantined(copy_of_star, tables):
    store = copy_of_star()
    cancelled_batches = (BATCH_TIMESTAMPS[1], BATCH_TIMESTAMPS[4])
    update_warehouse(store, tables, cancel_on_negatives=True)
    for name in DELTA_BATCH_ENTITIES:
        source_df = tables[name].filter(
            F.col("loaded_at").isin(*map(local_time, cancelled_batches))
        )
        quarantined_df = store.read(f"quarantine/{name}_cancelled").select(
            *source_df.columns
        )
        assert_rows_equal(quarantined_df, source_df.collect())
    admission_checks_df = store.read(INDICATORS).filter("check_name = 'batch_admitted'")
    expected = [
        (batch_ts, "FAIL" if batch_ts in cancelled_batches else "PASS")
        for batch_ts in BATCH_TIMESTAMPS
    ]
    assert_rows_equal(admission_checks_df.select("loaded_at", "status"), expected)
