"""End-to-end tests of the tables written by the warehouse pipeline, using synthetic source files."""

from datetime import date
from pathlib import Path

import pytest

from martwright.mart import CATALOG, ENTITY_METRICS, INDICATORS, run_log
from martwright.plans.ingest.conformance import RowsRejectedError, conform
from martwright.plans.remediation.run import FIX_LOG
from martwright.plans.star.gate import GateClosed
from martwright.plans.warehouse import Warehouse
from martwright.sources.csv_extracts import get_extract_folder
from martwright.sources.schemas import DELTA_BATCH_ENTITIES, FIRST_BATCH_ENTITIES
from martwright.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_arrow_table, create_df, make_landing_rows
from tests.support.sessions import copy_store

ORDERS_HEADER = "orderID,customerID,employeeID,orderDate,shipVia,freight,shipAddress,shipCity,shipCountry\n"
ORDER_LINES_HEADER = "Order ID,Product ID,Unit Price,Quantity,Discount\n"
CUSTOMERS_HEADER = "customerid,companyname,address,city,region,country\n"
SOURCE_FILES = [
    ("categories.csv", "categoryID,categoryName\n1,Tea\n"),
    ("shippers.csv", "shipperID,companyName\n1,Fast; Ltd\n"),
    ("employees.csv", "employeeID,lastName,firstName,reportsTo\n1,Lee,Kim,9\n"),
    (
        "products.csv",
        "productID,productName,categoryID\n1,Green,1\n2,Black,1\n3,Lost,7\n",
    ),
    ("world-data.csv", 'Country,GDP\nUnited Kingdom,"$40,000 "\n'),
    (
        "customers.csv",
        f"{CUSTOMERS_HEADER}ANN,Café,1 Oak,York,,UK\nBOB,B,2 Elm,Hull,,UK".encode(
            "latin1"
        ),
    ),
    ("customers.csv", "customerID,colour\nZED,red\n"),
    (
        "orders.csv",
        ORDERS_HEADER
        + "1,ANN,1,2023-12-30,1,10,1 Oak,York,UK\n2,ZED,1,2023-12-31,1,1,a,b,c",
    ),
    (
        "order_details.csv",
        ORDER_LINES_HEADER
        + "1,1,10,1,0\n1,1,10.0,1,0\n1,2,5,2,0.5\n1,3,1,1,0\n2,1,1,1,0\n1,x",
    ),
    (
        "customers - delta.csv",
        CUSTOMERS_HEADER + "ANN,Café,1 Oak,York,,UK\nBOB,B,3 Ash,Hull,,UK\n",
    ),
    ("orders - delta.csv", ORDERS_HEADER + "3,BOB,1,2024-01-02,1,4,3 Ash,Hull,UK\n"),
    (
        "order_details - delta.csv",
        ORDER_LINES_HEADER + "1,1,10,3,0\n1,1,10,2,0\n3,2,5,4,0\n4,1,1,1,0\n",
    ),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    files_df = spark.createDataFrame(
        create_arrow_table("landing_files", make_landing_rows(SOURCE_FILES))
    )
    region_rows = [(1, "UK", "Isles"), (2, "United Kingdom", "Isles")]
    regions_df = create_df(
        spark, "position bigint, name string, region string", region_rows
    )
    pipeline = Warehouse(
        Store(spark, str(tmp_path_factory.mktemp("warehouse"))), files_df, regions_df
    )
    pipeline.run()
    return pipeline


@pytest.fixture
def read(warehouse):
    return lambda table, *columns: warehouse.store.read(table).selectExpr(*columns)


def test_invalid_files_records_and_rows_are_quarantined_with_reasons(read):
    rejected_files_df = read(
        "quarantine/first_batch_files", "refusal", "string(content)"
    )
    assert_rows_equal(rejected_files_df, [("undeclared_header", SOURCE_FILES[6][1])])
    rejected_records_df = read(
        "quarantine/order_details_records", "record_no", "record", "reason"
    )
    assert_rows_equal(rejected_records_df, [(6, "1,x", "field_count")])
    orphans_df = read(
        "quarantine/order_details_orphans", "order_id", "product_id", "reasons"
    )
    assert_rows_equal(orphans_df, [(1, 3, ["product_id"]), (2, 1, ["order_id"])])
    rejected_lines_df = read(
        "quarantine/fact_sales_lines", "order_id", "quantity", "reason"
    )
    assert_rows_equal(rejected_lines_df, [(1, 2, "superseded"), (4, 1, "no_header")])


def test_encodings_and_header_renames_are_recorded(read):
    file_log_df = read(
        "landing/first_batch_files", "entity", "encoding", "header[1]", "names[1]"
    )
    expected = [("customers", "LATIN-1", "companyname", "company_name")]
    assert_rows_equal(file_log_df.filter("entity = 'customers'"), expected)


def test_address_change_creates_scd2_version_but_imputed_region_does_not(read):
    assert_rows_equal(
        read(
            "star/dim_customer",
            "customer_key",
            "address",
            "region",
            "country",
            "valid_to",
        ),
        [
            (1, "1 Oak", "Isles", "United Kingdom", None),
            (2, "2 Elm", "Isles", "United Kingdom", date(2024, 1, 31)),
            (3, "3 Ash", "Isles", "United Kingdom", None),
        ],
    )
    facts_df = read(
        "star/fact_sales", "order_id", "product_id", "customer_key", "quantity"
    )
    assert_rows_equal(facts_df, [(1, 1, 1, 3), (1, 2, 1, 2), (3, 2, 3, 4)])


def test_fix_log_records_methods_and_flags_generated_values(read):
    fix_log_df = read(FIX_LOG, "row_key", "column_name", "new_value", "method")
    assert_rows_equal(
        fix_log_df.filter("row_key IN ('ANN', 'United Kingdom')"),
        [
            ("ANN", "region", "Isles", "DIRECT_MAPPING"),
            ("ANN", "fax", "+44-XXX-XXX-XXXX (Auto-generated)", "generated"),
            ("United Kingdom", "minimum_wage", "8.00", "gdp_tier"),
        ],
    )


def test_data_products_are_built_from_merged_star(read):
    assert_rows_equal(
        read("products/monthly_sales", "*"),
        [
            (2023, 12, "Tea", "United Kingdom", 35),
            (2024, 1, "Tea", "United Kingdom", 20),
        ],
    )
    performance_columns = (
        "year",
        "full_name",
        "total_sales",
        "distinct_products",
        "sales_rank",
    )
    expected = [(2023, "Kim Lee", 35, 2, 1), (2024, "Kim Lee", 20, 1, 1)]
    assert_rows_equal(
        read("products/employee_performance", *performance_columns), expected
    )
    logistics_columns = (
        "quarter",
        "city",
        "region",
        "shipments",
        "total_freight",
        "units",
        "avg_gdp",
    )
    assert_rows_equal(
        read("products/shipper_logistics", *logistics_columns),
        [(4, "York", "Isles", 1, 20, 5, 40_000), (1, "Hull", "Isles", 1, 4, 4, 40_000)],
    )


def test_extracts_are_plain_csv(warehouse):
    folder = get_extract_folder(warehouse.store, "dim_shipper")
    [csv_file] = Path(folder.removeprefix("file:")).glob("*.csv")
    assert (
        csv_file.read_text()
        == "shipper_key,shipper_id,company_name,phone\n1,1,Fast; Ltd,\n"
    )


def test_all_runs_finish_and_checks_and_metrics_reference_them(warehouse):
    runs_df = run_log(warehouse.store)
    assert runs_df.filter("outcome = 'IN_PROGRESS' OR NOT duration_s >= 0").isEmpty()
    failed_checks_df = (
        warehouse.store.read(INDICATORS).filter("status = 'FAIL'").select("run_id")
    )
    failed_runs = (
        runs_df.filter("outcome = 'FAILED' AND comment LIKE 'Finished%'")
        .select("run_id")
        .collect()
    )
    assert failed_runs and set(failed_runs) == set(failed_checks_df.collect())
    for table in (INDICATORS, ENTITY_METRICS):
        assert (
            warehouse.store.read(table).join(runs_df, "run_id", "left_anti").isEmpty()
        )
    count_checks_df = warehouse.store.read(INDICATORS).filter(
        "check_name IN ('row_count', 'reconciliation')"
    )
    expected = [
        ("row_count", name, "PASS")
        for name in (*FIRST_BATCH_ENTITIES, *DELTA_BATCH_ENTITIES, "fact_sales")
    ]
    expected += [("reconciliation", name, "PASS") for name in FIRST_BATCH_ENTITIES]
    assert_rows_equal(
        count_checks_df.select("check_name", "entity", "status"), expected
    )


def test_rerunning_selected_stages_is_idempotent(warehouse, tmp_path):
    store = copy_store(warehouse.store, tmp_path)
    Warehouse(store, warehouse.files, warehouse.country_regions).run(
        ["merge_delta", "publish"]
    )
    for table in ("star/fact_sales", "star/dim_customer", "products/monthly_sales"):
        assert_rows_equal(store.read(table), warehouse.store.read(table).collect())
    layer_counts_df = store.read(CATALOG).groupBy("layer").count()
    assert_rows_equal(layer_counts_df, [("DWH", 7), ("DQM", 3), ("DataProduct", 3)])
    catalog_entry_df = store.read(CATALOG).filter("table_name = 'fact_sales'")
    assert_rows_equal(
        catalog_entry_df.select("row_count", "created_by"), [(3, "update_warehouse")]
    )


def test_second_delta_batch_corrects_first_even_after_full_reload(
    spark, warehouse, tmp_path
):
    new_delta_files = [
        ("customers - delta.csv", CUSTOMERS_HEADER + "BOB,B,4 Fir,Hull,,UK\n"),
        ("order_details - delta.csv", ORDER_LINES_HEADER + "1,1,10,1,0\nbroken\n"),
    ]
    files_df = spark.createDataFrame(
        create_arrow_table(
            "landing_files", make_landing_rows(SOURCE_FILES + new_delta_files)
        )
    )
    store = copy_store(warehouse.store, tmp_path)
    for initial_stages in ([], ["load_star"]):
        Warehouse(store, files_df, warehouse.country_regions).run(
            [*initial_stages, "stage_delta", "merge_delta"]
        )
        versions_df = store.read("star/dim_customer").filter("customer_id = 'BOB'")
        assert_rows_equal(
            versions_df.select("version", "address"),
            [(1, "2 Elm"), (2, "3 Ash"), (3, "4 Fir")],
        )
        facts_df = store.read("star/fact_sales").select(
            "order_id", "product_id", "quantity", "updates"
        )
        assert_rows_equal(facts_df, [(1, 1, 1, 2), (1, 2, 2, 0), (3, 2, 4, 0)])
        rejects_df = store.read("quarantine/delivered_records").select(
            "record", "reason"
        )
        assert_rows_equal(rejects_df, [("broken", "field_count")])


def test_failed_quality_gate_blocks_downstream_stages(warehouse, tmp_path):
    store = copy_store(warehouse.store, tmp_path)
    lines_df = store.read("conformed/order_details")
    store.replace(
        "conformed/order_details", lines_df.withColumn("quantity", -lines_df.quantity)
    )
    downstream_tables = ("star/fact_sales", "star/dim_date", "products/monthly_sales")
    folders_before = [store.folders(table) for table in downstream_tables]
    with pytest.raises(GateClosed):
        Warehouse(store, warehouse.files, warehouse.country_regions).run(
            ["load_star", "publish"]
        )
    assert [store.folders(table) for table in downstream_tables] == folders_before
    failed_checks_df = store.read(INDICATORS).filter(
        "check_name = 'negative_values' AND status = 'FAIL'"
    )
    assert_rows_equal(
        failed_checks_df.join(run_log(store), "run_id").select("outcome"), [("FAILED",)]
    )


def test_conform_rejects_nothing_from_already_conformed_data(warehouse, store):
    report_df = conform(store, warehouse.store.layer("conformed"), strict=True)
    assert report_df.filter("rejected > 0 OR cleared > 0").isEmpty()


def test_strict_mode_raises_on_rejected_rows(warehouse, store):
    with pytest.raises(RowsRejectedError):
        conform(store, warehouse.store.layer("staging"), strict=True)
