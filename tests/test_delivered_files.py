"""Test the landing file queries against a row-by-row reference implementation in plain Python."""

from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from martwright.plans import warehouse
from martwright.plans.ingest import files as file_queries
from martwright.plans.ingest import staging
from martwright.sources.csv_folder import list_landing_files
from martwright.sources.schemas import (
    COUNTRY_STATS,
    CUSTOMERS,
    DELTA_BATCH_ENTITIES,
    FIRST_BATCH_ENTITIES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    SOURCE_SCHEMAS,
)
from martwright.streaming.landing import stream_landing_files
from tests.support.compare import assert_rows_equal
from tests.support.csv_model import column_name, ingest_files, read_file
from tests.support.datasets import get_dataset_folder, read_table
from tests.support.shapes import run_query_and_check_columns

ENTITIES = {**FIRST_BATCH_ENTITIES, **DELTA_BATCH_ENTITIES}

# These rules are restated rather than imported, so a wrong constant in the library fails the tests.
STANDARD_COUNTRIES = {
    "UK": "United Kingdom",
    "USA": "United States",
    "Ireland": "Republic of Ireland",
}
CRITICAL_FIELDS = {
    "customers_delta": "customer_id company_name country region".split(),
    "order_headers_delta": (
        "order_id customer_id order_date shipped_date ship_region ship_postal_code".split()
    ),
    "order_details_delta": "order_id product_id unit_price quantity".split(),
}
FOREIGN_KEYS = [
    ("products", "category_id", "category", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shipper", "shipper_id"),
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
]
KEY_AND_REQUIRED_COLUMNS = {
    "orders.csv": ("order_id", ""),
    "order_details.csv": ("order_id product_id", "unit_price quantity discount"),
    "customers.csv": ("customer_id", "company_name"),
    "products.csv": ("product_id", "product_name"),
    "suppliers.csv": ("supplier_id", "company_name"),
    "employees.csv": ("employee_id", "last_name first_name"),
    "employee_territories.csv": ("employee_id territory_id", ""),
    "categories.csv": ("category_id", "category_name"),
    "shippers.csv": ("shipper_id", "company_name"),
    "regions.csv": ("region_id", "region_description"),
    "territories.csv": ("territory_id", "territory_description region_id"),
    "world-data.csv": ("", ""),
    "customers - delta.csv": ("customer_id", ""),
    "orders - delta.csv": ("order_id", ""),
    "order_details - delta.csv": ("", ""),
}


@pytest.fixture
def files(data_dir):
    return read_table(data_dir, "landing_files")


def amount(line):
    return line["unit_price"] * line["quantity"] * (1 - line["discount"])


def test_entities_match_expected_keys_and_source_table_schemas(spark):
    declared = {
        e.file_name: (" ".join(e.key), " ".join(e.required)) for e in ENTITIES.values()
    }
    assert declared == KEY_AND_REQUIRED_COLUMNS
    for name in ENTITIES.keys() & SOURCE_SCHEMAS.keys():
        source_df = spark.read.parquet(
            f"{get_dataset_folder('sf0.001')}/{name}.parquet"
        )
        csv_columns_df = source_df.drop("row_id", "loaded_at", "territory_ids")
        assert dict(csv_columns_df.dtypes) == dict(ENTITIES[name].columns)


def test_folder_load_matches_landing_table_load(spark, store, files, tmp_path):
    entity_names = (
        "order_headers",
        "order_details",
        "country_stats",
        "customers_delta",
    )
    entities = {name: ENTITIES[name] for name in entity_names}
    (tmp_path / "in").mkdir()
    for file in files:
        (tmp_path / "in" / str(file["file_id"])).mkdir()
        (tmp_path / "in" / str(file["file_id"]) / file["file_name"]).write_bytes(
            file["content"]
        )
    files_df = list_landing_files(spark, str(tmp_path / "in"))
    _, rejected_files_df = staging.receive_files(
        store, files_df, entities.values(), "folder"
    )
    expected = {name: ingest_files(files, entity) for name, entity in entities.items()}
    assert_rows_equal(
        rejected_files_df.selectExpr("int(sender)"),
        zip(n for d in expected.values() for n in d.refused),
    )
    for name, delivery in expected.items():
        load_stats = staging.load_entity(store, "folder", entities[name])
        assert (
            load_stats["records"],
            load_stats["loaded"],
            load_stats["rejected"],
        ) == delivery.counts()[:3]
        assert_rows_equal(
            store.read(f"staging/{name}"), [row.values() for row in delivery.loaded]
        )


def test_check_file_shape(spark, data_dir, files):
    expected = []
    for file in (file for file in files if file["file_name"].endswith(".csv")):
        encoding, header, records = read_file(file["content"])
        total = len(records)
        duplicate_count = len(records) - len(set(map(tuple, records)))
        status = (
            "FAIL"
            if duplicate_count * 100 >= total
            else "WARNING" if duplicate_count else "PASS"
        )
        file_stats = (encoding, len(header), total, duplicate_count, status)
        expected.append((file["file_id"], file["file_name"], *file_stats))
    assert_rows_equal(
        run_query_and_check_columns(file_queries.check_file_shape, spark, data_dir),
        expected,
    )


def test_normalize_headers(spark, data_dir, files):
    declared_columns = {
        entity.file_name: entity.columns for entity in ENTITIES.values()
    }
    expected = []
    for file in (file for file in files if file["file_name"] in declared_columns):
        header = read_file(file["content"])[1]
        name_counts = Counter(map(column_name, header))
        for position, field in enumerate(header, 1):
            name = column_name(field)
            flags = (name in declared_columns[file["file_name"]], name_counts[name] > 1)
            expected.append((file["file_id"], position, field, name, *flags))
    assert_rows_equal(
        run_query_and_check_columns(file_queries.normalize_headers, spark, data_dir),
        expected,
    )


def test_read_customers_preserves_text(spark, data_dir, files):
    records = [
        r for r in ingest_files(files, CUSTOMERS).records if r.reason != "field_count"
    ]
    expected = [(record.file_id, *record.values.values()) for record in records]
    assert_rows_equal(
        run_query_and_check_columns(file_queries.csv_read_customers, spark, data_dir),
        expected,
    )


def test_conform_orders(spark, data_dir, files):
    expected = [row.values() for row in ingest_files(files, ORDER_HEADERS).loaded]
    assert_rows_equal(
        run_query_and_check_columns(file_queries.csv_conform_orders, spark, data_dir),
        expected,
    )


def test_reject_order_lines(spark, data_dir, files):
    records = [
        record for record in ingest_files(files, ORDER_DETAILS).records if record.reason
    ]
    expected = [
        (record.file_id, record.reason, *record.texts.values()) for record in records
    ]
    assert_rows_equal(
        run_query_and_check_columns(
            file_queries.csv_reject_order_lines, spark, data_dir
        ),
        expected,
    )


def test_parse_country_stats(spark, data_dir, files):
    parsed_df = run_query_and_check_columns(
        file_queries.csv_parse_country_stats, spark, data_dir
    )
    expected = [
        (
            record.file_id,
            *(record.values[name] for name in parsed_df.columns[1:-1]),
            record.invalid,
        )
        for record in ingest_files(files, COUNTRY_STATS).records
        if record.reason != "field_count"
    ]
    assert_rows_equal(parsed_df, expected)


def test_stage_first_batch_report(spark, data_dir, files):
    expected = []
    for entity in FIRST_BATCH_ENTITIES.values():
        delivery = ingest_files(files, entity)
        encodings = list(delivery.encodings.values())
        counts = delivery.counts()
        status = "WARNING" if not encodings or delivery.refused or counts[2] else "PASS"
        status = "FAIL" if encodings and not delivery.loaded else status
        file_counts = (
            len(encodings),
            encodings.count("LATIN-1"),
            len(delivery.refused),
        )
        expected.append((entity.file_name, *file_counts, *counts, status))
    assert_rows_equal(
        run_query_and_check_columns(staging.stage_first_batch, spark, data_dir),
        expected,
    )


def test_stage_delta_batch_report(spark, data_dir, files):
    expected = []
    for name, entity in DELTA_BATCH_ENTITIES.items():
        delivery = ingest_files(files, entity)
        values = [
            row[field] for row in delivery.loaded for field in CRITICAL_FIELDS[name]
        ]
        populated_count = sum(
            value is not None and str(value).strip(" ") != "" for value in values
        )
        completeness = 100 * populated_count / len(values) if values else 0.0
        status = (
            "PASS"
            if completeness >= 95
            else "WARNING" if completeness >= 80 or not values else "FAIL"
        )
        file_counts = (len(delivery.encodings), len(delivery.refused))
        expected.append(
            (entity.file_name, *file_counts, *delivery.counts(), completeness, status)
        )
    assert_rows_equal(
        run_query_and_check_columns(staging.stage_delta_batch, spark, data_dir),
        expected,
    )


def test_stream_landing_files(spark, data_dir, files):
    delivery = ingest_files(files, ORDER_DETAILS)
    expected = []
    for file_id in delivery.encodings:
        file_records = [
            record for record in delivery.records if record.file_id == file_id
        ]
        valid_rows = [
            record.values
            for record in file_records
            if record.reason in (None, "key_conflict")
        ]
        metrics = (
            len(valid_rows),
            len(file_records) - len(valid_rows),
            float(sum(map(amount, valid_rows))),
        )
        expected.append((file_id, file_id in delivery.refused, *metrics))
    assert_rows_equal(
        run_query_and_check_columns(stream_landing_files, spark, data_dir), expected
    )


def compute_expected_merge(files, deliveries):
    """Compute the expected conformed tables, fact rows and customer version history, row by row."""
    tables = {
        name: ingest_files(files, entity).loaded
        for name, entity in FIRST_BATCH_ENTITIES.items()
    }
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parent_keys = {None, *(row[parent_column] for row in tables[parent])}
        tables[child] = [row for row in tables[child] if row[column] in parent_keys]
    if any(
        min(line["unit_price"], line["quantity"]) < 0
        for line in tables["order_details"]
    ):
        return tables, [], {}

    product_ids = {row["product_id"] for row in tables["products"]}
    facts, customer_history = {}, defaultdict(list)
    batches = [
        [tables[name] for name in ("customers", "order_headers", "order_details")]
    ]
    batches += [
        [
            ingest_files(delta_files, entity).loaded
            for entity in DELTA_BATCH_ENTITIES.values()
        ]
        for delta_files in deliveries
    ]
    for batch_number, (customers, headers, lines) in enumerate(batches):
        for row in customers:
            row = row | {
                "country": STANDARD_COUNTRIES.get(row["country"], row["country"])
            }
            tracked_attributes = {
                k: v or ""
                for k, v in row.items()
                if k not in ("company_name", "phone", "fax")
            }
            if customer_history[row["customer_id"]][-1:] != [tracked_attributes]:
                customer_history[row["customer_id"]].append(tracked_attributes)
        orders_by_id = {row["order_id"]: row for row in headers}
        valid_lines = [
            line
            for line in lines
            if None not in line.values() and line["product_id"] in product_ids
        ]
        for line in sorted(
            valid_lines, key=itemgetter("quantity", "unit_price", "discount")
        ):
            key = (line["order_id"], line["product_id"])
            order = orders_by_id.get(line["order_id"])
            version = (
                order and len(customer_history.get(order["customer_id"], ())) or None
            )
            if key in facts:
                facts[key] |= line | {"delivery": batch_number}
            elif batch_number == 0 or (version and order["order_date"]):
                facts[key] = (
                    order | line | {"version": version, "delivery": batch_number}
                )
    return tables, facts.values(), customer_history


def test_warehouse_end_to_end(spark, data_dir, files):
    tables, facts, _ = compute_expected_merge(files, [files])
    category_names = {
        row["category_id"]: row["category_name"] for row in tables["category"]
    }
    category_by_product = {
        row["product_id"]: category_names.get(row["category_id"])
        for row in tables["products"]
    }
    sales = defaultdict(int)
    for fact in facts:
        category = category_by_product[fact["product_id"]]
        order_date = fact["order_date"]
        country = fact["ship_country"]
        if None not in (
            category,
            order_date,
            country,
            fact["ship_address"],
            fact["ship_city"],
        ):
            country = STANDARD_COUNTRIES.get(country, country)
            sales[order_date.year, order_date.month, category, country] += amount(fact)
    expected = [(*group_key, float(total)) for group_key, total in sales.items()]
    assert_rows_equal(
        run_query_and_check_columns(warehouse.warehouse_end_to_end, spark, data_dir),
        expected,
    )


def test_merge_two_csv_deliveries(spark, data_dir, files):
    delta_file_names = {entity.file_name for entity in DELTA_BATCH_ENTITIES.values()}
    delta_files = sorted(
        (file for file in files if file["file_name"] in delta_file_names),
        key=itemgetter("file_id"),
    )
    midpoint = (len(delta_files) + 1) // 2
    _, facts, customer_history = compute_expected_merge(
        files, [delta_files[:midpoint], delta_files[midpoint:]]
    )
    result_df = run_query_and_check_columns(
        warehouse.merge_csv_deliveries, spark, data_dir
    )
    for fact in facts:
        latest_version = len(customer_history.get(fact["customer_id"], ())) or None
        fact.update(amount=float(amount(fact)), latest_version=latest_version)
    assert_rows_equal(result_df, map(itemgetter(*result_df.columns), facts))
