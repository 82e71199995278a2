"""Test the accuracy of approximate aggregates and compare ML imputation against baselines."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest

from martwright.mart import ENTITY_METRICS
from martwright.plans.quality import profiles
from martwright.plans.remediation import learned
from martwright.sources.tables import read_source_tables
from martwright.statements import load_statement
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.datasets import get_dataset_folder, read_table, write_tables
from tests.support.shapes import run_query_and_check_columns


@pytest.fixture(scope="module")
def sample_dir():
    """Return the directory of a dataset large enough for a train/test split."""
    return get_dataset_folder("sf0.01")


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    rows = run_query_and_check_columns(
        profiles.approx_column_cardinality, spark, data_dir
    ).collect()
    assert len(rows) == 30
    tables = {
        name: read_table(data_dir, name) for name in {row.table_name for row in rows}
    }
    for table, column, non_null_count, estimate in rows:
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert non_null_count == len(values) >= estimate
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT category_name, list((unit_price::DECIMAL(24, 2) * quantity * (1 - discount))) AS v
        FROM (SELECT DISTINCT * FROM order_details)
        JOIN ({load_statement("product_categories")}) USING (product_id) GROUP BY 1"""
    amounts = {
        row["category_name"]: sorted(map(float, row["v"]))
        for row in run_sql(data_dir, sql)
    }
    rows = run_query_and_check_columns(
        profiles.approx_amount_quantiles, spark, data_dir
    ).collect()
    assert len(rows) == 5 * len(amounts)
    for category, pct, count, estimate in rows:
        values = amounts[category]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (pct + 0.5) * count / 100 + 1
        assert bisect_right(values, estimate) >= (pct - 0.5) * count / 100 - 1


def test_approx_employee_reach_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT employee_id, year(order_date) AS y, quarter(order_date) AS q,
               count(*), count(DISTINCT product_id), count(DISTINCT customer_id)
        FROM ({load_statement("sales_lines")}) SEMI JOIN employees USING (employee_id)
        WHERE order_date IS NOT NULL GROUP BY employee_id, ROLLUP (y, q)"""
    exact_counts = {
        row[:3]: row[3:] for row in (tuple(r.values()) for r in run_sql(data_dir, sql))
    }
    rows = run_query_and_check_columns(
        profiles.approx_employee_reach, spark, data_dir
    ).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert row.line_count == exact_counts[row[:3]][0]
        assert row[4:] == pytest.approx(exact_counts[row[:3]][1:], rel=0.05, abs=1)


def test_region_model_beats_country_mode_baseline(spark, store, sample_dir):
    rows = learned.predict_regions(
        store, read_source_tables(spark, sample_dir)
    ).collect()
    countries = {
        row["customer_id"]: row["country"]
        for row in read_table(sample_dir, "customers")
    }
    region_counts = defaultdict(Counter)
    for row in (row for row in rows if row.split == "train"):
        region_counts[countries[row.customer_id]][row.known_region] += 1
    mode_by_country = {
        country: regions.most_common(1)[0][0]
        for country, regions in region_counts.items()
    }
    test_rows = [row for row in rows if row.split == "test"]
    num_correct = sum(row.predicted_region == row.known_region for row in test_rows)
    assert num_correct > sum(
        mode_by_country.get(countries[row.customer_id]) == row.known_region
        for row in test_rows
    )
    metrics = dict(store.read(ENTITY_METRICS).select("metric", "value").collect())
    assert metrics["test_accuracy"] == pytest.approx(num_correct / len(test_rows))
    assert metrics["test_accuracy"] > metrics["baseline_accuracy"]


def test_uninformative_cities_do_not_reduce_accuracy_below_baseline(
    spark, store, tmp_path
):
    rng = random.Random(1)
    customers = [
        {
            "customer_id": f"C{i}",
            "country": f"Country {i % 10}",
            "city": f"City {rng.randrange(600)}",
            "postal_code": str(rng.randrange(900)),
            "region": f"Region {i % 10}.{rng.choice([1, 1, 2])}",
        }
        for i in range(20_000)
    ]
    learned.predict_regions(
        store, read_source_tables(spark, write_tables(tmp_path, customers=customers))
    )
    metrics = dict(store.read(ENTITY_METRICS).select("metric", "value").collect())
    assert metrics["test_accuracy"] >= metrics["baseline_accuracy"] > 0.6


def test_freight_model_beats_median_baseline(spark, store, sample_dir):
    rows = learned.predict_freight(
        store, read_source_tables(spark, sample_dir)
    ).collect()
    train_median = median(row.known_freight for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) == pytest.approx(
        sum(row.split != "predict" for row in rows) / 5, rel=0.1
    )
    median_error = median(
        abs(row.predicted_freight - float(row.known_freight)) for row in test_rows
    )
    assert median_error < 0.75 * float(
        median(abs(train_median - row.known_freight) for row in test_rows)
    )
    metrics = dict(store.read(ENTITY_METRICS).select("metric", "value").collect())
    assert metrics["test_median_error"] == pytest.approx(median_error, rel=0.02)


def test_models_predict_every_row_of_edge_case_data(spark, odd_dir):
    region_rows = run_query_and_check_columns(
        learned.learn_customer_region, spark, odd_dir
    ).collect()
    train_labels = {row.known_region for row in region_rows if row.split == "train"}
    assert len(region_rows) == len(
        {row["customer_id"] for row in read_table(odd_dir, "customers")}
    )
    assert all(
        row.predicted_region in train_labels and 0 <= row.confidence <= 1
        for row in region_rows
    )
    freight_rows = run_query_and_check_columns(
        learned.learn_missing_freight, spark, odd_dir
    ).collect()
    assert len(freight_rows) == len(
        {row["order_id"] for row in read_table(odd_dir, "order_headers")}
    )
    assert all(0 < row.predicted_freight < float("inf") for row in freight_rows)


@pytest.mark.parametrize("known", [None, 7], ids=["no example", "one example"])
def test_models_handle_zero_or_one_labeled_row(spark, tmp_path, known):
    region = known and "North"
    data_dir = write_tables(
        tmp_path,
        customers=[{"customer_id": "A", "region": region}, {"customer_id": "B"}],
        order_headers=[{"order_id": 1, "freight": known}, {"order_id": 2}],
    )
    regions_df = run_query_and_check_columns(
        learned.learn_customer_region, spark, data_dir
    )
    assert_rows_equal(regions_df.select("predicted_region"), [(region,)] * 2)
    freight_df = run_query_and_check_columns(
        learned.learn_missing_freight, spark, data_dir
    )
    assert_rows_equal(freight_df.select("predicted_freight"), [(known,)] * 2)
