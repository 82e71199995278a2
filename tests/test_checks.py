"""Tests for data quality checks, focusing on behavior at their exact thresholds."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from martwright.operators import checks
from martwright.operators.checks import Bounds
from martwright.operators.integrity import ForeignKey, nullify_dangling_references
from tests.support.compare import assert_rows_equal
from tests.support.datasets import create_df


def statuses(spark, check, bad_value, bad_counts):
    """Run the check on 200 values for each count of bad values and return the statuses."""
    rows = [
        (bad_count, bad_value if i < bad_count else "ABC")
        for bad_count in bad_counts
        for i in range(200)
    ]
    results_df = checks.run_checks(
        create_df(spark, "bad int, v string", rows), "t", [check], ["bad"]
    )
    return [row.status for row in results_df.orderBy("bad").collect()]


def test_rate_checks_fail_at_exact_threshold(spark):
    for check, bad_value, threshold in (
        (checks.null_rate("v"), None, 30),
        (checks.missing_rate("v"), "  ", 20),
        (checks.matches_format("v", "customer_id"), "ABC\n", 10),
        (checks.in_domain("v", ["abc", "it's"], ignore_case=True), "ABC ", 10),
    ):
        actual = statuses(spark, check, bad_value, [0, threshold - 1, threshold])
        assert actual == ["PASS", "WARNING", "FAIL"]


def test_completeness_passes_at_95_percent_and_warns_at_80(spark):
    actual = statuses(spark, checks.completeness(["v"]), "", [10, 11, 40, 41])
    assert actual == ["PASS", "WARNING", "WARNING", "FAIL"]


def test_check_results_for_empty_table(spark):
    suite = [
        checks.min_rows(),
        checks.row_count(0),
        checks.not_null("v"),
        checks.completeness(["v"]),
        checks.matches_format("v", "email"),
        checks.matches_format("v", "no such format"),
    ]
    results_df = checks.run_checks(create_df(spark, "v string", []), "t", suite)
    assert_rows_equal(
        results_df.select("check_name", "value", "status", "severity"),
        [
            ("min_rows", 0.0, "FAIL", "HIGH"),
            ("row_count", 0.0, "PASS", "LOW"),
            ("not_null", 0.0, "PASS", "LOW"),
            ("completeness", 0.0, "WARNING", "MEDIUM"),
            ("format", 0.0, "WARNING", "LOW"),
            ("format", 0.0, "ERROR", "MEDIUM"),
        ],
    )


def test_named_formats_flag_invalid_values(spark):
    # Synthetic (valid, invalid) values for each format.
    examples = {
        "email": ("kim@shop.example", "kim@shop"),
        "phone": ("+1 (000) 555-0100", "555-0100"),
        "date_iso": ("2024-01-31", "31/01/2024"),
        "postal_code": ("Å123", "1/2 3"),
        "customer_id": ("ALFA", "Alfa"),
        "currency_code": ("EUR", "EURO"),
    }
    df = create_df(
        spark, ", ".join(f"{name} string" for name in examples), zip(*examples.values())
    )
    suite = {"t": [checks.matches_format(name, name) for name in examples]}
    results_df = checks.run_sampled_suite(
        {"t": df}, suite, samples=3, by_frequency=False
    )
    expected = [(name, 2, [invalid]) for name, (_, invalid) in examples.items()]
    assert_rows_equal(results_df.select("column_name", "total", "samples"), expected)


def test_duplicate_pair_counts_as_one_duplicate_row_but_two_key_violations(spark):
    df = create_df(spark, "id int", zip([0, *range(199)]))
    duplicate_check_df = checks.duplicate_rows(df, "t")
    assert_rows_equal(
        duplicate_check_df.select("violations", "status"), [(1, "WARNING")]
    )
    key_check_df = checks.unique_keys({"t": df}, {"t": ["id"]}, samples=3)
    assert_rows_equal(
        key_check_df.select("violations", "status", "samples"), [(2, "FAIL", ["0"])]
    )


def test_blanks_and_null_keys_can_count_as_values(spark):
    df = create_df(spark, "v string", zip([None, None, " ", "EUR"]))
    suite = [
        checks.completeness(["v"], blanks_count=True),
        checks.matches_format("v", "currency_code", blanks_count=True),
    ]
    assert_rows_equal(
        checks.run_checks(df, "t", suite).select("total", "value"), [(4, 50), (2, 1)]
    )
    key_check_df = checks.unique_keys({"t": df}, {"t": ["v"]}, nulls_count=True)
    assert_rows_equal(key_check_df.select("total", "violations"), [(4, 2)])


def test_nullifies_dangling_or_all_self_references(spark):
    df = create_df(spark, "id int, boss int", [(1, 1), (2, 9), (3, None)])
    assert_rows_equal(
        nullify_dangling_references(df, "boss", "id"), [(1, 1), (2, None), (3, None)]
    )
    assert (
        nullify_dangling_references(df, "boss", "id", clear_all=True).dropna().isEmpty()
    )


def test_bounds_are_inclusive_and_nulls_pass(spark):
    df = create_df(spark, "v int", zip([None, 0, 1, 5, 6]))
    suite = [checks.in_range(Bounds("v", 1, 5)), checks.in_range(Bounds("v"))]
    assert_rows_equal(
        checks.run_checks(df, "t", suite).select("violations"), [(2,), (0,)]
    )


def test_duplicate_parent_keys_do_not_fan_out_referential_check(spark):
    tables = {
        "child": create_df(spark, "parent string", zip(["a", "A", "A", None])),
        "parent": create_df(spark, "id string", zip(["a", "a", None])),
    }
    results_df = checks.referential(
        tables, [ForeignKey("child", "parent", "parent", "id")]
    )
    assert_rows_equal(
        results_df.select("total", "violations", "severity"), [(4, 2, "CRITICAL")]
    )


def test_freshness_passes_up_to_24_hours_and_warns_up_to_72(spark):
    status_by_age = {-1: "PASS", 24: "PASS", 24.5: "WARNING", 72: "WARNING", 73: "FAIL"}
    rows = [
        (datetime(2024, 3, 9) + timedelta(hours=age), date(2024, 3, 9))
        for age in status_by_age
    ]
    df = create_df(spark, "seen timestamp_ntz, day date", rows)
    results_df = checks.freshness(df, "t", ["day"], F.col("seen"), by=["seen"])
    assert_rows_equal(results_df.select("value", "status"), status_by_age.items())
