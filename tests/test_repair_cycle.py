"""Test single-pass repair and merge against a row-by-row, batch-by-batch reference."""

from collections import defaultdict
from datetime import date, timedelta
from operator import itemgetter

from martwright.plans.incremental.update import (
    repair_and_merge_deltas,
    update_warehouse,
)
from martwright.plans.remediation.run import FIX_LOG
from martwright.plans.star.load import CORE_DIMENSIONS, build_star
from martwright.sources.tables import read_source_tables
from martwright.statements import load_statement
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.datasets import BATCH_TIMESTAMPS, read_table
from tests.support.shapes import run_query_and_check_columns

STANDARD_COUNTRIES = {
    "UK": "United Kingdom",
    "USA": "United States",
    "Ireland": "Republic of Ireland",
}
TRACKED_COLUMNS = (
    "contact_name",
    "contact_title",
    "address",
    "city",
    "region",
    "postal_code",
)
DELTA_TABLES = ("customers_delta", "order_headers_delta", "order_details_delta")


def compute_expected_repair_cycle(data_dir):
    """Return the final SCD Type 2 customer versions and a log of the cells repaired in place."""

    def run_statement(name):
        return run_sql(data_dir, load_statement(name))

    def get_tracked_values(row):
        return [
            STANDARD_COUNTRIES.get(row["country"], row["country"] or ""),
            *(row[c] or "" for c in TRACKED_COLUMNS),
        ]

    def open_version(row, valid_from):
        versions = histories[row["customer_id"]]
        counts = {
            "version": len(versions) + 1,
            "patches": 0,
            "facts": 0,
            "filled_facts": 0,
        }
        validity = {"valid_from": valid_from, "valid_to": None, "is_current": True}
        versions.append({**row, **counts, **validity, "opened_region": row["region"]})

    def patch_version(version, column, new_value):
        old_value = version[column] and str(version[column])
        change_log.append(
            (
                f"{version['customer_id']}#{version['version']}",
                column,
                old_value,
                str(new_value),
            )
        )
        version[column] = new_value

    histories, change_log = defaultdict(list), []
    for row in {
        row["customer_id"]: row for row in read_table(data_dir, "customers")
    }.values():
        open_version(row, date(2024, 1, 1))
    for line in run_statement("sales_lines"):
        if line["customer_id"] in histories:
            histories[line["customer_id"]][0]["facts"] += 1

    region_by_row_id = {
        r["id"]: r["region"]
        for r in run_statement("fill_region_from_lookup")
        if r["entity"] == DELTA_TABLES[0]
    }
    filled_header_ids = {
        r["row_id"]
        for r in run_statement("fill_shipping")
        if r["region_filled"] or r["postal_code_filled"]
    }
    inserted_lines = [
        line for line in run_statement("judged_lines") if line["outcome"] == "insert"
    ]
    customer_updates = sorted(
        read_table(data_dir, DELTA_TABLES[0]), key=itemgetter("row_id")
    )
    for batch_ts in sorted(
        {
            row["loaded_at"]
            for name in DELTA_TABLES
            for row in read_table(data_dir, name)
        }
    ):
        for version in (
            version for versions in histories.values() for version in versions[:-1]
        ):
            if version["valid_to"] < version["valid_from"]:
                patch_version(version, "valid_to", version["valid_from"] + timedelta(1))
        latest_updates = {
            row["customer_id"]: row
            for row in customer_updates
            if row["loaded_at"] == batch_ts
        }
        for source_row in (
            row
            for customer_id, row in latest_updates.items()
            if customer_id is not None
        ):
            row = source_row | {"region": region_by_row_id[source_row["row_id"]]}
            if row["customer_id"] in histories:
                current = histories[row["customer_id"]][-1]
                if not source_row["region"] and current["region"] != row["region"]:
                    patch_version(current, "region", row["region"])
                    current["patches"] += 1
                if get_tracked_values(current) == get_tracked_values(row):
                    continue
                current.update(
                    valid_to=batch_ts.date() - timedelta(1), is_current=False
                )
            open_version(row, batch_ts.date())
        for line in (line for line in inserted_lines if line["loaded_at"] == batch_ts):
            histories[line["customer_id"]][-1]["facts"] += 1
            histories[line["customer_id"]][-1]["filled_facts"] += (
                line["header_row_id"] in filled_header_ids
            )
    return [
        version for versions in histories.values() for version in versions
    ], change_log


def test_versions_patches_and_fact_counts_match_reference(spark, data_dir):
    result_df = run_query_and_check_columns(repair_and_merge_deltas, spark, data_dir)
    assert_rows_equal(
        result_df,
        map(itemgetter(*result_df.columns), compute_expected_repair_cycle(data_dir)[0]),
    )


def test_version_repairs_are_logged_exactly_once_across_runs(spark, store, odd_dir):
    tables = read_source_tables(spark, odd_dir)
    build_star(store, tables, only=CORE_DIMENSIONS)
    for cutoff in (str(BATCH_TIMESTAMPS[2]), None, None):
        update_warehouse(store, tables, through=cutoff, repair=True)
    fix_log_df = store.read(FIX_LOG).filter(
        "entity = 'dim_customer' AND method IS NOT NULL"
    )
    _, expected_changes = compute_expected_repair_cycle(odd_dir)
    assert {change[1] for change in expected_changes} == {"region", "valid_to"}
    assert_rows_equal(
        fix_log_df.select("row_key", "column_name", "old_value", "new_value"),
        expected_changes,
    )
