"""Merge auditing: pre-merge totals, the merge log, and post-merge integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from martwright.functions.money import sum_or_zero
from martwright.operators import checks
from martwright.operators.checks import Check
from martwright.operators.rows import with_match_flag, union_all
from martwright.plans.incremental.customers import history_results
from martwright.plans.incremental.facts import amount_delta
from martwright.plans.sales import CUSTOMER_HISTORY
from martwright.plans.star.load import MERGE_LOG
from martwright.sources.store import Store

CHANGE_COLUMNS = (
    "customers_modified",
    "customers_new",
    "facts_updated",
    "facts_inserted",
    "lines_skipped",
)
TOTAL_COLUMNS = ("customer_rows", "fact_rows", "total_amount")

_BATCH_STATUS_COLUMNS = ("rows_received", "negative_lines", "applied")

# These checks run on fact counts aggregated by customer key.
_FACT_KEY_CHECKS = [
    Check(
        "referential",
        "customer_key",
        "if(customer_key IS NULL OR found, 0, facts)",
        checks.grade_on_any_violation(checks.CRITICAL_FAIL),
        cells="facts",
    ),
    Check(
        "not_null", "customer_key", "if(customer_key IS NULL, facts, 0)", cells="facts"
    ),
    Check("not_null", "date_key", "facts - dated", cells="facts"),
]


def merge_log(store: Store) -> DataFrame:
    """Return one row per completed batch, with its change counts and the resulting totals."""
    return (
        store.read(MERGE_LOG).filter("loaded_at IS NOT NULL").drop("highest_sale_key")
    )


def latest_totals(store: Store) -> Row:
    """Read the latest ``TOTAL_COLUMNS`` and ``highest_sale_key`` from the log to avoid a scan."""
    return store.read(MERGE_LOG).orderBy(F.desc("loaded_at")).drop("loaded_at").first()


def build_batch_report(
    batches: DataFrame, versions: DataFrame, changelog: DataFrame, previous_totals: Row
) -> DataFrame:
    """Build the merge log rows for ``batches``, accumulating fact totals from ``previous_totals``."""
    events = union_all(
        [
            batches.select("loaded_at", *_BATCH_STATUS_COLUMNS, "line_rows"),
            versions.select("loaded_at", "version"),
            changelog.select(
                "loaded_at", "action", "sale_key", amount_delta().alias("change")
            ),
        ]
    )
    per_batch = events.groupBy("loaded_at").agg(
        *(
            F.max(name).alias(name)
            for name in (*_BATCH_STATUS_COLUMNS, "line_rows", "sale_key")
        ),
        F.expr("count_if(version > 1) AS customers_modified"),
        F.expr("count_if(version = 1) AS customers_new"),
        F.expr("count_if(action = 'update') AS facts_updated"),
        F.expr("count_if(action = 'insert') AS facts_inserted"),
        sum_or_zero("change").alias("change"),
    )
    running_window = Window.orderBy(
        "loaded_at"
    )  # Unpartitioned, but only one row per batch
    # Keys are assigned in arbitrary order within a pass, so every batch records the overall maximum.
    max_sale_key = F.max("sale_key").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    report = per_batch.withColumns(
        {
            "lines_skipped": F.expr("line_rows - facts_updated - facts_inserted"),
            "customer_rows": F.sum(F.expr("customers_modified + customers_new")).over(
                running_window
            ),
            "fact_rows": F.sum("facts_inserted").over(running_window)
            + previous_totals.fact_rows,
            "total_amount": F.sum("change").over(running_window)
            + previous_totals.total_amount,
            "highest_sale_key": F.greatest(
                max_sale_key, F.lit(previous_totals.highest_sale_key)
            ),
        }
    )
    columns = (
        "loaded_at",
        *_BATCH_STATUS_COLUMNS,
        *CHANGE_COLUMNS,
        *TOTAL_COLUMNS,
        "highest_sale_key",
    )
    return report.filter("applied IS NOT NULL").select(*columns)


def integrity_results(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Run post-merge checks: fact keys, one current version per customer, and validity dates."""
    counts_by_key = facts.groupBy("customer_key").agg(
        F.count("*").alias("facts"), F.count("date_key").alias("dated")
    )
    flagged_counts = with_match_flag(
        counts_by_key, versions.select("customer_key"), "found"
    )
    return union_all(
        [
            checks.run_checks(flagged_counts, "fact_sales", _FACT_KEY_CHECKS),
            history_results(CUSTOMER_HISTORY.faults(versions)),
        ]
    )
