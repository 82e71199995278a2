"""Validate and repair delta batches before they are merged into the warehouse.

A missing customer region is imputed from the country. The imputed value is also patched onto the
customer's current version, because it would otherwise be detected as an SCD Type 2 change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.mart import Run
from martwright.operators.history import has_inverted_validity
from martwright.operators.repairs import was_repaired
from martwright.operators.rows import with_match_flag, create_literal_df, union_all
from martwright.plans.incremental.batches import between, has_pending_batches
from martwright.plans.incremental.customers import current_versions, upsert_versions
from martwright.plans.incremental.replay import RECEIVED_TABLES, REGION_PATCHES
from martwright.plans.quality.delta_suite import evaluate_delta_suite
from martwright.plans.remediation.issues import (
    BATCH_ISSUES,
    INVERTED_INTERVALS_ISSUE,
    evaluate_issues,
)
from martwright.plans.remediation.regions import PATCH_METHOD
from martwright.plans.remediation.run import (
    FIX_LOG,
    fix_log,
    build_fix_log_rows,
    repair_tables,
)
from martwright.plans.remediation.values import repair_validity_intervals
from martwright.plans.sales import CUSTOMER_HISTORY, standardize_country_names
from martwright.plans.star.load import DIM_CUSTOMER, FACT_SALES
from martwright.runtime import ParallelTasks, materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables

_VERSION_KEY = ["customer_id", "version"]


def repair_batches(store: Store, run: Run, tables: Tables) -> dict[str, DataFrame]:
    """Validate the raw batches, impute missing regions and shipping fields, then recheck them."""
    run.record(evaluate_delta_suite(tables))
    repaired = repair_tables(
        store.spark, tables, BATCH_ISSUES, lambda _, df: materialize(df)
    )
    run.record(evaluate_issues(repaired, BATCH_ISSUES))
    return repaired


def merge_repaired_customers(
    store: Store, run: Run, tables: Tables, through: str
) -> None:
    """Patch and merge the customers of repaired batches, and log every changed cell once.

    Inverted validity intervals are repaired at the start of each batch, so only those in versions
    closed by the last batch are deferred to the next run.
    """
    if not has_pending_batches(store, DIM_CUSTOMER, through):
        return
    watermark = store.mark(DIM_CUSTOMER)
    repaired = {
        issue.entity: between(tables[issue.entity], watermark) for issue in BATCH_ISSUES
    }
    updates = standardize_country_names(repaired["customers_delta"]).withColumn(
        "is_patch", was_repaired("region")
    )
    merged = CUSTOMER_HISTORY.extend_with_patches(
        current_versions(store, updates), updates, "region"
    )
    closed_by = F.lead("loaded_at").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    changed = merged.withColumn("closed_by", closed_by).filter(
        "is_new OR NOT is_current OR size(patches) > 0"
    )
    is_repair_eligible = ~F.col("closed_by").eqNullSafe(local_time(through))
    inverted = store.read(DIM_CUSTOMER).filter(has_inverted_validity())
    versions = materialize(
        repair_validity_intervals(union_all([changed, inverted]), is_repair_eligible)
    )
    run.record(
        evaluate_issues(
            {"dim_customer": versions.filter(is_repair_eligible)},
            [INVERTED_INTERVALS_ISSUE],
        )
    )

    patches = versions.select(*_VERSION_KEY, F.inline("patches"))
    fix_metadata = F.struct("old_value", F.lit(PATCH_METHOD).alias("method"))
    patched = patches.withColumns(
        {"region": F.col("new_value"), "region_fix": fix_metadata}
    )
    fix_log_rows = union_all(
        [
            fix_log(repaired, BATCH_ISSUES),
            build_fix_log_rows(
                versions, "dim_customer", "valid_to", INVERTED_INTERVALS_ISSUE.category
            ),
            build_fix_log_rows(patched, "dim_customer", "region", None),
        ]
    )
    with ParallelTasks(store.spark) as tasks:
        tasks.submit(store.append, REGION_PATCHES, patches)
        tasks.submit(
            store.append, FIX_LOG, fix_log_rows.withColumn("run_id", F.lit(run.id))
        )
        upsert_versions(store, versions, through)


def repaired_versions(store: Store) -> DataFrame:
    """Return each stored version with its original region, patch count and fact count.

    ``filled_facts`` counts the facts inserted from a header with at least one imputed field.
    """

    def read_or_empty(table: str, schema: str) -> DataFrame:
        return (
            store.read(table)
            if store.exists(table)
            else create_literal_df(store.spark, [], schema)
        )

    patches = read_or_empty(
        REGION_PATCHES,
        "customer_id string, version int, loaded_at timestamp_ntz, old_value string",
    )
    patch_summary = patches.groupBy(*_VERSION_KEY).agg(
        F.count("*").alias("patches"),
        F.min_by("old_value", "loaded_at").alias("unpatched"),
    )
    header_fixes = read_or_empty(FIX_LOG, "entity string, row_key string").filter(
        "entity = 'order_headers_delta'"
    )
    headers = read_or_empty(
        RECEIVED_TABLES["order_headers_delta"],
        "row_id bigint, loaded_at timestamp_ntz, order_id bigint",
    )
    imputed_headers = (
        headers.groupBy(F.col("loaded_at").alias("inserted_at"), "order_id")
        .agg(F.max("row_id").cast("string").alias("row_key"))
        .join(header_fixes, "row_key", "left_semi")
    )
    facts = store.read(FACT_SALES)
    is_inserted = F.col("inserted_at").isNotNull()
    inserted_facts = with_match_flag(
        facts.filter(is_inserted), imputed_headers.drop("row_key"), "filled"
    )
    fact_counts = (
        union_all([inserted_facts, facts.filter(~is_inserted)])
        .groupBy("customer_key")
        .agg(F.count("*").alias("facts"), F.count_if("filled").alias("filled_facts"))
    )
    versions = store.read(DIM_CUSTOMER).join(patch_summary, _VERSION_KEY, "left")
    return versions.join(fact_counts, "customer_key", "left").selectExpr(
        *_VERSION_KEY,
        "if(patches IS NULL, region, unpatched) AS opened_region",
        "region",
        "valid_from",
        "valid_to",
        "is_current",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("patches", "facts", "filled_facts")
        ),
    )
