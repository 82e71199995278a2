"""Upsert delta order lines into the sales fact table.

A line that matches an existing fact updates only its price, quantity and discount. Any other line
is inserted if the same batch contains a header with an order date and a known customer. Facts are
never deleted, and every rejected line gets a reject reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import line_amount
from martwright.operators.as_of import with_nearest_events
from martwright.operators.key_filter import split_by_bloom_filter
from martwright.operators.rows import (
    cast_to_double,
    distinct_rows,
    with_match_flag,
    distinct_keys,
    get_latest_records,
    build_lookup_table,
    union_all,
)
from martwright.operators.upsert import build_upsert_changelog
from martwright.plans.sales import (
    ORDER_PARTITIONING,
    LINE_KEY,
    MEASURES,
    orders,
    standardize_country_names,
    with_amount,
)
from martwright.plans.star.facts import add_initial_audit_columns, by_line
from martwright.plans.star.load import FACT_SALES, REJECTED_LINES
from martwright.runtime import ParallelTasks, materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

_IS_COMPLETE_LINE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*LINE_KEY, *MEASURES)
)


def _latest_batch_headers(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Deduplicate headers per batch and order, keeping the one with the highest ``row_id``."""
    header_columns = dict.fromkeys(("customer_id", "order_date", *columns))
    headers = tables["order_headers_delta"].dropna(subset="order_id")
    latest_values = [F.max_by(name, "row_id").alias(name) for name in header_columns]
    return standardize_country_names(
        build_lookup_table(headers, ["loaded_at", "order_id"], *latest_values)
    )


def _order_reject_reason(customer_is_known: Column) -> Column:
    return (
        F.when(F.col("order_date").isNull(), "no_date")
        .when(customer_is_known, None)
        .otherwise("unknown_customer")
    )


def delta_orders(tables: Tables, *columns: str) -> DataFrame:
    """Return each batch's orders, with a reject reason in ``blocker`` if they cannot insert facts.

    A customer is known if it appears in the initial load, the order's batch or an earlier batch.
    """
    customer_records = union_all(
        [
            tables["customers"].select("customer_id"),
            tables["customers_delta"].select("customer_id", "loaded_at"),
        ]
    )
    known_customers = build_lookup_table(
        customer_records,
        ["customer_id"],
        F.bool_or(F.col("loaded_at").isNull()).alias("_always"),
        F.min("loaded_at").alias("_since"),
    )
    return (
        _latest_batch_headers(tables, columns)
        .join(known_customers, "customer_id", "left")
        .withColumn(
            "blocker", _order_reject_reason(F.expr("_always OR _since <= loaded_at"))
        )
        .drop("_always", "_since")
    )


def versioned_delta_orders(
    tables: Tables, versions: DataFrame, version_column: str, *columns: str
) -> DataFrame:
    """Like ``delta_orders``, plus ``version_column`` from the customer version as of each batch."""
    customer_ids = distinct_keys(tables["order_headers_delta"], "customer_id")
    version_starts = versions.join(customer_ids, "customer_id", "left_semi")
    version_starts = version_starts.select("customer_id", "loaded_at", version_column)
    headers = _latest_batch_headers(tables, columns)
    return (
        with_nearest_events(headers, version_starts, "customer_id", "loaded_at")
        .withColumn(version_column, F.col("before")[version_column])
        .withColumn("blocker", _order_reject_reason(F.col(version_column).isNotNull()))
        .drop("before", "after")
    )


def filter_facts_by_lines(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Semi-join facts to ``lines`` on order and product, using a Bloom filter to cut the shuffle."""
    candidates, _ = split_by_bloom_filter(facts, lines, LINE_KEY)
    return candidates.join(build_lookup_table(lines, LINE_KEY), LINE_KEY, "left_semi")


def resent_lines(tables: Tables) -> DataFrame:
    """Return the distinct initial-load lines whose key also appears in a delta."""
    return distinct_rows(
        filter_facts_by_lines(tables["order_details"], tables["order_details_delta"])
    )


def build_fact_changelog(
    facts: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    precedence: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build the changelog of ``lines`` against ``facts``, in ``build_upsert_changelog`` format.

    Complete lines are deduplicated per batch, order and product, keeping the highest by
    ``precedence``. A new fact takes its remaining columns from ``headers`` and from ``products``,
    which lists the known products. Pre-filter ``facts`` to the keys in ``lines``, because every
    fact passed in is shuffled.
    """
    complete_lines = lines.filter(_IS_COMPLETE_LINE).select(
        "row_id", "loaded_at", *LINE_KEY, *MEASURES
    )
    changes = (
        get_latest_records(complete_lines, ["loaded_at", *LINE_KEY], precedence)
        .join(products, "product_id")
        .join(
            headers.withColumn("_sent", F.lit(True)), ["loaded_at", "order_id"], "left"
        )
        .withColumn("blocker", F.expr("if(_sent, blocker, 'no_header')"))
        .withColumns({"inserted_at": F.col("loaded_at"), "updates": F.lit(0)})
    )
    existing = facts.drop("amount")
    shared_columns = [name for name in existing.columns if name in changes.columns]
    changes = changes.select("row_id", "loaded_at", "blocker", *shared_columns)
    changelog = build_upsert_changelog(existing, changes, LINE_KEY, MEASURES)
    amounts = {"amount": line_amount(), "amount_before": line_amount("before")}
    return changelog.withColumns(amounts)


def amount_delta() -> Column:
    """Return a changelog row's net change to the total amount."""
    return F.expr("if(action = 'reject', 0, amount - coalesce(amount_before, 0))")


def changed_facts(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the final state of every fact that the changelog updates or inserts."""
    final_state = changelog.filter("is_last AND action != 'reject'")
    if "updates" in columns:
        final_state = final_state.withColumn("updates", F.expr("updates + overwrites"))
    return final_state.select(*columns)


def rejected_lines(
    lines: DataFrame, products: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Return the lines that neither update nor insert a fact, with the first matching ``reason``."""
    reason = (
        F.when(~F.expr(_IS_COMPLETE_LINE), "null_field")
        .when(~F.col("_listed"), "unknown_product")
        .when(F.col("action").isNull(), "superseded")
        .when(F.col("action") == "reject", F.col("blocker"))
    )
    return (
        with_match_flag(lines, products.select("product_id"), "_listed")
        .join(changelog.select("row_id", "action", "blocker"), "row_id", "left")
        .select(*lines.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def build_source_changelog(
    tables: Tables, facts: DataFrame, headers: DataFrame
) -> DataFrame:
    """Build the changelog of all delta lines in ``tables`` against facts with natural keys."""
    products = tables["products"].select("product_id")
    return build_fact_changelog(facts, tables["order_details_delta"], headers, products)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delta batches and return the stored facts with insert time and update count."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "fact-upsert")
    header_columns = ("customer_id", "order_date", "freight")
    sales = tables["order_details"].join(orders(tables, *header_columns), "order_id")
    sales = sales.select(*LINE_KEY, *header_columns, *MEASURES)
    initial_facts = with_amount(by_line(sales, tables["order_details"]))
    store.replace(
        FACT_SALES,
        add_initial_audit_columns(initial_facts),
        partitioning=ORDER_PARTITIONING,
    )
    facts = store.read(FACT_SALES, near=tables["order_details_delta"])
    matched_facts = filter_facts_by_lines(facts, tables["order_details_delta"])
    changelog = materialize(
        build_source_changelog(
            tables, matched_facts, delta_orders(tables, *header_columns)
        )
    )
    with ParallelTasks(spark) as tasks:
        rejects = rejected_lines(
            tables["order_details_delta"], tables["products"], changelog
        )
        tasks.submit(store.replace, REJECTED_LINES, rejects)
        store.upsert(FACT_SALES, changed_facts(changelog, facts.columns), LINE_KEY)
    return cast_to_double(store.read(FACT_SALES), "amount")


def fact_upsert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delta order line that the upsert rejects, with its reject reason."""
    tables = read_source_tables(spark, data_dir)
    facts = resent_lines(tables).join(
        distinct_keys(tables["order_headers"], "order_id"), "order_id"
    )
    changelog = build_source_changelog(tables, facts, delta_orders(tables))
    rejects = rejected_lines(
        tables["order_details_delta"], tables["products"], changelog
    )
    return rejects.select("row_id", "loaded_at", *LINE_KEY, "reason")


def detect_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return initial-load lines that were missing when their order was last resent.

    Deltas carry no delete flag, so this is the only sign of a deletion. Nothing is deleted here.
    """
    tables = read_source_tables(spark, data_dir)
    delta_lines = tables["order_details_delta"].selectExpr(
        *LINE_KEY, "loaded_at AS resent_at"
    )
    headers = tables["order_headers_delta"].selectExpr(
        "order_id", "loaded_at AS resent_at"
    )
    resends_with_header_and_lines = (
        union_all([delta_lines.withColumn("is_line", F.lit(True)), headers])
        .groupBy("order_id", "resent_at")
        .agg(F.expr("count(is_line) BETWEEN 1 AND count(*) - 1").alias("has_both"))
        .filter("has_both")
    )
    latest_resends = build_lookup_table(
        resends_with_header_and_lines,
        ["order_id"],
        F.max("resent_at").alias("resent_at"),
    )
    expected_lines = distinct_rows(
        tables["order_details"].join(latest_resends, "order_id")
    )
    dropped_lines = expected_lines.join(
        delta_lines.distinct(), [*LINE_KEY, "resent_at"], "left_anti"
    )
    return dropped_lines.select(
        *LINE_KEY, "resent_at", line_amount().cast("double").alias("amount")
    )
