"""The sales fact table: one row per order line. Dimension lookups never drop or duplicate lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, local_time
from martwright.operators import checks
from martwright.operators.checks import Check
from martwright.operators.keys import with_surrogate_keys
from martwright.operators.rows import (
    cast_to_double,
    distinct_rows,
    distinct_keys,
    build_lookup_table,
    union_all,
)
from martwright.plans.sales import (
    DESTINATION_COLUMNS,
    LINE_KEY,
    MEASURES,
    orders,
    standardize_country_names,
    with_amount,
)
from martwright.plans.star.dimensions import (
    get_first_batch_locations,
    build_keyed_locations,
)
from martwright.runtime import run_in_parallel, estimate_partition_count
from martwright.sources.tables import Tables, read_source_tables

FACT_KEYS = (
    "customer_key",
    "product_key",
    "employee_key",
    "date_key",
    "geography_key",
    "shipper_key",
)

# Order header columns needed to build a fact row.
ORDER_COLUMNS = (
    "customer_id",
    "employee_id",
    "order_date",
    "ship_via",
    "freight",
    *DESTINATION_COLUMNS,
)

# Dimensions looked up by a single id column: (source entity, natural key, surrogate key).
_ID_DIMENSIONS = {
    "dim_customer": ("customers", "customer_id", "customer_key"),
    "dim_product": ("products", "product_id", "product_key"),
    "dim_employee": ("employees", "employee_id", "employee_key"),
    "dim_shipper": ("shipper", "shipper_id", "shipper_key"),
}

ADDRESS_COLUMNS = ["address", "city", "country"]


def resolve_order_dimension_keys(
    headers: DataFrame, dimensions: dict[str, DataFrame], allow_fanout: bool = False
) -> DataFrame:
    """Replace each order's natural keys with its date key and the given dimensions' surrogate keys.

    An address can match several geography rows that differ in region or postal code. The order gets
    the lowest matching key, or one row per match with ``allow_fanout``. The caller must resolve the
    customer key, because it depends on the batch.
    """
    keyed_orders = headers.withColumns(
        {"date_key": date_key("order_date"), "order_year": F.year("order_date")}
    )
    if (
        "dim_geography" in dimensions
    ):  # Join first, so later shuffles don't carry the addresses
        locations = dimensions["dim_geography"].select(
            *ADDRESS_COLUMNS, "geography_key"
        )
        if not allow_fanout:
            locations = build_lookup_table(
                locations,
                ADDRESS_COLUMNS,
                F.min("geography_key").alias("geography_key"),
            )
        # Force a sort-merge join: Spark decides whether to broadcast based on file size, and
        # addresses are much larger in memory than on disk.
        locations = locations.toDF(*DESTINATION_COLUMNS, "geography_key").hint("merge")
        keyed_orders = keyed_orders.join(locations, DESTINATION_COLUMNS, "left")
    if "dim_employee" in dimensions:
        employees = dimensions["dim_employee"].select("employee_id", "employee_key")
        keyed_orders = keyed_orders.join(employees, "employee_id", "left")
    if "dim_shipper" in dimensions:
        shippers = dimensions["dim_shipper"].selectExpr(
            "shipper_id AS ship_via", "shipper_key"
        )
        keyed_orders = keyed_orders.join(shippers, "ship_via", "left")
    return keyed_orders.drop(
        "order_date", "employee_id", "ship_via", *DESTINATION_COLUMNS
    )


def by_line(lines: DataFrame, source: DataFrame) -> DataFrame:
    """Range-partition lines by order and product, which splits skewed orders, and deduplicate them.

    The partition count scales with the lines' ``source`` table, so partition size stays bounded.
    """
    return lines.repartitionByRange(
        estimate_partition_count(source), *LINE_KEY
    ).distinct()


def add_initial_audit_columns(facts: DataFrame) -> DataFrame:
    """Initialize the audit columns that later merges maintain: insert time and update count."""
    return facts.withColumns({"inserted_at": local_time(None), "updates": F.lit(0)})


def build_sales_facts(
    tables: Tables,
    dimensions: dict[str, DataFrame],
    allow_fanout: bool = False,
    without_copies: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join first-batch order lines to newly loaded dimensions; unmatched ids yield null keys.

    Freight is an order-level value and is repeated on each line. ``without_copies`` deduplicates
    in the final shuffle, which by default also clusters the lines by order for writing.
    """
    customers = dimensions["dim_customer"].select("customer_id", "customer_key")
    products = dimensions["dim_product"].select("product_id", "product_key")
    headers = standardize_country_names(
        tables["order_headers"].select("order_id", *ORDER_COLUMNS)
    )
    keyed_orders = resolve_order_dimension_keys(headers, dimensions, allow_fanout)
    keyed_orders = keyed_orders.join(customers, "customer_id", "left").drop(
        "customer_id"
    )
    if without_copies is None:
        # Deduplicate the headers in bounded-size tasks, like the lines. If they were partitioned by
        # order_id alone, the join would reuse that partitioning and could not split a skewed order.
        keyed_orders = keyed_orders.repartition(
            estimate_partition_count(tables["order_headers"]), *keyed_orders.columns
        )
        without_copies = partial(by_line, source=tables["order_details"])
    facts = (
        tables["order_details"]
        .select(*LINE_KEY, *MEASURES)
        .join(products, "product_id", "left")
        .join(keyed_orders.distinct(), "order_id")
        .transform(without_copies)
        .transform(with_amount)
    )
    key_columns = [name for name in FACT_KEYS if name in facts.columns]
    return facts.select(
        *LINE_KEY, *key_columns, *MEASURES, "freight", "amount", "order_year"
    )


def add_sale_keys(facts: DataFrame) -> DataFrame:
    """Add a unique, positive ``sale_key``. Keys are not consecutive, which avoids a global sort.

    Do not shuffle between this step and the write: a retried task could assign different keys.
    """
    return facts.select((F.monotonically_increasing_id() + 1).alias("sale_key"), "*")


def evaluate_integration_checks(facts: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Check a loaded fact table for unresolved dimension keys and missing source lines.

    Violations are warnings rather than failures, because the facts are still usable.
    """
    combined = union_all(
        [
            facts.selectExpr(*FACT_KEYS, "true AS is_fact"),
            source_lines.selectExpr("false AS is_fact"),
        ]
    )
    warn_on_violation = checks.grade_on_any_violation(checks.WARNING)
    null_key_checks = [
        Check(key, key, f"{key} IS NULL", warn_on_violation, "is_fact")
        for key in FACT_KEYS
    ]
    row_count_check = Check(
        "row_count",
        None,
        "if(is_fact, -1, 1)",
        warn_on_violation,
        cells="int(NOT is_fact)",
    )
    return checks.run_checks(
        combined, "fact_sales", [*null_key_checks, row_count_check]
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: each order line with its six dimension keys and its amount."""
    tables = read_source_tables(spark, data_dir)

    def build_key_lookup(dimension: str) -> DataFrame:
        if dimension == "dim_geography":
            return build_keyed_locations(tables)
        entity, natural_key, surrogate_key = _ID_DIMENSIONS[dimension]
        return with_surrogate_keys(
            tables[entity].select(natural_key).distinct(), surrogate_key, [natural_key]
        )

    dimensions = run_in_parallel(
        spark, ["dim_geography", *_ID_DIMENSIONS], build_key_lookup
    )
    facts = build_sales_facts(tables, dimensions, without_copies=distinct_rows)
    return cast_to_double(add_sale_keys(facts), "amount").drop("order_year")


def integration_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts missing each dimension key, and the source lines that produce no fact.

    Only the presence of a key matters here, so a placeholder replaces each surrogate key.
    """
    tables = read_source_tables(spark, data_dir)
    key_lookups = {
        dimension: distinct_keys(tables[entity], natural_key).withColumn(
            surrogate_key, F.lit(True)
        )
        for dimension, (entity, natural_key, surrogate_key) in _ID_DIMENSIONS.items()
    }
    has_destination = F.when(F.concat(*DESTINATION_COLUMNS).isNotNull(), True).alias(
        "geography_key"
    )
    key_columns = ("order_id", "customer_id", "employee_id", "order_date", "ship_via")
    headers = tables["order_headers"].select(*key_columns, has_destination).distinct()
    keyed_orders = resolve_order_dimension_keys(
        headers.join(key_lookups["dim_customer"], "customer_id", "left"), key_lookups
    )
    lines = tables["order_details"].select(*LINE_KEY)
    keyed_lines = lines.distinct().join(
        key_lookups["dim_product"], "product_id", "left"
    )
    facts = keyed_lines.join(keyed_orders, "order_id")
    return checks.with_failure_count(
        evaluate_integration_checks(facts, lines), "warnings"
    ).selectExpr(
        "check_name",
        "total",
        "violations",
        "status",
        "if(warnings = 0, 'PASS', 'WARNING') AS overall_status",
    )


def audit_geography_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses with multiple geography rows and the extra facts a naive join would add."""
    tables = read_source_tables(spark, data_dir)
    locations = get_first_batch_locations(tables).selectExpr(
        *ADDRESS_COLUMNS, "1L AS places", "0L AS facts"
    )
    line_counts = (
        tables["order_details"].select(*LINE_KEY).distinct().groupBy("order_id").count()
    )
    order_destinations = orders(tables, *DESTINATION_COLUMNS).join(
        line_counts, "order_id"
    )
    return (
        union_all(
            [
                locations,
                order_destinations.select(*DESTINATION_COLUMNS, "count").toDF(
                    *ADDRESS_COLUMNS, "facts"
                ),
            ]
        )
        .dropna(subset=ADDRESS_COLUMNS)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.sum("places").alias("places"), F.sum("facts").alias("facts"))
        .filter("places > 1")
        .withColumn("extra_facts", F.expr("facts * (places - 1)"))
    )
