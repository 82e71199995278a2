"""Incrementally maintained additive aggregates. Late rows count toward the group they belong to."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import line_amount
from martwright.functions.text import is_blank
from martwright.operators.integrity import is_rejected, validate_foreign_keys
from martwright.operators.rows import cast_to_double, distinct_keys
from martwright.operators.upsert import merge_additive_totals
from martwright.plans.products.monthly import GRAIN_COLUMNS, join_grain_columns
from martwright.plans.sales import (
    ORDER_PARTITIONING,
    LINE_KEY,
    UNIQUE_KEY_PARENT_TABLES,
    get_foreign_keys,
)
from martwright.runtime import ParallelTasks, materialize, attach_observation
from martwright.sources.schemas import ORDER_DETAILS
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_stream, read_source_tables
from martwright.streaming.sinks import (
    add_to_log,
    create_table_if_not_exists,
    start_stream,
)

MONTHLY_SALES = "live/monthly_sales"
COUNTED_LINES = "live/counted_lines"
DAILY_QUALITY = "mart/daily_order_quality"

MISSING_POSTAL_CODES_FAIL_PCT = 10

_MONTHLY_SCHEMA = (
    "year int, month int, category_name string, country string, "
    "line_count bigint, total_sales decimal(38,6)"
)
_DAILY_SCHEMA = (
    "load_day date, total bigint, missing_postal_codes bigint, early_shipments bigint, "
    "broken_references bigint, status string"
)


def maintain_monthly_sales(
    store: Store,
    tables: Tables,
    lines: DataFrame,
    interval: str | None = None,
    partitioning: str = ORDER_PARTITIONING,
) -> StreamingQuery:
    """Incrementally update monthly sales by category and country, deduplicating redelivered lines.

    Each micro-batch reads only the matching partitions of previously counted lines, and only the
    order headers in its order ID range.
    """

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        deduped_df = batch_df.distinct()
        seen_keys_df = target.read(COUNTED_LINES, near=batch_df).join(
            deduped_df, LINE_KEY, "left_semi"
        )
        unseen_df = deduped_df.join(seen_keys_df, LINE_KEY, "left_anti")
        observed_df, id_bounds = attach_observation(
            unseen_df, low=F.min("order_id"), high=F.max("order_id")
        )
        new_lines_df = materialize(observed_df)
        in_id_range = F.col("order_id").between(
            id_bounds.get["low"], id_bounds.get["high"]
        )
        pruned_headers_df = tables["order_headers"].filter(in_id_range)
        matched_headers_df = pruned_headers_df.join(
            distinct_keys(new_lines_df, "order_id"), "order_id", "left_semi"
        )
        increments_df = (
            join_grain_columns(
                new_lines_df, ChainMap({"order_headers": matched_headers_df}, tables)
            )
            .groupBy(*GRAIN_COLUMNS)
            .agg(
                F.count("*").alias("line_count"),
                F.sum(line_amount()).alias("total_sales"),
            )
        )
        with ParallelTasks(store.spark) as tasks:
            tasks.submit(
                add_to_log, target, COUNTED_LINES, new_lines_df.select(*LINE_KEY)
            )
            target.rewrite(
                MONTHLY_SALES,
                lambda totals_df: merge_additive_totals(
                    totals_df, increments_df, GRAIN_COLUMNS
                ),
            )

    create_table_if_not_exists(store, MONTHLY_SALES, _MONTHLY_SCHEMA)
    create_table_if_not_exists(
        store, COUNTED_LINES, "order_id bigint, product_id bigint", partitioning
    )
    projected_df = lines.select(*ORDER_DETAILS.columns)
    return start_stream(store, "monthly_sales", projected_df, process_batch, interval)


def monitor_order_quality(
    store: Store, tables: Tables, headers: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of order quality violations and a status per load day in the quality mart."""
    foreign_keys = [
        key for key in get_foreign_keys("order_headers") if key.parent != "customers"
    ]
    too_many_missing = (
        f"100 * missing_postal_codes >= {MISSING_POSTAL_CODES_FAIL_PCT} * total"
    )
    status = (
        F.when(
            F.expr(f"early_shipments + broken_references > 0 OR {too_many_missing}"),
            "FAIL",
        )
        .when(F.col("missing_postal_codes") > 0, "WARNING")
        .otherwise("PASS")
    )

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        increments_df = (
            validate_foreign_keys(
                batch_df, foreign_keys, tables, UNIQUE_KEY_PARENT_TABLES
            )
            .groupBy("load_day")
            .agg(
                F.count("*").alias("total"),
                F.count_if("lacks_code").alias("missing_postal_codes"),
                F.count_if("is_early").alias("early_shipments"),
                F.count_if(is_rejected()).alias("broken_references"),
            )
        )
        daily_totals_df = merge_additive_totals(
            target.read(DAILY_QUALITY), increments_df, ["load_day"]
        )
        target.replace(DAILY_QUALITY, daily_totals_df.withColumn("status", status))

    create_table_if_not_exists(store, DAILY_QUALITY, _DAILY_SCHEMA)
    flags_df = headers.select(
        F.col("loaded_at").cast("date").alias("load_day"),
        is_blank("ship_postal_code").alias("lacks_code"),
        F.expr("shipped_date < order_date AS is_early"),
        *(key.column for key in foreign_keys),
    )
    return start_stream(store, "order_quality", flags_df, process_batch, interval)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return monthly sales by category and country."""
    store = Store.fresh(spark, "stream-monthly-sales")
    lines = read_source_stream(spark, data_dir, "order_details")
    maintain_monthly_sales(
        store, read_source_tables(spark, data_dir), lines
    ).awaitTermination()
    return cast_to_double(store.read(MONTHLY_SALES), "total_sales")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delta orders and return data quality metrics per load day.

    The metrics count missing postal codes, early shipments and foreign key violations.
    """
    store = Store.fresh(spark, "stream-quality")
    headers = read_source_stream(spark, data_dir, "order_headers_delta")
    monitor_order_quality(
        store, read_source_tables(spark, data_dir), headers
    ).awaitTermination()
    return store.read(DAILY_QUALITY)
