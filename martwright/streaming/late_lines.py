"""Join streamed order lines to headers that may arrive in a different batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import seconds_between
from martwright.operators.as_of import with_nearest_events
from martwright.operators.rows import distinct_keys, get_latest_records, union_all
from martwright.plans.sales import ORDER_PARTITIONING
from martwright.runtime import run_in_parallel, materialize
from martwright.sources.store import Store
from martwright.sources.tables import read_source_stream
from martwright.streaming.sinks import (
    add_to_log,
    create_table_if_not_exists,
    start_stream,
)

MATCHES = "live/line_headers"
LINES = "live/arrived_lines"
HEADERS = "live/arrived_headers"
MAX_GAP_HOURS = 240

_MATCH_SCHEMA = (
    "row_id bigint, order_id bigint, product_id bigint, header_row_id bigint, "
    "customer_id string, order_date date, timing string"
)
_LOGGED_COLUMNS = {
    LINES: ("row_id", "loaded_at", "order_id", "product_id"),
    HEADERS: ("row_id", "loaded_at", "order_id", "customer_id", "order_date"),
}


def _deduplicate_headers_per_batch(headers: DataFrame) -> DataFrame:
    return get_latest_records(
        headers.dropna(subset="order_id"), ["order_id", "loaded_at"], ["row_id"]
    )


def join_nearest_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its order's nearest header by load time, within ``MAX_GAP_HOURS``.

    Ties go to the earlier batch, and within a batch to the greatest ``row_id``.
    """
    max_gap_seconds = F.lit(MAX_GAP_HOURS * 3600)
    gap_before = seconds_between("before.loaded_at", "loaded_at")
    gap_after = seconds_between("loaded_at", "after.loaded_at")
    nearest_header = F.coalesce(
        F.when(gap_before <= F.least(gap_after, max_gap_seconds), F.col("before")),
        F.when(gap_after <= max_gap_seconds, F.col("after")),
    )
    timing = (
        F.when(F.col("header").isNull(), "unmatched")
        .when(F.expr("header.loaded_at < loaded_at"), "header_earlier")
        .when(F.expr("header.loaded_at > loaded_at"), "header_later")
        .otherwise("same_batch")
    )
    candidates_df = with_nearest_events(
        lines, _deduplicate_headers_per_batch(headers), "order_id", "loaded_at"
    )
    matched_df = candidates_df.withColumn("header", nearest_header)
    return matched_df.select(
        "row_id",
        "order_id",
        "product_id",
        F.col("header.row_id").alias("header_row_id"),
        "header.customer_id",
        "header.order_date",
        timing.alias("timing"),
    )


def match_lines_to_headers(
    store: Store,
    lines: DataFrame,
    headers: DataFrame,
    interval: str | None = None,
    partitioning: str = ORDER_PARTITIONING,
) -> StreamingQuery:
    """Incrementally match each streamed line to the nearest header received so far.

    A stream-stream outer join requires a watermark, which drops late rows, and cannot retract a
    match when a closer header arrives. Instead, both streams are logged, and each micro-batch
    recomputes the matches for only the affected orders.
    """
    streams = {
        LINES: lines.select(*_LOGGED_COLUMNS[LINES]),
        HEADERS: headers.select(*_LOGGED_COLUMNS[HEADERS]),
    }

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        batch_dfs = {
            table: batch_df.filter(F.col("log") == table).select(
                *_LOGGED_COLUMNS[table]
            )
            for table in _LOGGED_COLUMNS
        }
        batch_dfs[HEADERS] = _deduplicate_headers_per_batch(batch_dfs[HEADERS])
        affected_keys_df = distinct_keys(batch_df, "order_id")

        def append_and_read_affected(table: str) -> DataFrame:
            add_to_log(target, table, batch_dfs[table])
            return target.read(table, near=batch_df).join(
                affected_keys_df, "order_id", "left_semi"
            )

        affected_dfs = run_in_parallel(store.spark, batch_dfs, append_and_read_affected)
        lines_to_match_df = affected_dfs[LINES].unionByName(
            batch_dfs[LINES].filter("order_id IS NULL")
        )
        matches_df = materialize(
            join_nearest_headers(lines_to_match_df, affected_dfs[HEADERS])
        )
        target.upsert(MATCHES, matches_df, ["row_id"])

    create_table_if_not_exists(store, MATCHES, _MATCH_SCHEMA, partitioning)
    for table, df in streams.items():
        create_table_if_not_exists(store, table, df.schema.toDDL(), partitioning)
    combined_df = union_all(
        df.withColumn("log", F.lit(table)) for table, df in streams.items()
    )
    return start_stream(store, "late_lines", combined_df, process_batch, interval)


def stream_match_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delta line with its nearest header, including sales a same-batch merge drops."""
    store = Store.fresh(spark, "stream-late-lines")
    lines = read_source_stream(spark, data_dir, "order_details_delta")
    headers = read_source_stream(spark, data_dir, "order_headers_delta")
    match_lines_to_headers(store, lines, headers).awaitTermination()
    return store.read(MATCHES)
