"""Maintain the SCD Type 2 customer history from a stream of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.sales import (
    CUSTOMER_PARTITIONING,
    CUSTOMER_HISTORY,
    standardize_country_names,
)
from martwright.plans.star.dimensions import build_initial_customer_versions
from martwright.runtime import materialize
from martwright.sources.store import Store, cluster_by_partition
from martwright.sources.tables import Tables, read_source_stream, read_source_tables
from martwright.streaming.sinks import (
    add_to_log,
    create_table_if_not_exists,
    start_stream,
)

VERSIONS = "live/customer_versions"
UPDATE_LOG = "live/customer_updates"


def maintain_customer_history(
    store: Store,
    tables: Tables,
    updates: DataFrame,
    interval: str | None = None,
    partitioning: str = CUSTOMER_PARTITIONING,
) -> StreamingQuery:
    """Maintain the SCD Type 2 customer history, handling out-of-order updates.

    A late row can turn a no-op update into a real change, so every update is logged. Each
    micro-batch then rebuilds the history of only the affected customers.
    """

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        deduped_df = materialize(
            CUSTOMER_HISTORY.batch_winners(standardize_country_names(batch_df))
        )
        create_table_if_not_exists(
            target, UPDATE_LOG, deduped_df.schema.toDDL(), partitioning
        )
        affected_keys_df = deduped_df.select("customer_id").distinct()
        initial_df = target.read(VERSIONS, near=deduped_df).filter("loaded_at IS NULL")
        update_log_df = add_to_log(target, UPDATE_LOG, deduped_df)
        affected_dfs = (
            df.join(affected_keys_df, "customer_id", "left_semi")
            for df in (initial_df, update_log_df)
        )
        history_df = CUSTOMER_HISTORY.extend(*affected_dfs).drop("is_new")
        target.upsert(VERSIONS, materialize(history_df), ["customer_id"])

    if not store.exists(VERSIONS):
        versions_df = cluster_by_partition(
            build_initial_customer_versions(tables), partitioning
        )
        store.replace(VERSIONS, versions_df, partitioning=partitioning)
    return start_stream(store, "customer_history", updates, process_batch, interval)


def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer deltas and return all customer versions."""
    store = Store.fresh(spark, "stream-customers")
    updates = read_source_stream(spark, data_dir, "customers_delta")
    maintain_customer_history(
        store, read_source_tables(spark, data_dir), updates
    ).awaitTermination()
    return store.read(VERSIONS).drop("loaded_at")
