"""Streaming sinks that write to a store with exactly-once semantics.

Spark may replay a micro-batch after a failure. All of a batch's writes are therefore committed
atomically with its batch ID, and a batch whose ID is already committed is skipped. A stream's
checkpoint is kept inside its store, so the two stay in sync.

Late rows must never be dropped, so a watermark could never evict state. Streaming state is kept in
tables instead of Spark's state store. This also leaves adaptive query execution enabled, which
splits skewed keys within a micro-batch. The state tables are partitioned by key, and each
micro-batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.store import Store, TableVersion


def create_table_if_not_exists(
    store: Store, table: str, schema: str, partitioning: str | None = None
) -> None:
    """Create an empty table if it does not exist, so it can be read before any data arrives."""
    if not store.exists(table):
        store.publish(
            lambda tables: tables.update(
                {table: TableVersion(schema, (), partitioning)}
            )
        )


def add_to_log(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Append rows by rewriting the affected partitions, keeping one directory per partition.

    Returns the contents of the rewritten partitions.
    """
    return store.written(
        store.rewrite(table, lambda existing_df: existing_df.unionByName(rows), rows)
    )


def start_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    With an ``interval`` such as ``"1 minute"``, the query keeps running on a processing-time
    trigger. Without one, it processes all available data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.mark(f"streams/{name}") != batch_id:
            with store.together() as target:
                process_batch(target, batch_df)
                target.advance(f"streams/{name}", batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
