"""Track and stage delta file deliveries. A delivery is the set of new files found by one run.

Each delivery becomes one batch, so keys conflict only within a delivery, and later deliveries
correct earlier ones. The delivery log survives a full load, after which its batches are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import local_time
from martwright.operators.rows import union_all
from martwright.plans.incremental.batches import between, has_pending_batches
from martwright.plans.incremental.replay import RECEIVED_TABLES
from martwright.plans.ingest.staging import load_delta_batch
from martwright.runtime import ParallelTasks, run_in_parallel, materialize
from martwright.sources.schemas import DELTA_BATCH_ENTITIES
from martwright.sources.store import Store

DELIVERIES = "landing/deliveries"
REFUSED_FILES = "quarantine/delivered_files"
REJECTED_RECORDS = "quarantine/delivered_records"
# These store only a watermark: the currently staged delivery and the last merged delivery.
STAGING_PREFIX = "staging/delivery"
MERGED_PREFIX = "history/delivery"


def delta_files(files: DataFrame) -> DataFrame:
    """Return the files whose name matches a delta entity's file name."""
    return files.filter(
        F.col("file_name").isin([e.file_name for e in DELTA_BATCH_ENTITIES.values()])
    )


def register_new_files(store: Store, files: DataFrame) -> None:
    """Register previously unseen delta files as the next delivery.

    The batch time is the latest file arrival time, but always later than the previous delivery's.
    """
    new_files = delta_files(files).select("file_id", "file_name", "received_at")
    delivery_number = 1
    if store.exists(DELIVERIES):
        registered_files = store.read(DELIVERIES)
        new_files = new_files.join(registered_files, "file_id", "left_anti")
        delivery_number += registered_files.agg(F.max("delivery")).first()[0]
    min_batch_time = local_time(store.mark(DELIVERIES)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    batch_time = F.greatest(F.max("received_at"), min_batch_time).cast("string")
    file_count, loaded_at = new_files.agg(F.count("*"), batch_time).first()
    if file_count:
        entries = new_files.withColumns(
            {"delivery": F.lit(delivery_number), "loaded_at": local_time(loaded_at)}
        )
        store.append(DELIVERIES, entries, loaded_at)


def list_deliveries(store: Store) -> DataFrame:
    """Return each ``delivery`` with its batch time."""
    return store.read(DELIVERIES).select("delivery", "loaded_at").distinct()


def get_unmerged_batch_times(store: Store) -> list[str]:
    """Return the batch times of deliveries not yet merged into the star schema, oldest first."""
    if not has_pending_batches(store, MERGED_PREFIX, store.mark(DELIVERIES)):
        return []
    pending_deliveries = between(list_deliveries(store), store.mark(MERGED_PREFIX))
    return sorted(
        batch_time
        for (batch_time,) in pending_deliveries.selectExpr(
            "string(loaded_at)"
        ).collect()
    )


def stage(store: Store, files: DataFrame, loaded_at: str) -> None:
    """Stage a delivery and archive its rejects so the next delivery does not overwrite them."""
    if store.mark(STAGING_PREFIX) == loaded_at:
        return
    batch_time = local_time(loaded_at)
    delivery_files = store.read(DELIVERIES).filter(F.col("loaded_at") == batch_time)
    if missing_file := delivery_files.join(
        files.select("file_id"), "file_id", "left_anti"
    ).first():
        raise FileNotFoundError(
            f"{missing_file.file_name} of delivery {missing_file.delivery} is gone."
        )
    load_delta_batch(store, files.join(delivery_files, "file_id", "left_semi"))

    rejected_records = union_all(
        store.read(f"quarantine/{name}_records").withColumn("entity", F.lit(name))
        for name in DELTA_BATCH_ENTITIES
    )
    rejects_by_table = {
        REFUSED_FILES: store.read("quarantine/delta_files"),
        REJECTED_RECORDS: rejected_records,
    }
    with ParallelTasks(store.spark) as tasks:
        for table, df in rejects_by_table.items():
            if has_pending_batches(store, table, loaded_at):
                tasks.submit(
                    store.append,
                    table,
                    df.withColumn("loaded_at", batch_time),
                    loaded_at,
                )
    store.advance(STAGING_PREFIX, loaded_at)


def read_staged_batch(store: Store, loaded_at: str) -> dict[str, DataFrame]:
    """Read the staged delta tables, adding the row IDs and batch time that the merge expects."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    batch_time = local_time(loaded_at).alias("loaded_at")

    def read_with_metadata(name: str) -> DataFrame:
        df = store.read(f"staging/{name}").select(row_id, batch_time, "*")
        # If an interrupted merge already stored these rows, do not resend them with different IDs.
        return (
            materialize(df)
            if has_pending_batches(store, RECEIVED_TABLES[name], loaded_at)
            else df.limit(0)
        )

    return run_in_parallel(store.spark, DELTA_BATCH_ENTITIES, read_with_metadata)
