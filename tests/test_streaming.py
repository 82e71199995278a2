"""Streaming jobs match the batch result regardless of micro-batch boundaries, row order or crashes."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.operators.rows import cast_to_double
from martwright.sources.schemas import ORDER_DETAILS
from martwright.sources.store import Store, hash_partitioning, range_partitioning
from martwright.sources.tables import read_source_stream, read_source_tables
from martwright.statements import load_statement
from martwright.streaming import aggregates, corrections, customers, landing, late_lines
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.csv_model import ingest_files
from tests.support.datasets import create_arrow_table, read_table
from tests.support.sessions import CrashingStore


class Job(NamedTuple):
    sources: list[str]
    start: Callable
    last_table: str
    result: Callable


JOBS = {
    "stream_scd2_customers": Job(
        ["customers_delta"],
        customers.maintain_customer_history,
        customers.VERSIONS,
        lambda store: store.read(customers.VERSIONS).drop("loaded_at"),
    ),
    "stream_fact_corrections": Job(
        ["order_details_delta"],
        corrections.apply_corrections,
        corrections.FACTS,
        corrections.corrected_facts,
    ),
    "stream_match_late_lines": Job(
        ["order_details_delta", "order_headers_delta"],
        lambda store, _, *streams, **kwargs: late_lines.match_lines_to_headers(
            store, *streams, **kwargs
        ),
        late_lines.MATCHES,
        lambda store: store.read(late_lines.MATCHES),
    ),
    "stream_monthly_sales": Job(
        ["order_details"],
        aggregates.maintain_monthly_sales,
        aggregates.MONTHLY_SALES,
        lambda store: cast_to_double(
            store.read(aggregates.MONTHLY_SALES), "total_sales"
        ),
    ),
    "stream_quality_monitor": Job(
        ["order_headers_delta"],
        aggregates.monitor_order_quality,
        aggregates.DAILY_QUALITY,
        lambda store: store.read(aggregates.DAILY_QUALITY),
    ),
}


def run_job_with_crash(job, store, data_dir, input_dir):
    """Stream the shuffled rows in three batches, crashing the second just before its final commit."""
    spark = store.spark
    rows_by_source = {name: read_table(data_dir, name) for name in job.sources}
    for name in job.sources:
        random.Random(7).shuffle(rows_by_source[name])
        (input_dir / f"{name}.parquet").mkdir()

    def ingest_batch(batch_index, target_store):
        for name in job.sources:
            path = input_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            pq.write_table(
                create_arrow_table(name, rows_by_source[name][batch_index::3]), path
            )
        streams = [
            read_source_stream(spark, str(input_dir), name, 1) for name in job.sources
        ]
        job.start(
            target_store, read_source_tables(spark, data_dir), *streams
        ).awaitTermination()

    ingest_batch(0, store)
    with pytest.raises(StreamingQueryException, match="Crash"):
        ingest_batch(1, CrashingStore(store, job.last_table))
    ingest_batch(2, store)


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_rows_and_recovers_from_crash(
    store, odd_dir, tmp_path, name
):
    run_job_with_crash(JOBS[name], store, odd_dir, tmp_path)
    assert_matches_sql(JOBS[name].result(store), odd_dir, load_statement(name))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_quality_monitor"]
)
def test_small_micro_batch_reads_only_one_history_partition(
    spark, store, odd_dir, tmp_path, monkeypatch, name
):
    job, folders_read = JOBS[name], []
    is_customer_job = name == "stream_scd2_customers"
    partitioning = (
        hash_partitioning("customer_id", 5)
        if is_customer_job
        else range_partitioning("order_id", 7, 5)
    )

    def ingest_batch(row_slice: slice):
        for source in job.sources:
            rows = read_table(odd_dir, source)
            rows = (
                rows[row_slice]
                if source == job.sources[0]
                else [] if row_slice.stop == 1 else rows
            )
            (tmp_path / f"{source}.parquet").mkdir(exist_ok=True)
            path = tmp_path / f"{source}.parquet" / f"{row_slice.start}.parquet"
            pq.write_table(create_arrow_table(source, rows), path)
        streams = [
            read_source_stream(spark, str(tmp_path), source) for source in job.sources
        ]
        tables = read_source_tables(spark, odd_dir)
        job.start(store, tables, *streams, partitioning=partitioning).awaitTermination()

    def spy_on_read(self, version, original_read=Store.written):
        folders_read.extend(version.folders)
        return original_read(self, version)

    ingest_batch(slice(1, None))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "written", spy_on_read)
        ingest_batch(slice(0, 1))
    assert (
        len({folder.rpartition("=")[2] for folder in folders_read if "=" in folder})
        == 1
    )
    assert_matches_sql(job.result(store), odd_dir, load_statement(name))


def test_each_landing_file_is_staged_exactly_once(store, odd_dir, tmp_path):
    def start_ingestion(target_store, _, files_df):
        return landing.ingest_order_lines(target_store, files_df)

    job = Job(["landing_files"], start_ingestion, landing.FILE_LOG, None)
    run_job_with_crash(job, store, odd_dir, tmp_path)
    expected = ingest_files(read_table(odd_dir, "landing_files"), ORDER_DETAILS)
    valid_records = [
        record for record in expected.records if record.reason in (None, "key_conflict")
    ]
    staged_df = store.read(landing.STAGED_LINES).select(*ORDER_DETAILS.columns)
    assert_rows_equal(staged_df, [record.values.values() for record in valid_records])
    rejected_count = len(expected.records) - len(valid_records) + len(expected.refused)
    assert store.read(landing.REJECTS).count() == rejected_count
    assert_rows_equal(
        store.read(landing.FILE_LOG).select("file_id"), zip(expected.encodings)
    )
