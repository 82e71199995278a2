"""Continuous ingestion of order-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import line_amount, sum_or_zero
from martwright.operators.rows import union_all
from martwright.runtime import run_in_parallel
from martwright.sources import csv_files
from martwright.sources.schemas import ORDER_DETAILS
from martwright.sources.store import Store
from martwright.sources.tables import read_source_stream
from martwright.streaming.sinks import create_table_if_not_exists, start_stream

STAGED_LINES = "staging/streamed_order_details"
REJECTS = "quarantine/streamed_order_details"
FILE_LOG = "landing/streamed_files"

_FILE_LOG_SCHEMA = (
    "file_id bigint, refused boolean, accepted bigint, rejected bigint, amount double"
)
_VALID_RECORD_CONDITION = "record_no IS NOT NULL AND reason IS NULL"


def _parse_files(files: DataFrame) -> DataFrame:
    """Return one row per file and one per typed record. Only rejected records retain raw text."""
    file_headers_df = csv_files.parse_file_headers(files, [ORDER_DETAILS])
    records_df = csv_files.cast_and_validate_records(
        csv_files.file_records(file_headers_df), ORDER_DETAILS
    )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("record")).alias("record")
    return union_all(
        [
            records_df.select(
                "file_id", "record_no", *ORDER_DETAILS.columns, "reason", rejected_text
            ),
            file_headers_df.selectExpr("file_id", "refusal AS reason"),
        ]
    )


def _build_file_log(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_id").agg(
        F.expr("bool_or(record_no IS NULL AND reason IS NOT NULL) AS refused"),
        F.expr(f"count_if({_VALID_RECORD_CONDITION}) AS accepted"),
        F.expr("count(record_no, reason) AS rejected"),
        sum_or_zero(F.when(F.expr(_VALID_RECORD_CONDITION), line_amount()))
        .cast("double")
        .alias("amount"),
    )


def ingest_order_lines(
    store: Store, files: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid records from incoming order-line files to staging and quarantine the rest."""

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        parsed_df = _parse_files(batch_df).persist()
        outputs = {
            STAGED_LINES: parsed_df.filter(_VALID_RECORD_CONDITION).drop(
                "reason", "record"
            ),
            REJECTS: parsed_df.filter("reason IS NOT NULL").drop(
                *ORDER_DETAILS.columns
            ),
            FILE_LOG: _build_file_log(parsed_df),
        }
        try:
            run_in_parallel(
                store.spark, outputs, lambda table: target.append(table, outputs[table])
            )
        finally:
            parsed_df.unpersist()

    create_table_if_not_exists(store, FILE_LOG, _FILE_LOG_SCHEMA)
    order_line_files_df = files.filter(F.col("file_name") == ORDER_DETAILS.file_name)
    return start_stream(
        store, "order_line_files", order_line_files_df, process_batch, interval
    )


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order-line files and return each one's rejection flag, record counts and amount."""
    store = Store.fresh(spark, "stream-landing")
    ingest_order_lines(
        store, read_source_stream(spark, data_dir, "landing_files")
    ).awaitTermination()
    return store.read(FILE_LOG)
