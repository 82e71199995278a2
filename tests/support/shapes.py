"""The output schemas that consumers of each query rely on, loaded from ``result_columns.txt``."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_RESULT_COLUMNS_TEXT = (
    Path(__file__).with_name("result_columns.txt").read_text().replace("\n    ", " ")
)
EXPECTED_COLUMNS = dict(
    entry.split(": ") for entry in _RESULT_COLUMNS_TEXT.splitlines()
)


def run_query_and_check_columns(
    query: Callable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the query, assert its column names, types and order, and return the result."""
    result_df = query(spark, data_dir)
    actual_schema = ", ".join(map(" ".join, result_df.dtypes))
    assert actual_schema == EXPECTED_COLUMNS[query.__name__], actual_schema
    return result_df
