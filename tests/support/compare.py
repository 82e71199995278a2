"""Order-independent assertions for query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _sort_key(row: Sequence, float_mask: Sequence[bool]) -> tuple:
    def to_canonical_repr(value):
        return repr(value.normalize() + 0 if isinstance(value, Decimal) else value)

    exact_keys = [
        to_canonical_repr(value)
        for value, is_float in zip(row, float_mask)
        if not is_float
    ]
    float_keys = [
        (value is None, value or 0)
        for value, is_float in zip(row, float_mask)
        if is_float
    ]
    return exact_keys, float_keys


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same multiset of rows, with a tolerance for doubles."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    float_mask = [
        any(isinstance(value, float) for value in column)
        for column in zip(*actual_rows)
    ]
    actual_rows.sort(key=lambda row: _sort_key(row, float_mask))
    expected_rows.sort(key=lambda row: _sort_key(row, float_mask))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert not extra and not missing, f"extra: {extra[:3]}, lacking: {missing[:3]}"


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ignore: Sequence[str] = ()
) -> None:
    """Assert that `df` has the same columns and rows as the SQL result, excluding ignored columns."""
    expected = run_sql(data_dir, sql)
    columns = [name for name in df.columns if name not in ignore]
    if expected:
        assert set(expected[0]) - set(ignore) == set(columns)
    assert_rows_equal(
        df.select(*columns), ([row[name] for name in columns] for row in expected)
    )
