"""Helpers for inspecting the executed plans and shuffle sizes of DataFrames."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan, including each exchange's row count."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(*dfs: DataFrame) -> list[int]:
    """Execute the DataFrames and return the row count of each shuffle stage."""
    plans = "".join(map(executed_plan, dfs))
    return [
        int(float(n))
        for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plans)
    ]


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield written_dfs
