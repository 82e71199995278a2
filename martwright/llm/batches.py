"""Helpers for running vectorised Python over texts in Spark tasks with bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Intermediate arrays use tens of bytes per byte of text, so process texts in slices of this size.
SLICE_BYTES = 2 << 20


def to_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    _, offsets, data = array.buffers()
    stop = array.offset + len(array) + 1
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32, stop)[
        array.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(continues_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of items that continue a run."""
    run_starts = np.flatnonzero(~continues_run)
    return run_starts, np.append(run_starts, len(continues_run))[1:] - 1


def equals_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the items that equal the previous item in all ``columns``."""
    mask = np.zeros(len(columns[0]), bool)
    mask[1:] = np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    return mask


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``SLICE_BYTES`` of text. A longer text is never split."""
    _, offsets = to_buffers(texts)
    first_rows, last_rows = runs(equals_previous(offsets[:-1] // SLICE_BYTES))
    return map(slice, first_rows.tolist(), (last_rows + 1).tolist())


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``iter_text_slices`` to their ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF. It must return one value per input row."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimiser does not copy the call into later filters and projections.
    text_udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    arguments = [
        column.alias(f"argument_{i}") for i, column in enumerate((text, *extra_cols))
    ]
    return text_udf(F.struct(*arguments))


def sum_count_vectors(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the integer vectors of length ``size`` that ``count_fn`` yields across all partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(count_fn(batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            [nonzero_indices, partial_sum[nonzero_indices]], ["cell", "n"]
        )

    sparse_totals = (
        df.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals


def make_struct_array(**fields: Any) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WorkerSingleton:
    """An object built lazily, once per Python worker, from broadcast arguments of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        # Workers cache broadcast values across tasks, so an instance stored there is reused too.
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
