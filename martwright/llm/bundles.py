"""Serialize small records for shuffling: one binary bundle per input slice and target shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martwright.llm.batches import runs, equals_previous


def serialize_by_shard(
    records: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct shard ids and each shard's records serialized as one binary value.

    Values are byte-transposed (every record's first byte, then every second byte, and so on), which
    compresses far better in the shuffle than a record-by-record layout.
    """
    order = np.argsort(shards, kind="stable")
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    first_rows, last_rows = runs(equals_previous(shards[order]))
    bundles = [
        record_bytes[first : last + 1].T.tobytes()
        for first, last in zip(first_rows, last_rows)
    ]
    return shards[order[first_rows]].astype(np.int64), pa.array(bundles, pa.binary())


def deserialize_records(bundles: pa.ChunkedArray, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize bundles from ``serialize_by_shard`` into a single array of records."""
    buffers = [np.frombuffer(bundle.as_buffer(), np.uint8) for bundle in bundles]
    record_bytes = [
        buffer.reshape(record_dtype.itemsize, -1).T.ravel() for buffer in buffers
    ]
    return np.concatenate([np.zeros(0, np.uint8), *record_bytes]).view(record_dtype)
