"""Tokenisation of text batches into flat arrays, and exact matching of sliding word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

from martwright.llm.batches import (
    from_buffers,
    lengths_to_offsets,
    concat_ranges,
    to_buffers,
    equals_previous,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``, which must run from 0 to ``len(values)``."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


class Words:
    """A batch of whitespace-tokenised texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and contains
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_buffers(texts)
        self.in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their IDs and the vocabulary."""
        return number(
            from_buffers(
                self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
            )
        )


def number(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning indices and distinct values in first-seen order."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each value in a binary array."""
    return np.fromiter(
        map(xxh64_intdigest, words.to_numpy(False)), np.uint64, len(words)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash ``values[start:start + width]`` for each start. Expects well-mixed 64-bit values."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), _HASH_BASE_INVERSE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every window that fits within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def find_duplicate_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that occur more than once, returning their ascending indices into ``starts``
    and a group ID shared by equal windows.

    Sorting by hash filters out unique windows. The remaining candidates are compared word by word,
    so hash collisions cannot cause false positives.
    """
    hashes = rolling_hashes(mix64(ids), starts, width)
    order = np.argsort(hashes)
    is_repeat = equals_previous(hashes[order])
    candidates = np.sort(order[is_repeat | np.roll(is_repeat, -1)])
    if not len(candidates):
        return candidates, candidates
    windows = sliding_window_view(ids, width)[starts[candidates]]
    buffers = [None, pa.py_buffer(windows.reshape(-1))]
    group_ids, _ = number(
        pa.Array.from_buffers(pa.binary(windows[0].nbytes), len(windows), buffers)
    )
    is_duplicate = np.bincount(group_ids)[group_ids] > 1
    return candidates[is_duplicate], group_ids[is_duplicate]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
