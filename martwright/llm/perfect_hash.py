"""Minimal perfect hashing of byte strings, using hash and displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

from martwright.llm.words import mix64


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))


def _displaced_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes ^ mix64(seeds)) % np.uint64(size)).astype(np.int64)


def build_displacements(keys: Sequence[bytes]) -> np.ndarray:
    """Build the table ``lookup_slots`` uses to map ``n`` distinct keys one to one to ``0 .. n - 1``.

    Keys are hashed into ``n`` buckets. Largest first, each bucket is assigned the first seed that
    maps all its keys to free slots. A single-key bucket stores a remaining free slot directly,
    encoded as ``~slot``.
    """
    hashes, size = _hash_keys(keys), len(keys)
    if not size or len(np.unique(hashes)) < size:
        raise ValueError("keys must be distinct, and there must be at least one")
    buckets = (hashes % np.uint64(size)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets, minlength=size)[buckets[order]]
    table = np.zeros(size, np.int64)
    occupied = np.zeros(size, bool)

    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = order[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        seed = 0
        while len(pending):
            seed += 1
            candidate_slots = _displaced_slots(hashes[pending], np.array([seed]), size)
            is_first = np.zeros(candidate_slots.size, bool)
            is_first[np.unique(candidate_slots, return_index=True)[1]] = True
            collision_free = (
                is_first.reshape(candidate_slots.shape) & ~occupied[candidate_slots]
            ).all(axis=1)
            table[buckets[pending[collision_free, 0]]] = seed
            occupied[candidate_slots[collision_free]] = True
            pending = pending[~collision_free]
    table[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return table


def lookup_slots(table: np.ndarray, keys: Sequence[bytes]) -> np.ndarray:
    """Return each key's slot. A key outside the original key set maps to another key's slot."""
    hashes = _hash_keys(keys)
    entries = table[hashes % np.uint64(len(table))]
    return np.where(
        entries < 0, ~entries, _displaced_slots(hashes, entries, len(table))
    )
