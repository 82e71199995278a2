"""Hamming-distance similarity join on 64-bit fingerprints, by the generalised pigeonhole principle.

Split the bits into ``m`` parts and assign them thresholds of at least -1 that sum to
``distance - m + 1``. Any two fingerprints within the distance are then within the threshold of at
least one part (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). This holds for any
such thresholds, so each fingerprint uses those that minimise its estimated number of candidates.
The estimates only affect performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    runs,
    equals_previous,
    sum_count_vectors,
)
from martwright.llm.components import to_star_edges
from martwright.llm.frames import checkpoint_and_free_shuffle

FINGERPRINT_BITS = 64
# Candidate counts per part are estimated from exact histograms of chunks of at most this many bits.
_CHUNK_BITS = 11
# Each probe adds a shuffled row, which costs about as much as comparing this many candidates.
_PROBE_COST = 64
_MAX_BATCH_ROWS = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, parts: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as all pairs within range.

    ``fingerprints`` must be a materialised table with distinct values in a ``fingerprint`` column.
    Each value is indexed in one bucket per part and probes the buckets within its thresholds. A
    part should be about ``log2`` of the row count in bits, so use two ``parts`` for a few billion
    rows or more. Skewed buckets are split into tiles of about ``tile_size`` members by as many
    probes.
    """
    if not 2 <= parts <= FINGERPRINT_BITS or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError("parts must be 2 to 64, and max_distance 0 to 63")
    values = fingerprints.select("fingerprint")
    plan = _build_probe_plan(values, max_distance, parts)
    entries = values.mapInArrow(
        plan.entries, "bucket long, fingerprint long, is_probe boolean"
    )

    value = F.col("fingerprint")
    is_probe = F.col("is_probe")
    member = F.when(~is_probe, value)
    probe = F.when(is_probe, value)
    # Each matching pair is found in both directions, so a probe only needs smaller members.
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count(member) / tile_size).alias("rows"),
        F.ceil(F.count(probe) / tile_size).alias("columns"),
        (F.min(member) < F.max(probe)).alias("has_candidates"),
    )
    candidate_entries = entries.join(
        checkpoint_and_free_shuffle(grid_sizes.filter("has_candidates")), "bucket"
    )

    salt = F.pmod(
        F.xxhash64(value), F.when(is_probe, F.col("columns")).otherwise(F.col("rows"))
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(is_probe, F.col("rows")).otherwise(F.col("columns")) - 1
    )
    tile_row = F.when(is_probe, F.col("across")).otherwise(salt)
    tile_column = F.when(is_probe, salt).otherwise(F.col("across"))
    tiles = (
        candidate_entries.withColumn("across", F.explode(replica_ids))
        .groupBy(F.struct("bucket", tile_row, tile_column).alias("tile"))
        .agg(
            F.collect_list(member).alias("members"),
            F.collect_list(probe).alias("probes"),
        )
    )
    map_tiles = tiles.select("members", "probes").mapInArrow
    return map_tiles(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, parent long",
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, parts: int
) -> list[list[int]]:
    """Partition the bits into evenly sized groups of correlated bits, given co-occurrence counts.

    Grouping correlated bits confines their skew to one part, which probes can then avoid.
    """
    joint_probs = cooccurrence / max(total, 1)
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each query that guarantee no false negatives.

    ``costs[part, query, t + 1]`` is the cost of threshold ``t``, from -1 to the distance. Dynamic
    programming allocates a budget of ``distance + 1`` units across the parts, where threshold ``t``
    uses ``t + 1`` units.
    """
    num_parts, num_queries, width = costs.shape
    min_costs, allocations = costs[0], np.zeros(costs.shape, np.int64)
    allocations[0] = np.arange(width)
    for part in range(1, num_parts):
        options = [
            costs[part, :, : units + 1] + min_costs[:, units::-1]
            for units in range(width)
        ]
        allocations[part] = np.column_stack(
            [option.argmin(axis=1) for option in options]
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    thresholds = np.empty((num_parts, num_queries), np.int64)
    budget = np.full(num_queries, width - 1)
    for part in reversed(range(num_parts)):
        units = allocations[part, np.arange(num_queries), budget]
        thresholds[part], budget = units - 1, budget - units
    return thresholds


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each value and pack them into the low bits of an integer."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _chunk_bits(group: list[int]) -> list[list[int]]:
    return [
        group[start : start + _CHUNK_BITS]
        for start in range(0, len(group), _CHUNK_BITS)
    ]


class _ProbePlan:
    """Assigns fingerprints to buckets and generates their lowest-cost probes."""

    def __init__(
        self,
        groups: list[list[int]],
        histograms: np.ndarray,
        total: int,
        max_distance: int,
    ):
        self._groups = groups
        self._total = total
        self._distance = max_distance
        # Fraction of fingerprints at each exact distance, indexed by [chunk, value, distance].
        self._near = np.zeros((*histograms.shape, max_distance + 1), np.float32)
        self._near[:, :, 0] = histograms / max(total, 1)
        for bit in range(_CHUNK_BITS):
            self._near[:, :, 1:] += self._near[
                :, np.arange(1 << _CHUNK_BITS) ^ 1 << bit, :-1
            ]

    def _costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost per part and threshold, assuming independent chunks."""
        width = self._distance + 1
        chunk_pmfs = iter(self._near)
        costs = np.zeros((len(self._groups), len(values), width + 1))
        for part, group in enumerate(self._groups):
            pmf, *other_pmfs = (
                next(chunk_pmfs)[_extract_bits(values, chunk)]
                for chunk in _chunk_bits(group)
            )
            for other_pmf in other_pmfs:
                convolved = [
                    (pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1)
                    for d in range(width)
                ]
                pmf = np.column_stack(convolved)
            probe_counts = np.array([comb(len(group), d) for d in range(width)], float)
            costs[part, :, 1:] = np.cumsum(
                self._total * pmf + _PROBE_COST * probe_counts, axis=1
            )
        return costs

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make_batch(
            buckets: np.ndarray, values: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            columns = [buckets, values, np.full(len(values), is_probe)]
            return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

        for batch in batches:
            values = batch[0].to_numpy()
            thresholds = allocate_thresholds(self._costs(values))
            for part, group in enumerate(self._groups):
                buckets = _extract_bits(values, group) | part << FINGERPRINT_BITS // 2
                yield make_batch(buckets, values, False)
                for num_flips in range(thresholds[part].max(initial=-1) + 1):
                    bit_combinations = combinations(
                        [1 << position for position in range(len(group))], num_flips
                    )
                    masks = np.fromiter(map(sum, bit_combinations), np.int64)
                    query_indices = np.flatnonzero(thresholds[part] >= num_flips)
                    num_batches = len(query_indices) * len(masks) // _MAX_BATCH_ROWS + 1
                    for indices in np.array_split(query_indices, num_batches):
                        probe_buckets = (buckets[indices, None] ^ masks).ravel()
                        yield make_batch(
                            probe_buckets, np.repeat(values[indices], len(masks)), True
                        )


def _build_probe_plan(values: DataFrame, max_distance: int, parts: int) -> _ProbePlan:
    """Build the plan in two full scans: one to group the bits, one to compute their histograms."""

    def count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = (
                batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            ).astype(float)
            yield np.append(bits.T @ bits, len(bits)).astype(np.int64)

    *cooccurrence, total = sum_count_vectors(
        values, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    groups = group_correlated_bits(
        np.reshape(cooccurrence, (FINGERPRINT_BITS, FINGERPRINT_BITS)), total, parts
    )
    chunks = [chunk for group in groups for chunk in _chunk_bits(group)]
    num_bins = len(chunks) << _CHUNK_BITS

    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for index, chunk in enumerate(chunks):
                bin_ids = (
                    _extract_bits(batch[0].to_numpy(), chunk) | index << _CHUNK_BITS
                )
                yield np.bincount(bin_ids, minlength=num_bins)

    histograms = sum_count_vectors(values, compute_histograms, num_bins).reshape(
        len(chunks), -1
    )
    return _ProbePlan(groups, histograms, total, max_distance)


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes and members on all bits and yield a spanning forest of matches."""
    for batch in tiles:
        members, probes = (column.flatten().to_numpy() for column in batch.columns)
        n_members, n_probes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        starts = np.repeat(lengths_to_offsets(n_members)[:-1], n_probes)
        counts = np.repeat(n_members, n_probes)
        forests = [np.zeros((2, 0), np.int64)]
        for first, last in zip(
            *runs(equals_previous(lengths_to_offsets(counts)[:-1] // _MAX_BATCH_ROWS))
        ):
            probe_slice = slice(first, last + 1)
            queries = np.repeat(probes[probe_slice], counts[probe_slice])
            candidates = members[
                concat_ranges(starts[probe_slice], counts[probe_slice])
            ]
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            )
            is_match &= candidates < queries
            forests.append(
                np.stack(to_star_edges(queries[is_match], candidates[is_match]))
            )
        yield pa.record_batch(
            list(to_star_edges(*np.hstack(forests))), ["node", "parent"]
        )
