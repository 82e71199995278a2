"""Sequence packing for tokenised documents, with little padding and no unnecessary truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The chunks are bin-packed by best-fit decreasing in groups of bounded size. Nearly
full bins are final; the rest become the items of the next round, which uses fewer groups, as in a
tree reduction.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    WorkerSingleton,
    from_buffers,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    to_buffers,
)
from martwright.llm.frames import unique_column_name, sanitize_text, with_struct_fields
from martwright.llm.tokenizing import (
    CachedWordEncoder,
    library_encoder,
    pack_token_ids,
    read_tokenizer,
)
from martwright.runtime import materialize

_ID_BYTES = 4
_PLACEMENT_SCHEMA = "item long, bin long, offset long, fill long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    by_word: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split it into chunks of up to ``capacity`` tokens.

    Returns one row per chunk with ``piece`` (zero-based index), ``start``, ``length`` and ``ids``,
    packed as little-endian unsigned 32-bit integers. A null or empty text yields one chunk holding
    only ``end_id``. Every row is treated as a separate document, including duplicates.

    ``by_word`` is several times faster, and is correct for the tokenizers described in
    ``CachedWordEncoder``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def build_encoder(library: str, model: bytes) -> Callable[[pa.Array], pa.Array]:
        encode = library_encoder(library, model)
        if by_word:
            return CachedWordEncoder(encode).encode
        return lambda texts: pa.array(
            pack_token_ids(encode(texts.to_pylist())), pa.binary()
        )

    encoder = WorkerSingleton(
        docs.sparkSession, build_encoder, *read_tokenizer(tokenizer_path)
    )

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        data, offsets = to_buffers(encoder.get()(texts))
        ids = np.insert(data.view("<u4"), offsets[1:] // _ID_BYTES, end_id)
        bounds = offsets // _ID_BYTES + np.arange(len(offsets))
        chunk_counts = -(-np.diff(bounds) // capacity)
        starts = (
            np.repeat(bounds[:-1], chunk_counts)
            + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        )
        chunks = from_buffers(
            ids.view(np.uint8), np.append(starts, len(ids)) * _ID_BYTES
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(chunk_counts).astype(np.int32), chunks
        )

    chunks_col, index_col, ids_col = (
        unique_column_name(docs, base_name) for base_name in ("pieces", "piece", "ids")
    )
    encoded = docs.withColumn(
        chunks_col,
        apply_text_udf(encode_and_chunk, "array<binary>", sanitize_text(text_col)),
    )
    output_columns = {
        "piece": F.col(index_col),
        "start": F.col(index_col).cast("long") * capacity,
        "length": (F.length(ids_col) / _ID_BYTES).cast("long"),
        "ids": F.col(ids_col),
    }
    exploded = encoded.select("*", F.posexplode(chunks_col).alias(index_col, ids_col))
    return exploded.withColumns(output_columns).drop(chunks_col, index_col, ids_col)


def pack(
    items: DataFrame,
    capacity: int,
    *,
    length_col: str = "length",
    group_size: int = 50_000,
    full_share: float = 0.99,
) -> DataFrame:
    """Pack rows into sequences of at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Rows in a sequence are contiguous from offset 0. Duplicate rows and rows of equal length are
    placed separately. Rows whose length is null, negative or above the capacity get nulls.

    Each task packs about ``group_size`` lengths at a time; the other columns are materialised to
    shared storage and joined back. A bin is final once its fill ratio reaches ``full_share`` or no
    other bin fits in it. Packing stops after a round that has all open bins in a single group, or
    that merges none.
    """
    if capacity < 1 or group_size < 2:
        raise ValueError("capacity must be positive, and group_size at least 2")
    key_col = unique_column_name(items, "item")
    placement_col = unique_column_name(items, "place")
    keyed_items = materialize(
        items.withColumn(key_col, F.monotonically_increasing_id())
    )
    pending = keyed_items.select(
        F.col(key_col).alias("item"), F.col(length_col).cast("long").alias("size")
    )
    pending = pending.filter(F.col("size").between(0, capacity))

    rounds, num_pending = [], pending.count()
    while True:
        num_groups = max(1, math.ceil(num_pending / group_size))
        rounds.append(
            materialize(_pack_groups(pending, capacity, num_groups, len(rounds)))
        )
        if num_groups == 1:
            break
        bins = (
            rounds[-1].filter("item = bin").select("item", F.col("fill").alias("size"))
        )
        num_bins, min_size = bins.agg(F.count("*"), F.min("size")).first()
        is_underfull = F.col("size") < full_share * capacity
        pending = bins.filter(is_underfull & (F.col("size") + min_size <= capacity))
        if num_bins == num_pending or (num_pending := pending.count()) < 2:
            break

    placements = rounds.pop()
    for earlier_round in reversed(rounds):
        outer_bins = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = earlier_round.join(outer_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    placement = F.struct(F.col("bin").alias("sequence_id"), "offset")
    packed = keyed_items.join(
        placements.select(F.col("item").alias(key_col), placement.alias(placement_col)),
        key_col,
        "left",
    )
    return with_struct_fields(packed, F.col(placement_col)).drop(key_col, placement_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_and_chunk`` rows into each sequence's ``ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return the bin ids and offsets.

    A bin's id is the index of its first item.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    bin_ids, offsets = [], []
    for index, size in enumerate(sizes):
        bin_id, free_size = index, capacity
        if (position := bisect_left(free_sizes, size)) < len(free_sizes):
            free_size = free_sizes[position]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[position]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if free_size - size not in bins_by_free_size:
            insort(free_sizes, free_size - size)
        bins_by_free_size.setdefault(free_size - size, []).append(bin_id)
    return bin_ids, offsets


def _pack_groups(items: DataFrame, capacity: int, groups: int, seed: int) -> DataFrame:
    """Run one round: hash-partition the items into groups and pack each by best-fit decreasing."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        keys = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bin_ids, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bin_ids, sizes).astype(np.int64)
        return pa.table(
            {
                "item": keys,
                "bin": keys[bin_ids],
                "offset": offsets,
                "fill": bin_sizes[bin_ids],
            }
        )

    with_group = items.withColumn(
        "group", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(groups))
    )
    return with_group.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
