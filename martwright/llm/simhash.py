"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.batches import lengths_to_offsets, apply_text_udf, concat_ranges
from martwright.llm.components import connected_components
from martwright.llm.frames import (
    checkpoint_and_free_shuffle,
    unique_column_name,
    sanitize_text,
)
from martwright.llm.pigeonhole import link_fingerprints
from martwright.llm.words import Words

SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    A shingle is ``shingle_words`` words joined by spaces, with ASCII letters lowercased. A shorter
    text forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
        sanitize_text(text),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    parts: int = 3,
) -> DataFrame:
    """Group documents into connected components by the Hamming distance of their fingerprints.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Returns one row per
    input row with only ``doc_id``, ``text_hash``, ``fingerprint``, ``group_fingerprint`` (the
    group's smallest fingerprint) and ``component_id`` (its smallest id). Texts with no words get no
    special treatment. Grouping depends only on the text, so ids may be duplicated or null;
    ``component_id`` is null only if every id in the group is null.

    Fingerprints are deduplicated before the search. ``parts`` affects only performance; see
    ``link_fingerprints``.
    """
    fingerprinted = checkpoint_and_free_shuffle(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    distinct = checkpoint_and_free_shuffle(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance, parts))

    group_fingerprint = F.coalesce("root", "fingerprint").alias("group_fingerprint")
    grouped = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "first_id", group_fingerprint)
    # Checkpoint both lookups, as Spark splits a skewed join key only between two plain shuffles.
    component_ids = grouped.groupBy("group_fingerprint").agg(
        F.min("first_id").alias("component_id")
    )
    group_lookup = grouped.join(
        checkpoint_and_free_shuffle(component_ids), "group_fingerprint"
    ).drop("first_id")
    labelled = fingerprinted.join(
        checkpoint_and_free_shuffle(group_lookup), "fingerprint"
    )
    return labelled.select(*fingerprinted.columns, "group_fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    parts: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by the text hash and then
    by the remaining columns, so exact duplicates are also reduced to one row.
    """
    column_kwargs = {"id_col": id_col, "text_col": text_col}
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, **column_kwargs, parts=parts
    )
    candidates = groups.filter("doc_id <=> component_id").groupBy(
        "group_fingerprint", "doc_id"
    )
    representatives = candidates.agg(F.min("text_hash").alias("text_hash"))

    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    keys_to_keep = representatives.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    # Match the other side's exact key type, so the join needs no cast and reuses the window's shuffle.
    join_key = F.struct(id_col, F.xxhash64(sanitize_text(text_col))).cast(
        keys_to_keep.schema[key_col].dataType
    )
    keyed = docs.withColumns(
        {key_col: join_key, rank_col: F.to_json(F.struct("*").dropFields(text_col))}
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    # Put a single space after every word, so that each shingle is a contiguous byte range.
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = np.full(word_offsets[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    normalized[is_word_byte] = words.data[words.in_word]

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    buffer = normalized.tobytes()
    spans = zip(word_offsets[starts].tolist(), (word_offsets[stops] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], SEED) for start, end in spans], "<u8"
    )

    bit_counts = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        )
        bit_counts.append(histograms.reshape(-1, 256) @ _BYTE_TO_BITS)
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
