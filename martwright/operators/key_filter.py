"""Bloom filter pruning, so that rows unaffected by a change can skip its joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split-block Bloom filter: a key sets one bit in each word of its block. Capped at 32 MB of bits.
_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_KEYS_PER_BLOCK = 40
_MAX_BLOCKS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key may be in ``keys`` and the rest, without shuffling it.

    Uses a broadcast Bloom filter. The first result contains every match plus some false positives,
    so it must be followed by an exact join. Beyond about twenty million keys the filter stops
    growing and the false positive rate rises. ``keys`` is read several times, so it should be
    cheap to compute.
    """
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    typed_keys = keys.select(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key_columns)
    )
    masks = {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))")
        for index, word in enumerate(_WORD_COLUMNS)
    }

    def with_hash_columns(source: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))
        return source.withColumn("_hash", F.xxhash64(*key_columns)).withColumn(
            "_block", block
        )

    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_filter = (
        with_hash_columns(typed_keys.toDF(*key_columns))
        .groupBy("_block")
        .agg(*word_aggs)
    )
    probed = with_hash_columns(df).join(F.broadcast(bloom_filter), "_block", "left")
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    may_match = F.coalesce(all_bits_set, F.lit(False))
    return tuple(
        probed.filter(predicate).select(*df.columns)
        for predicate in (may_match, ~may_match)
    )
