"""Cached token counting: each distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import WorkerSingleton, apply_text_udf
from martwright.llm.frames import (
    checkpoint_and_free_shuffle,
    unique_column_name,
    sanitize_text,
)
from martwright.llm.ledger import content_digest, read_ledger, join_content
from martwright.llm.tokenizing import library_encoder, read_tokenizer

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def tokenizer_digest(library: str, model: bytes) -> str:
    """Return a cache key for the tokenizer, from its vocabulary file, library name and version."""
    return hashlib.sha256(
        f"{library} {version(library)}\n".encode() + model
    ).hexdigest()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` using a ``.json`` or ``.model`` tokenizer, without added special tokens.

    The cache is a Parquet directory that need not exist yet and can be shared across tokenizers.
    Each distinct uncached text is encoded once and its count is appended. Text is normalized only
    in ways that cannot change a count: null becomes the empty string, and invalid bytes become
    U+FFFD. No unique key is required.
    """
    spark = docs.sparkSession
    text = sanitize_text(text_col)
    library, model = read_tokenizer(tokenizer_path)
    tokenizer_key = F.lit(tokenizer_digest(library, model))

    def read_cache() -> DataFrame:
        return read_ledger(spark, cache_path, CACHE_SCHEMA).filter(
            F.col("tokenizer") == tokenizer_key
        )

    digests = checkpoint_and_free_shuffle(
        docs.select(content_digest(text).alias("digest")).distinct()
    )
    cache_misses = checkpoint_and_free_shuffle(
        digests.join(read_cache(), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        encoder = WorkerSingleton(spark, library_encoder, library, model)

        def count_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(len, encoder.get()(texts.to_pylist())), pa.int64())

        n_tokens = apply_text_udf(count_batch, "long", F.col("content")).alias(
            "n_tokens"
        )
        new_entries = join_content(cache_misses, docs, text)
        new_entries = new_entries.select(
            "digest", tokenizer_key.alias("tokenizer"), n_tokens
        )
        new_entries.write.parquet(cache_path, "append")

    # Checkpoint the aggregate before joining, so that Spark can split a skewed digest.
    digest_col = unique_column_name(docs, "digest")
    count_col = unique_column_name(docs, "count")
    counts = (
        read_cache()
        .join(digests, "digest", "left_semi")
        .groupBy("digest")
        .min("n_tokens")
    )
    keyed = docs.withColumn(digest_col, content_digest(text))
    joined = keyed.join(
        checkpoint_and_free_shuffle(counts.toDF(digest_col, count_col)),
        digest_col,
        "left",
    )
    return joined.withColumn("n_tokens", F.col(count_col)).drop(digest_col, count_col)
