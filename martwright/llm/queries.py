"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, ...) and ``labels`` (doc_id, quality, toxic).
Large outputs are replaced by digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.byte_bpe import encode_texts
from martwright.llm.frames import read_corpus_table, flag_by_ids, sanitize_text
from martwright.llm.lm_scoring import cross_entropy_difference
from martwright.llm.packing import pack, tokenize_and_chunk
from martwright.llm.quality import score_quality, train_quality_model
from martwright.llm.secret_scan import BASE_RULES, scan_for_secrets
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.runtime import new_temp_path

PASSAGE_WORDS = 20
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 20-word passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), PASSAGE_WORDS)
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = _read_texts(spark, data_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    summary = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(summary, SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with base rule counts and a digest."""
    scanned = scan_for_secrets(
        _read_texts(spark, data_dir), new_temp_path(spark, "secret-ledger")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree model on the labels and return each document's stats, score and keep flag."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    cache_path = new_temp_path(spark, "token-counts")
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(sanitize_text("text"))
    )
    counted = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER), cache_path)
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counted.select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens", over_limit
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_RANKS),
        round_trip=True,
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between a target set and the corpus.

    The target set is the documents labelled high quality and not flagged as toxic. Lower scores
    mean closer to the target set.
    """
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    docs = flag_by_ids(
        _read_texts(spark, data_dir), target_labels.select("doc_id"), "in_target"
    )
    return cross_entropy_difference(docs, F.col("in_target"))
