"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve the schema of ``docs``: extra columns pass through unchanged regardless of name, and
``n_chars`` is recomputed when the text changes. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import queries as settings
from martwright.llm.frames import read_corpus_table, checkpoint_and_free_shuffle
from martwright.llm.packing import pack, tokenize_and_chunk
from martwright.llm.quality import score_quality, train_quality_model
from martwright.llm.secret_scan import redact, scan_for_secrets
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.runtime import new_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    The model is trained on the ``labels`` table in ``sf_dir``; if it is empty, only the base rules
    apply. Every row is scored on its text, even if its id is null or duplicated.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _restore_columns(
        score_quality(_alias_passthrough_columns(docs), model).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one, null ids sort last, and all texts with no words form one cluster.
    """
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that lose every word.

    Null and empty texts and rows with a null id are unchanged. Duplicate rows get the same result.
    """
    deduped_df = remove_repeated_passages(
        _alias_passthrough_columns(docs), settings.PASSAGE_WORDS
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return _restore_columns(
        remaining_df, docs, F.when(F.col("n_removed") > 0, F.col("kept_text"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. No rows are dropped, and null texts stay null."""
    scanned_df = scan_for_secrets(
        _alias_passthrough_columns(docs), new_temp_path(spark, "secret-ledger")
    )
    masked_df = scanned_df.withColumn(
        "masked", F.when(F.size("findings") > 0, redact("text", "findings"))
    )
    return _restore_columns(masked_df, docs, F.col("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    Each input row is a separate document. A null or empty text yields only the end-of-document token.
    """
    tokenizer_path = resolve_tokenizer_path(settings.PACKING_TOKENIZER)
    capacity = settings.SEQUENCE_TOKENS
    texts_df = docs.select("doc_id", "text")
    chunks_df = tokenize_and_chunk(
        texts_df, tokenizer_path, capacity, settings.END_OF_DOCUMENT, by_word=True
    )
    return pack(
        chunks_df.drop("text").withColumn("ids_crc32", F.crc32("ids")), capacity
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns but ``doc_id`` and ``text`` so operator output cannot overwrite them."""
    indexed_names = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in indexed_names
        )
    )


def _restore_columns(
    result_df: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Project ``result_df`` back to the schema of ``docs``, applying ``new_text`` where not null."""
    updates = (
        {} if new_text is None else {"text": new_text, "n_chars": F.length(new_text)}
    )
    columns = [
        F.coalesce(updates[name].cast(dtype), alias) if name in updates else alias
        for (name, dtype), alias in zip(
            docs.dtypes, _alias_passthrough_columns(docs).columns
        )
    ]
    return result_df.select(*columns).toDF(*docs.columns)
