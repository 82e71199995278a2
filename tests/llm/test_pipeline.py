"""End-to-end tests for the corpus pipeline and checks on the query output schemas."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.statements import find_statement_for_query
from tests.llm.corpora import collect_by_id, create_docs_df, generate_prose
from tests.support.compare import assert_matches_sql
from tests.support.datasets import get_dataset_folder

EXPECTED_SCHEMAS = {
    queries.repeated_passages: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.packed_sequences: (
        "piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    ),
    queries.secret_findings: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    queries.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double"
    ),
    queries.document_token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.byte_bpe_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.simhash_groups: "fingerprint string, component_id bigint",
    queries.language_model_scores: (
        "n_tokens bigint, target_entropy double, background_entropy double, score double"
    ),
}


def test_pipeline_handles_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(11)
    clean_texts = {i: generate_prose(rng, 300) for i in range(40)}
    low_quality_texts = {
        100 + i: generate_prose(rng, 300).replace(" ", "### ") for i in range(20)
    }
    prefix, suffix, filler = (generate_prose(rng, 150) for _ in range(3))
    injected_texts = {
        200: clean_texts[0],
        201: clean_texts[1].replace(" ", "  ", 3).capitalize(),
        202: f"{prefix} begins {' '.join(clean_texts[2].split()[40:100])} ends {suffix}",
        203: f"{filler} password=madeup123",  # Fake test credential
        204: " ".join(clean_texts[3].split(" ")[:90]),
        205: None,
    }
    docs_df = create_docs_df(
        spark, list({**clean_texts, **low_quality_texts, **injected_texts}.items())
    )
    docs_df.withColumn("n_chars", F.length("text")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = docs_df.filter("doc_id < 115").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    expected = {
        **clean_texts,
        202: f"{prefix} begins ends {suffix}",
        203: f"{filler} password=[REDACTED]",
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "ids") == {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4").tobytes()
        for doc_id, text in expected.items()
    }


def test_n_chars_is_recomputed_only_when_text_changes(spark):
    # The password is a fake test credential.
    docs_df = create_docs_df(
        spark, [(1, "é password=madeup123"), (2, "clean")]
    ).withColumn("n_chars", F.lit(7))
    assert collect_by_id(
        corpus_pipeline.mask_secrets(spark, docs_df, ""), "n_chars"
    ) == {1: 21, 2: 7}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_all_documents(spark, query):
    data_dir = get_dataset_folder("sf0.001")
    result_df = query(spark, data_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[query]}"
    )
    source_rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id").collect()
    )
    assert {row.doc_id for row in result_df.collect()} == {
        row.doc_id for row in source_rows
    }


def test_repeated_passages_matches_reference_sql(spark):
    data_dir = get_dataset_folder("sf0.01")
    query = queries.repeated_passages
    assert_matches_sql(
        query(spark, data_dir), data_dir, find_statement_for_query(query)
    )
