"""Test operators and stages on nulls, duplicates, long texts, column collisions and empty input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.boosting import fit_forest
from martwright.llm.byte_bpe import encode_texts
from martwright.llm.lm_scoring import cross_entropy_difference
from martwright.llm.merkle import fingerprint_documents
from martwright.llm.packing import pack, tokenize_and_chunk
from martwright.llm.quality import FEATURES, score_quality
from martwright.llm.secret_scan import scan_for_secrets
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.substring_dedup import remove_repeated_passages
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.runtime import new_temp_path, materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, generate_prose
from tests.support.datasets import get_dataset_folder

CONFLICTING_COLUMN_NAMES = (
    "id tie start end n_words kept kept_text findings masked digest content fingerprint ids length "
    "piece offset item size n_tokens tree score column_2 _result _digest _key _rank _spans _item"
).split()
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"


def make_untrained_model():
    return fit_forest(
        np.zeros((0, len(FEATURES))), np.zeros(0), np.zeros(len(FEATURES), int)
    )


def ledger(docs):
    return new_temp_path(docs.sparkSession, "ledger")


COLUMN_APPENDING_OPERATORS = {
    "passages": remove_repeated_passages,
    "packing": lambda docs: pack(
        tokenize_and_chunk(docs, resolve_tokenizer_path(WORDS), 10**7, 1, by_word=True),
        10**7,
    ),
    "secrets": lambda docs: scan_for_secrets(docs, ledger(docs)),
    "merkle": fingerprint_documents,
    "quality": lambda docs: score_quality(docs, make_untrained_model()),
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(PIECES), ledger(docs)
    ),
    "byte pairs": lambda docs: encode_texts(
        docs, resolve_tokenizer_path(RANKS), round_trip=True
    ),
}


@pytest.fixture(scope="module")
def awkward(spark):
    rng = random.Random(8)
    text = generate_prose(rng, 120)
    long_text = generate_prose(rng, 400_000, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (50, generate_prose(rng, 90)),
        (51, long_text),
    ]
    rows += [
        (None, None),
        (None, generate_prose(rng, 70)),
        (2**63 - 1, text),
        (-(2**63), "least"),
    ]
    # The last text is deliberately corrupted: it is not valid UTF-8.
    docs = create_docs_df(spark, rows).union(
        spark.sql("SELECT 60L, CAST(X'61FF20C3' AS STRING)")
    )
    extra_columns = {
        name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    null_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    return materialize(
        docs.withColumns(
            {**extra_columns, **null_columns, "tags": F.expr("map('a', 1)")}
        )
    )


def count_doc_ids(df):
    return Counter(row[0] for row in materialize(df).select("doc_id").collect())


@pytest.mark.parametrize("name", COLUMN_APPENDING_OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(awkward, name):
    operator = COLUMN_APPENDING_OPERATORS[name]
    empty_df = operator(awkward.select("doc_id", "text").limit(0))
    assert empty_df.collect() == []
    result_df = materialize(operator(awkward))
    assert count_doc_ids(result_df) == count_doc_ids(awkward)
    assert sorted(result_df.columns) == sorted({*awkward.columns, *empty_df.columns})
    passthrough_columns = [
        column for column in CONFLICTING_COLUMN_NAMES if column not in empty_df.columns
    ]
    assert result_df.select(passthrough_columns).distinct().collect() == [
        ("mine",) * len(passthrough_columns)
    ]


def test_duplicate_groups_and_lm_scores_include_every_doc_id(awkward):
    assert count_doc_ids(near_duplicate_groups(awkward)) == count_doc_ids(awkward)
    assert near_duplicate_groups(awkward.limit(0)).collect() == []
    in_target = F.col("lang") == "en"
    assert count_doc_ids(cross_entropy_difference(awkward, in_target)) == Counter(
        set(count_doc_ids(awkward))
    )
    assert cross_entropy_difference(awkward.limit(0), in_target).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_pass_extra_columns_through(spark, awkward, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    dataset_dir = get_dataset_folder("sf0.001")
    assert stage(spark, materialize(awkward.limit(0)), dataset_dir).collect() == []
    result_df = materialize(stage(spark, awkward, dataset_dir))
    assert {50, 51, None} <= set(count_doc_ids(result_df))
    if stage is not corpus_pipeline.pack_sequences:
        assert result_df.dtypes == awkward.dtypes
        assert result_df.select(CONFLICTING_COLUMN_NAMES).distinct().collect() == [
            ("mine",) * len(CONFLICTING_COLUMN_NAMES)
        ]
