"""Tests that the digests and flags computed by the queries match reference implementations."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm import queries
from martwright.llm.frames import read_corpus_table
from martwright.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_docs_df
from tests.llm.test_simhash import (
    compute_reference_fingerprint,
    compute_reference_components,
)
from tests.support.datasets import get_dataset_folder


@pytest.fixture(scope="module")
def texts(spark):
    dataset_texts = collect_by_id(
        read_corpus_table(spark, get_dataset_folder("sf0.001"), "documents"), "text"
    )
    # These are fake test credentials.
    extra_texts = [
        *EDGE_CASE_TEXTS,
        f"é api_key = '{'0a' * 15}' AKIA{'X' * 16} token=short",
    ]
    return {**dataset_texts, **dict(enumerate(extra_texts, max(dataset_texts) + 1))}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_docs_df(spark, list(texts.items())).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_packed_sequences(spark, texts, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    rows = (
        queries.packed_sequences(spark, folder).drop("sequence_id", "offset").collect()
    )
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_document_token_counts(spark, texts, folder):
    encode = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    ).encode
    actual = collect_by_id(
        queries.document_token_counts(spark, folder),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == {
        doc_id: (
            len((text or "").encode()),
            count := len(encode(text or "")),
            count > 4096,
        )
        for doc_id, text in texts.items()
    }


def test_byte_bpe_round_trip(spark, texts, folder):
    assert collect_by_id(
        queries.byte_bpe_round_trip(spark, folder), "decoded_sha256"
    ) == {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_simhash_groups(spark, texts, folder):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = compute_reference_components(fingerprints, 3)
    assert collect_by_id(
        queries.simhash_groups(spark, folder), "fingerprint", "component_id"
    ) == {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
