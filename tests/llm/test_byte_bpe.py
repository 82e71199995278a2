"""Test that byte-level BPE token IDs match tiktoken and decode back to the original text."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.byte_bpe import (
    ByteBpe,
    decode_ids,
    encode_texts,
    read_ranks,
    split_pattern,
)
from martwright.llm.perfect_hash import build_displacements, lookup_slots
from martwright.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import collect_by_id, create_docs_df, generate_mixed_corpus

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLIT_BOUNDARY_TEXTS = st.text("aelrsSt'.,!1 \n\t\x1c\x85\u00a0\u2003éя×")


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    path = resolve_tokenizer_path(request.param)
    ranks = read_ranks(path)
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def reference_encode(text):
        return np.array(reference_encoding.encode_ordinary(text), "<u4").tobytes()

    return path, ByteBpe(ranks, split_pattern()), reference_encode


def test_spark_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    path, _, reference_encode = vocabulary
    long_word = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    rows = [*generate_mixed_corpus(), (1000, long_word)]
    decoded_df = decode_ids(encode_texts(create_docs_df(spark, rows), path), path)
    assert collect_by_id(decoded_df, "ids", "n_tokens", "decoded") == {
        doc_id: (
            ids := reference_encode(text or ""),
            len(ids) // 4,
            (text or "").encode(),
        )
        for doc_id, text in rows
    }


@settings(deadline=None, max_examples=400)
@given(st.lists(SPLIT_BOUNDARY_TEXTS | st.text(), min_size=1, max_size=5))
def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, texts):
    _, codec, reference_encode = vocabulary
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(vocabulary):
    _, codec, reference_encode = vocabulary
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    # A contraction is a single token after a letter or digit, but is split after any other symbol.
    texts = [f"{character}'s" for character in characters]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != reference_encode(text)
    ] == []


def test_invalid_ids_decode_to_null(spark, vocabulary):
    path, _, reference_encode = vocabulary
    cases = {
        reference_encode("hello"): b"hello",
        b"": b"",
        None: None,
        b"abc": None,
        b"\xff" * 4: None,
    }
    ids_df = spark.createDataFrame([(ids,) for ids in cases], "ids binary").coalesce(1)
    assert dict(decode_ids(ids_df, path).collect()) == cases


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_hash_is_minimal_and_perfect(keys):
    keys = list(keys)
    assert sorted(lookup_slots(build_displacements(keys), keys)) == list(
        range(len(keys))
    )
