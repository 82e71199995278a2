"""Tests that chunks match the library's token ids and are packed tightly, without gaps or overflow."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import packing
from martwright.llm.packing import (
    assemble_sequences,
    best_fit,
    pack,
    tokenize_and_chunk,
)
from martwright.llm.tokenizing import (
    CachedWordEncoder,
    library_encoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpora import create_docs_df, generate_mixed_corpus

SPLIT_BOUNDARY_TEXTS = st.text("aesSt'.,!1 \n\t\x0b<|>Σéяİ×\u0301\u00a0\u3000")


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def small_memo(path):
    return CachedWordEncoder(library_encoder(*read_tokenizer(path)), capacity=16)


def get_sequence_lengths(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def create_lengths_df(spark, lengths):
    return spark.createDataFrame(pa.table({"length": pa.array(lengths, pa.int64())}))


@pytest.mark.parametrize("by_word", [False, True])
def test_packing_preserves_all_document_tokens(spark, path, tokenizer, by_word):
    rows = [
        *generate_mixed_corpus(),
        (900, "a " * 63),
        (901, "a " * 64),
        (902, "a " * 127),
    ]
    packed_df = pack(
        tokenize_and_chunk(
            create_docs_df(spark, rows), path, 64, 1, by_word=by_word
        ).drop("text"),
        64,
    )
    chunks = packed_df.orderBy("piece").collect()
    get_sequence_lengths(chunks, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk.start == len(restored_ids[chunk.doc_id]) == 64 * chunk.piece
            and chunk.length > 0
        )
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        restored_ids[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored_ids == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(SPLIT_BOUNDARY_TEXTS | st.text(), min_size=1, max_size=5))
def test_cached_encoder_matches_full_text_tokenization(tokenizer, small_memo, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in small_memo.encode(pa.array(texts)).tolist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(sizes):
    bin_loads = {}
    for size, bin_id, offset in zip(sizes, *best_fit(sizes, 20)):
        assert offset == bin_loads.get(bin_id, 0)
        assert offset == max(
            (load for load in bin_loads.values() if load + size <= 20), default=0
        )
        bin_loads[bin_id] = offset + size


def test_packing_rounds_merge_underfilled_bins_across_groups(spark, monkeypatch):
    group_counts = []
    original_pack_groups = packing._pack_groups
    monkeypatch.setattr(
        packing,
        "_pack_groups",
        lambda *args: group_counts.append(args[2]) or original_pack_groups(*args),
    )
    lengths = random.Random(3).choices(range(1, 30), k=1500)
    packed_rows = pack(create_lengths_df(spark, lengths), 4096, group_size=20).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        group_counts[0] == 75
        and len(group_counts) >= 3
        and group_counts == sorted(group_counts, reverse=True)
    )
    assert (
        len(get_sequence_lengths(packed_rows, 4096))
        <= math.ceil(sum(lengths) / 4096) + 1
    )


def test_packing_terminates_when_bins_cannot_merge(spark):
    packed_rows = pack(create_lengths_df(spark, [51] * 40), 100, group_size=4).collect()
    assert get_sequence_lengths(packed_rows, 100) == [51] * 40


def test_invalid_lengths_get_null_sequence_id(spark):
    packed_rows = pack(create_lengths_df(spark, [None, -1, 11, 10, 0]), 10).collect()
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        -1,
        11,
    }
