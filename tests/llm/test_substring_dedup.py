"""Tests that substring deduplication matches a brute-force sliding-window scan."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import words
from martwright.llm.substring_dedup import (
    _SuperKmerPacker,
    _search_buckets,
    remove_repeated_passages,
)
from martwright.llm.word_code import WordCodec, split_codes
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    generate_mixed_corpus,
    generate_prose,
    split_words,
)


def compute_reference_removals(rows, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        doc_words, removed[doc_id] = split_words(text), set()
        for start in range(len(doc_words) - window + 1):
            passage = tuple(doc_words[start : start + window])
            if passage in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(passage)
    return removed


def build_row_parcels(rows, shape, hot_buckets=()):
    """Return a table of packed super-k-mers, processing each row as a separate batch."""
    packer = _SuperKmerPacker(
        shape, pa.array([b"a"]), pa.array(hot_buckets, pa.int32())
    )
    batches = (
        pa.record_batch(
            {"id": [doc_id], "tie": pa.array([0], pa.int32()), "text": [text]}
        )
        for doc_id, text in rows
    )
    return pa.Table.from_batches(list(packer.parcels(batches)))


@pytest.mark.parametrize(
    ("window", "tuning"),
    [(20, {}), (20, {"hot_contexts": 1, "table_size": 40}), (3, {})],
)
def test_matches_brute_force_window_scan(spark, window, tuning):
    rows = generate_mixed_corpus(window)
    deduplicated_df = remove_repeated_passages(
        create_docs_df(spark, rows), window, **tuning
    )
    actual = collect_by_id(
        deduplicated_df, "n_words", "n_removed", "kept_text", "removed_spans"
    )
    expected = compute_reference_removals(rows, window)
    for doc_id, text in rows:
        n_words, n_removed, kept_text, spans = actual[doc_id]
        removed = expected[doc_id]
        assert (n_words, n_removed) == (len(split_words(text)), len(removed))
        assert [i for span in spans for i in range(*span)] == sorted(removed)
        assert split_words(kept_text) == [
            w for i, w in enumerate(split_words(text)) if i not in removed
        ]
        assert removed or kept_text == (text or "")


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=8),
    window=st.integers(1, 6),
    batch_rows=st.integers(1, 9),
)
def test_search_handles_buckets_spanning_multiple_batches(texts, window, batch_rows):
    rows = list(enumerate(texts))[::-1]
    super_kmers = (
        build_row_parcels(rows, (window, min(2, window)))
        .sort_by("bucket")
        .combine_chunks()
    )
    removed = {doc_id: set() for doc_id, _ in rows}
    for batch in _search_buckets(iter(super_kmers.to_batches(batch_rows)), window):
        for span in batch.to_pylist():
            removed[span["id"]].update(range(span["start"], span["end"]))
    assert removed == compute_reference_removals(rows, window)


def test_hot_minimizer_is_spread_across_buckets():
    rng = random.Random(1)
    phrase = generate_prose(rng, 16, 5000)
    rows = [
        (i, f"{generate_prose(rng, 9, 5000)} {phrase} {generate_prose(rng, 9, 5000)}")
        for i in range(200)
    ]

    def count_rows_per_bucket(hot_buckets):
        return np.unique(
            build_row_parcels(rows, (20, 4), hot_buckets)["bucket"], return_counts=True
        )

    buckets, counts = count_rows_per_bucket(())
    assert counts.max() > 100
    assert count_rows_per_bucket(buckets[counts > 5])[1].max() <= 5


def test_hash_collisions_do_not_cause_false_duplicates(monkeypatch):
    monkeypatch.setattr(
        words, "rolling_hashes", lambda values, starts, width: 0 * starts
    )
    ids = np.array([1, 2, 3, 1, 2, 4], np.int32)
    assert words.find_duplicate_windows(ids, np.arange(5), 2)[0].tolist() == [0, 3]


def test_word_codec_assigns_distinct_codes():
    vocabulary = [f"w{i}é".encode() for i in range(6000)] + [b"\x00", b"\x01\x00", b"a"]
    codes = (
        WordCodec(pa.array(vocabulary[:5000])).encode(pa.array(vocabulary)).to_pylist()
    )
    ids, offsets = split_codes(
        pa.array([b"".join(codes), b"", b"".join(reversed(codes))])
    )
    count = len(vocabulary)
    assert ids.tolist() == [*range(count), *reversed(range(count))]
    assert offsets.tolist() == [0, count, count, 2 * count]


def test_handles_null_and_duplicate_doc_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\na b c\ty "),
        (2, "x\na b c\ty "),
        (None, "a b c"),
    ]
    rows += [(3, "p q r s"), (3, "p q r t")]
    deduplicated_rows = remove_repeated_passages(
        create_docs_df(spark, rows), 3
    ).collect()
    texts_by_id = {
        i: sorted(row.kept_text for row in deduplicated_rows if row.doc_id == i)
        for i in (1, 2, 3, None)
    }
    assert (
        texts_by_id[1] == ["a b c"] * 2
        and texts_by_id[2] == ["x\ny "] * 2
        and texts_by_id[None] == ["a b c"]
    )
    assert texts_by_id[3] in (["p q r s", "t"], ["p q r t", "s"])
