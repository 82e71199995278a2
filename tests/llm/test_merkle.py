"""Test that Merkle root hashes identify equal texts and tree diffs locate edited sentences."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from martwright.llm.merkle import (
    _build_tree,
    compare_trees,
    fingerprint_documents,
    merkle_tree,
)
from tests.llm.corpora import create_docs_df, generate_mixed_corpus, generate_prose


def compare_tree_pairs(spark, pairs):
    texts_df = spark.createDataFrame(pairs, "old string, new string")
    trees_df = texts_df.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    return [row[0] for row in trees_df.select(compare_trees("old", "new")).collect()]


def test_root_hashes_match_iff_texts_are_equal(spark):
    rows = [
        *generate_mixed_corpus(),
        (None, "a\nb"),
        (None, "a\nb\n"),
        (None, "b\na\n"),
        (None, "a\n\nb"),
    ]
    text_root_pairs = {
        (r.text or "", r.fingerprint)
        for r in fingerprint_documents(create_docs_df(spark, rows)).collect()
    }
    assert (
        len(text_root_pairs)
        == len({text for text, _ in text_root_pairs})
        == len({root for _, root in text_root_pairs})
    )


def test_tree_diff_matches_reference_sentence_diff(spark):
    rng = random.Random(2)
    endings = [" 🙂\n", ". ", "! ", "?\n"]
    lines = [
        re.sub(r"\W", " ", generate_prose(rng, 4)) + endings[i % 4] for i in range(60)
    ] + ["\n"] * 5
    pairs = []
    for _ in range(80):
        old = rng.choices(lines, k=rng.randrange(1, 90))
        start = rng.randrange(len(old))
        new = old[:start] + rng.choices(lines, k=rng.randrange(4)) + old[start + 2 :]
        pairs.append(("".join(old), "".join(new)))

    def count_sentences(text, spans=((0, None),)):
        split_sentences = re.compile(r"(?<=\n)|(?<=[.!] )(?!\n)").split
        return Counter(
            sentence
            for a, b in spans
            for sentence in split_sentences(text[a:b])
            if sentence
        )

    for (old, new), diff in zip(pairs, compare_tree_pairs(spark, pairs), strict=True):
        assert count_sentences(old, diff.removed) == count_sentences(
            old
        ) - count_sentences(new)
        assert count_sentences(new, diff.added) == count_sentences(
            new
        ) - count_sentences(old)
        shared_chars = sum(
            map(len, (count_sentences(old) & count_sentences(new)).elements())
        )
        assert abs(diff.likeness - 2 * shared_chars / (len(old) + len(new))) < 1e-12


def test_locates_edit_in_single_line_text(spark):
    [diff] = compare_tree_pairs(
        spark, [("One stays. Two goes! Last", "One stays. Três? Last")]
    )
    assert (diff.removed, diff.added) == ([(11, 21)], [(11, 17)])


def test_insertion_leaves_other_section_digests_unchanged():
    lines = [f"paragraph {i}\n" for i in range(400)]

    def get_section_digests(parts):
        digests = _build_tree("".join(parts))["section_digests"]
        return {digests[i : i + 16] for i in range(0, len(digests), 16)}

    assert len(get_section_digests(lines)) > 20
    assert (
        len(
            get_section_digests(lines)
            - get_section_digests([*lines[:7], "new\n", *lines[7:]])
        )
        <= 1
    )


def test_handles_empty_null_and_very_long_texts(spark):
    long_text = "".join(f"{i}\n" for i in range(100_000))
    pairs = [
        (None, ""),
        ("", "a"),
        ("a\nb\n", "b\na\n"),
        (long_text, long_text + "end"),
    ]
    diffs = compare_tree_pairs(spark, pairs)
    assert [row.likeness for row in diffs[:3]] == [1.0, 0.0, 1.0]
    assert (diffs[3].removed, diffs[3].added) == (
        [],
        [(len(long_text), len(long_text) + 3)],
    )
    trees_df = fingerprint_documents(create_docs_df(spark, [(1, "a")]))
    null_tree = F.when(F.col("doc_id") < 0, F.col("tree"))
    assert trees_df.select(compare_trees("tree", null_tree)).first()[0] is None
