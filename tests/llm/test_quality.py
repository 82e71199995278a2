"""Tests for quality statistics and the boosted trees' accuracy and monotonic constraints."""

import random
from collections import Counter

import numpy as np

from martwright.llm.boosting import fit_forest
from martwright.llm.frames import read_corpus_table
from martwright.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    generate_mixed_corpus,
    generate_prose,
    split_words,
)
from tests.support.datasets import get_dataset_folder

UNUSABLE_LABELS = [(None, 1), (1, None), (10**9, 0)]


def compute_reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            i + j
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for j in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(a == b for a, b in zip(words, words[1:])),
        "base_failed": base_failed,
        "kept": not base_failed,
    }


def test_falls_back_to_base_rules_without_usable_labels(spark):
    repeated_text = "a b c d e f g h i " * 2
    rows = [
        *generate_mixed_corpus(),
        *((1000 + n, repeated_text + " ".join(map(str, range(n)))) for n in (41, 42)),
    ]
    docs_df = create_docs_df(spark, rows)
    model = train_quality_model(
        docs_df, spark.createDataFrame(UNUSABLE_LABELS, "doc_id long, quality int")
    )
    actual = collect_by_id(
        score_quality(docs_df, model), *compute_reference_statistics("")
    )
    assert actual == {
        doc_id: tuple(compute_reference_statistics(text).values())
        for doc_id, text in rows
    }
    assert (actual[1041][-1], actual[1042][-1]) == (False, True)


def test_held_out_accuracy_on_dataset_labels(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, get_dataset_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    base_passed_df = scored_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    keep_rate_by_label = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_base_rule_failure_overrides_model_prediction(spark):
    rows = [(i, generate_prose(random.Random(i), 5 + i)) for i in range(30)]
    docs_df = create_docs_df(spark, rows)
    model = train_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), max_rows=25
    )
    assert collect_by_id(score_quality(docs_df, model), "kept") == {
        i: i >= 15 for i, _ in rows
    }


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    oscillation = np.sin(12 * features) / 4
    labels = (features[:, 0] - features[:, 1] + oscillation.sum(axis=1) > 0).astype(
        float
    )

    def compute_probability_deltas(forest, feature_index):
        points = np.repeat(rng.random((40, 3)), 100, axis=0)
        points[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 100), 40)
        return np.diff(forest.probability(points).reshape(40, 100))

    unconstrained = fit_forest(features[:3000], labels[:3000], np.zeros(3, int))
    assert (
        (unconstrained.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.92
    assert compute_probability_deltas(unconstrained, 0).min() < -0.01

    constrained = fit_forest(features, labels, np.array([1, -1, 0]))
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_probability_deltas(constrained, 2).min()
        < 0
        < compute_probability_deltas(constrained, 2).max()
    )
