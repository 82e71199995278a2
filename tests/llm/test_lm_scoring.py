"""Test that scores match two reference bigram models, regardless of sharding."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from martwright.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    generate_mixed_corpus,
    generate_prose,
    split_words,
)


def compute_reference_scores(rows, in_target, prior_weight=100.0):
    bigrams = []
    for doc_id, text in rows:
        words = ["", *split_words(pc.utf8_lower(text or "").as_py()), ""]
        bigrams += [(doc_id, bigram) for bigram in zip(words, words[1:])]
    vocab_size = len({word for _, (_, word) in bigrams})
    bits = defaultdict(lambda: [0.0, 0.0])
    for model_index, in_training_set in enumerate((in_target, lambda doc_id: True)):
        bigram_counts = Counter(
            bigram for doc_id, bigram in bigrams if in_training_set(doc_id)
        )
        contexts, words = (
            Counter(bigram[position] for bigram in bigram_counts.elements())
            for position in (0, 1)
        )
        total = bigram_counts.total()
        for doc_id, (previous, word) in bigrams:
            held_out = in_training_set(doc_id)
            prior = (words[word] - held_out + 1) / (total - held_out + vocab_size)
            smoothed_count = (
                bigram_counts[previous, word] - held_out + prior_weight * prior
            )
            bits[doc_id][model_index] -= math.log2(
                smoothed_count / (contexts[previous] - held_out + prior_weight)
            )
    token_counts = Counter(doc_id for doc_id, _ in bigrams)
    return {
        i: (n, bits[i][0] / n, bits[i][1] / n, (bits[i][0] - bits[i][1]) / n)
        for i, n in token_counts.items()
    }


@pytest.mark.parametrize(
    "split", [{}, {"head_size": 25, "shard_tokens": 2000}, {"head_size": 0}]
)
def test_scores_match_reference_models(spark, split):
    rows = generate_mixed_corpus()
    rows += [
        rows[0],
        (rows[1][0], "another text"),
        (None, "no id"),
        (None, None),
        (0, "zero"),
    ]
    scored_df = cross_entropy_difference(
        create_docs_df(spark, rows), F.col("doc_id") > 100, **split
    )
    actual = collect_by_id(
        scored_df, "n_tokens", "target_entropy", "background_entropy", "score"
    )
    expected = compute_reference_scores(rows, lambda doc_id: (doc_id or 0) > 100)
    assert actual == {
        key: pytest.approx(value, abs=1e-4) for key, value in expected.items()
    }


def test_unseen_in_domain_documents_score_lower(spark):
    rng = random.Random(4)
    rows = [(i, generate_prose(rng, 150)) for i in range(60)]
    rows += [(i, generate_prose(rng, 150).replace("a", "y")) for i in range(60, 120)]
    scores = collect_by_id(
        cross_entropy_difference(create_docs_df(spark, rows), F.col("doc_id") < 30),
        "score",
    )
    assert max(scores[i] for i in range(30, 60)) < min(
        scores[i] for i in range(60, 120)
    )


def test_target_model_is_uniform_without_target_rows(spark):
    scored_df = cross_entropy_difference(
        create_docs_df(spark, [(1, "a b c"), (2, "A")]), F.lit(False)
    )
    assert collect_by_id(scored_df, "target_entropy") == pytest.approx({1: 2.0, 2: 2.0})
