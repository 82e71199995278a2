"""Document quality filtering with two heuristic rules and boosted trees over text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    apply_text_udf,
    to_buffers,
    equals_previous,
    make_struct_array,
)
from martwright.llm.boosting import Forest, fit_forest
from martwright.llm.frames import bounded_sample, sanitize_text, with_struct_fields
from martwright.llm.words import (
    Words,
    span_coverage_mask,
    find_duplicate_windows,
    is_space,
    number,
    segment_sums,
    window_starts,
)

REPEAT_WINDOW = 8
# Character-count statistics, mapped to the characters they count.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Each feature is a (numerator, denominator) pair of statistics; None means no denominator.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "echoed_words": ("n_echo_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}
# Monotonic constraints: increasing these features never raises the score, even with noisy labels.
DEFAULT_CONSTRAINTS = dict.fromkeys(
    (
        "echoed_words",
        "repeated_words",
        "duplicate_lines",
        "symbols",
        "capitals",
        "punctuation",
    ),
    -1,
)
_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    constraints: Mapping[str, int] = DEFAULT_CONSTRAINTS,
    max_rows: int = 20_000,
) -> Forest:
    """Train boosted trees on a hash-based sample of at most ``max_rows`` labelled documents.

    A label of 1 or true marks a good document. Null labels, null ids and labels with no matching
    document are ignored. With no training examples the model predicts 0.5, which passes the default
    threshold. ``constraints`` maps names in ``FEATURES`` to a monotonic constraint: 1 for
    increasing or -1 for decreasing.
    """
    if unknown_features := set(constraints) - set(FEATURES):
        raise ValueError(f"not features: {sorted(unknown_features)}")
    binary_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("good")
    )
    sampled_labels = F.broadcast(bounded_sample(binary_labels.dropna(), max_rows))
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    stats_struct = apply_text_udf(
        lambda t: make_struct_array(**_compute_statistics(t)),
        _STATISTICS_TYPE,
        F.col("text"),
    )
    labelled_stats = with_struct_fields(
        texts.join(sampled_labels, "id"), stats_struct
    ).select("good", *STATISTICS)
    table = bounded_sample(labelled_stats, max_rows).toArrow()
    features = _compute_features({name: table[name].to_numpy() for name in STATISTICS})
    monotone_constraints = np.array([constraints.get(name, 0) for name in FEATURES])
    return fit_forest(
        features, table["good"].to_numpy().astype(float), monotone_constraints
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    *,
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept`` columns in one scan.

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_echo_words`` counts words equal to the previous word.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs at least twice in the text.
    ``word_chars`` is measured in code points.

    A document fails the base rules if it has fewer than ``min_words`` words (as null and empty
    texts do) or more than ``max_repeat_percent`` percent repeated words. Otherwise it is kept if
    its score is at least ``threshold``. No key column is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        stats = _compute_statistics(texts)
        n_words = stats["n_words"]
        failed = (n_words < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * n_words
        )
        score = model.probability(_compute_features(stats))
        passed = ~failed & (score >= threshold)
        return make_struct_array(
            **stats, base_failed=failed, quality_score=score, kept=passed
        )

    result_type = (
        f"{_STATISTICS_TYPE}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_struct_fields(
        docs, apply_text_udf(score_batch, result_type, sanitize_text(text_col))
    )


def _compute_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator in FEATURES.values()
        ]
    )


def _factorize_per_text(
    ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    """Encode (text, id) pairs as integers and return the codes and each text's distinct count."""
    codes, distinct_keys = number(text_indices.astype(np.int64) << 32 | ids)
    return codes, np.bincount(distinct_keys.to_numpy() >> 32, minlength=n_texts)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    ids, n_distinct = _factorize_per_text(
        words.numbered()[0], words.owners(), len(texts)
    )
    starts, _ = window_starts(words.bounds, REPEAT_WINDOW)
    repeat_starts = starts[find_duplicate_windows(ids, starts, REPEAT_WINDOW)[0]]
    is_repeated = span_coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(ids)
    )

    lines = pc.split_pattern(texts, "\n")
    data, offsets = to_buffers(lines.flatten())
    is_nonblank = segment_sums(~is_space(data), offsets) > 0
    line_ids = number(lines.flatten())[0][is_nonblank]
    line_text_indices = pc.list_parent_indices(lines).to_numpy()[is_nonblank]
    n_lines = np.bincount(line_text_indices, minlength=len(texts))

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.offsets))

    def match_characters(characters: str) -> np.ndarray:
        table = bytes(chr(value) in characters for value in range(256))
        return np.frombuffer(words.data.tobytes().translate(table), bool)

    continuation_bytes = count_per_text(words.data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_distinct_words": n_distinct,
        "n_echo_words": segment_sums(equals_previous(ids), words.bounds),
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _factorize_per_text(line_ids, line_text_indices, len(texts))[1],
        **{
            name: count_per_text(match_characters(characters))
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }
