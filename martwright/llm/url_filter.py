"""URL filtering with explicit rules and a classifier fallback, using only built-in Spark functions.

The classifier is a logistic regression on hashed character n-grams of host and path. Its weights
and the rules are embedded in the plan as literals, so inference is one projection with no shuffle.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import bounded_sample, unique_column_name

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    host: str
    path: str
    verdict: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: np.ndarray
    bias: float
    gram_sizes: tuple[int, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = _constant_literal(self.weights.tolist(), "array<double>")
        margin = F.aggregate(
            _ngram_buckets(host, path, self.gram_sizes, len(self.weights)),
            F.array(F.lit(0.0), F.lit(0.0)),
            lambda acc, bucket: F.array(acc[0] + weights[bucket], acc[1] + 1),
            lambda acc: acc[0] / F.sqrt(acc[1]) + self.bias,
        )
        return 1 / (1 + F.exp(-margin))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; lowercase A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end of the URL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_df: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    gram_sizes: Sequence[int] = (3, 4, 5),
    n_buckets: int = 1 << 15,
    max_rows: int = 20_000,
    l2_penalty: float = 1e-4,
    max_iter: int = 600,
) -> UrlModel:
    """Fit the classifier on a hash-based sample of at most ``max_rows`` distinct labelled URLs.

    A label of true or 1 marks a URL to block. Rows with a null URL or label are ignored, and a URL
    with both labels is an example of both classes. With no training rows, the model predicts 0.5
    and so blocks nothing.
    """
    url_parts = url_host(url_col).alias("host"), url_path(url_col).alias("path")
    valid_df = labelled_df.filter(
        F.col(url_col).isNotNull() & F.col(label_col).isNotNull()
    )
    train_df = valid_df.select(
        *url_parts, F.col(label_col).cast("boolean").alias("label")
    ).distinct()
    features = _ngram_buckets(F.col("host"), F.col("path"), gram_sizes, n_buckets)
    sample = bounded_sample(train_df, max_rows).select(features, "label").collect()
    if not sample:
        return UrlModel(np.zeros(n_buckets), 0.0, tuple(gram_sizes))

    ngram_counts = np.array([len(buckets) for buckets, _ in sample])
    row_idx = np.repeat(np.arange(len(sample)), ngram_counts)
    col_idx = np.concatenate([buckets for buckets, _ in sample])
    labels = np.array([label for _, label in sample], float)
    scale = 1 / np.sqrt(ngram_counts)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        margins = np.bincount(row_idx, params[col_idx]) * scale + params[-1]
        errors = ((1 + np.tanh(margins / 2)) / 2 - labels) / len(labels)
        weight_grad = (
            np.bincount(col_idx, (errors * scale)[row_idx], n_buckets)
            + l2_penalty * params[:-1]
        )
        return np.append(weight_grad, errors.sum())

    # Nesterov accelerated gradient. The mean squared row norm bounds 4x the curvature of the loss.
    flat_idx, term_freqs = np.unique(row_idx * n_buckets + col_idx, return_counts=True)
    mean_sq_norm = np.sum((term_freqs * scale[flat_idx // n_buckets]) ** 2) / len(
        labels
    )
    learning_rate = 1 / ((mean_sq_norm + 1) / 4 + l2_penalty)
    params = prev_params = np.zeros(n_buckets + 1)
    for step in range(max_iter):
        lookahead = params + step / (step + 3) * (params - prev_params)
        prev_params, params = params, lookahead - learning_rate * compute_gradient(
            lookahead
        )
    return UrlModel(params[:-1].round(6), float(params[-1]), tuple(gram_sizes))


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The matching rule with the longest host plus path applies, with ties broken by list order. If no
    rule matches, ``rule`` is null and the URL is blocked when its probability exceeds
    ``threshold``. A null URL, or one without ``://``, has an empty host and path.
    """
    match_col = unique_column_name(df, "rule")
    host, path = F.col("host"), F.col("path")
    parsed_df = df.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    scored_df = parsed_df.withColumn(
        match_col, _longest_matching_rule(host, path, rules)
    ).withColumns(
        {
            "rule": F.col(match_col)["name"],
            "block_probability": model.block_probability(host, path),
        }
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn(
        "verdict", F.coalesce(F.col(match_col)["verdict"], prediction)
    ).drop(match_col)


def _constant_literal(value: Any, data_type: str) -> Column:
    """Embed a large value as a single expression that the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _ngram_buckets(
    host: Column, path: Column, gram_sizes: Sequence[int], n_buckets: int
) -> Column:
    """Return each n-gram's hash bucket. Boundary markers give even an empty part one n-gram."""

    def hash_ngrams(part_idx: int, part: Column, size: int) -> Column:
        # Use a single regex lookahead pass: taking a substring per position would be quadratic.
        pattern = f"(?s)(?=(.{{{size}}}|^.*))"
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), part, F.lit("$")), F.lit(pattern), 1
        )
        return F.transform(
            ngrams, lambda gram: F.pmod(F.hash(F.lit(part_idx), gram), F.lit(n_buckets))
        )

    parts = enumerate((host, path))
    return F.concat(
        *(hash_ngrams(idx, part, size) for idx, part in parts for size in gram_sizes)
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule, found by looking up the host's domain suffixes."""
    rules_by_host: dict[str, list[dict]] = {}
    for rank, rule in enumerate(
        sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ):
        name = rule.host + rule.path
        entry = {"rank": rank, "path": rule.path, "name": name, "verdict": rule.verdict}
        rules_by_host.setdefault(rule.host, []).append(entry)
    entry_type = "struct<rank: int, path: string, name: string, verdict: string>"
    rule_map = _constant_literal(rules_by_host, f"map<string, array<{entry_type}>>")
    depths = sorted({name.count(".") + 1 for name in rules_by_host}) or [1]
    lookups = [
        F.try_element_at(rule_map, F.substring_index(host, ".", -depth))
        for depth in depths
    ]
    candidates = F.flatten(F.array_compact(F.array(*lookups)))
    return F.array_min(
        F.filter(candidates, lambda entry: path.startswith(entry["path"]))
    )
