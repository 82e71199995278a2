"""Substring and fuzzy matching implemented as equi-joins to avoid cross joins.

Each operator blocks on short substrings that every true match must share, then verifies the
candidate pairs against the full strings. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANCHOR_LENGTH = 4


def substring_join(
    texts: DataFrame,
    text_column: str,
    terms: DataFrame,
    term_column: str,
    min_length: int = 1,
) -> DataFrame:
    """Join the rows where ``text_column`` contains ``term_column``, ignoring case.

    Nulls and terms shorter than ``min_length`` never match; a higher minimum prevents ``US`` from
    matching ``AUSTRALIA``. The DataFrames must not share a column name.
    """
    text, term = F.col("_haystack"), F.col("_needle")
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(1, _ANCHOR_LENGTH + 1)
    ]
    ngram_index = texts.withColumn("_haystack", F.upper(text_column)).withColumn(
        "_anchor", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    term_prefixes = (
        terms.filter(F.length(term_column) >= min_length)
        .withColumn("_needle", F.upper(term_column))
        .withColumn("_anchor", F.substring(term, 1, _ANCHOR_LENGTH))
    )
    # Force a sort-merge join: Spark estimates the exploded n-grams to be no larger than the source
    # texts and would otherwise broadcast them.
    matches = term_prefixes.join(ngram_index.hint("merge"), "_anchor").filter(
        text.contains(term)
    )
    return matches.select(*texts.columns, *terms.columns)


def edit_distance_join(
    values: DataFrame,
    value_column: str,
    names: DataFrame,
    name_column: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs within ``max_distance`` edits, with their ``distance``.

    Each name is split into ``max_distance + 1`` segments. By the pigeonhole principle, at least one
    segment appears unchanged in a matching value, shifted by at most ``max_distance`` positions
    (Li et al., "Pass-Join", VLDB 2011). The DataFrames must not share a column name.
    """
    num_segments = max_distance + 1
    index, length = F.col("_part"), F.col("_length")
    start = F.floor(index * length / num_segments)
    end = F.floor((index + 1) * length / num_segments)
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))

    def explode_range_around(center: Column) -> Column:
        return F.explode(F.sequence(center - max_distance, center + max_distance))

    def extract_segment(column: str, offset: Column) -> Column:
        return F.substr(column, (offset + 1).cast("int"), (end - start).cast("int"))

    segments = (
        names.withColumn("_length", F.length(name_column))
        .withColumn("_part", segment_indices)
        .withColumn("_segment", extract_segment(name_column, start))
    )
    probes = (
        values.withColumn("_length", explode_range_around(F.length(value_column)))
        .withColumn("_part", segment_indices)
        .withColumn("_offset", explode_range_around(start))
        .filter("_length >= 0 AND _offset >= 0")
        .withColumn("_segment", extract_segment(value_column, F.col("_offset")))
    )
    candidates = probes.join(segments, ["_length", "_part", "_segment"])
    return (
        candidates.select(*values.columns, *names.columns)
        .withColumn("distance", F.levenshtein(value_column, name_column))
        .filter(F.col("distance") <= max_distance)
        .distinct()
    )
