"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a window of words is the smallest hash of the short word n-grams in it. Identical
windows have the same minimiser, and adjacent windows usually do too. Each run of windows sharing a
minimiser (a super-k-mer) is therefore shuffled as one packed string to that minimiser's bucket,
where the windows are sorted and compared exactly (Li and Yan, "MSPKmerCounter", 2015).

Two optimizations limit bucket skew. Identical super-k-mers within an input batch are deduplicated
before the shuffle, so copies and boilerplate are shuffled once per batch. For hot minimisers, which
occur in many distinct contexts, each window is instead bucketed by the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    WorkerSingleton,
    from_buffers,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    to_buffers,
    runs,
    equals_previous,
    split_batches,
    make_struct_array,
)
from martwright.llm.frames import (
    checkpoint_and_free_shuffle,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from martwright.llm.word_code import WordCodec, split_codes
from martwright.llm.words import (
    Words,
    span_coverage_mask,
    find_duplicate_windows,
    hash_words,
    mix64,
    number,
    rolling_hashes,
    segment_sums,
    window_starts,
)

# A position in the corpus. ``tie`` is a text hash that breaks ties between texts with the same id.
_POSITION_COLUMNS = ("id", "tie", "start")
_SPANS_SCHEMA = "id long, tie int, start int, end int"
# Each record is either a super-k-mer (``packed`` is set) or a known duplicate span (``end`` is set).
_SUPER_KMER_SCHEMA = f"bucket int, {_SPANS_SCHEMA}, packed binary"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text string, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    minimiser_words: int = 4,
    table_size: int = 1 << 18,
    hot_contexts: int = 256,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller id, or a smaller start position in the same document. Windows are
    compared on the original input, before any removal. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (half-open word ranges) and ``kept_text``, which omits the removed words and
    their trailing whitespace.

    Nothing is removed from texts that are null, empty or shorter than the window. Rows with the
    same id and text count as one document and get the same result; different texts with the same id
    are ordered by hash. Rows with a null id cannot be ordered, so they are excluded from matching.

    The last three arguments affect only performance. Up to ``table_size`` frequent words get short
    codes, and up to ``table_size`` hot minimisers (seen in ``hot_contexts`` distinct super-k-mers)
    are split across buckets. Increase ``table_size`` until ``1 / table_size`` of the corpus fits in
    a task.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("window and minimiser_words must be positive")
    window_params = (window, min(minimiser_words, window))
    text = sanitize_text(text_col)
    doc_id = F.col(id_col).cast("long")
    doc_key = [doc_id.alias("id"), F.hash(text).alias("tie")]
    corpus = docs.filter(doc_id.isNotNull()).select(*doc_key, text.alias("text"))

    frequent_words, hot_buckets = _find_heavy_hitters(
        corpus, window_params, table_size, hot_contexts
    )
    packer = WorkerSingleton(
        docs.sparkSession, _SuperKmerPacker, window_params, frequent_words, hot_buckets
    )
    records = corpus.mapInArrow(
        lambda batches: packer.get().parcels(batches), _SUPER_KMER_SCHEMA
    )
    bucketed = records.repartition("bucket").sortWithinPartitions("bucket")
    spans = bucketed.mapInArrow(
        lambda batches: _search_buckets(batches, window), _SPANS_SCHEMA
    )

    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    by_document = spans.groupBy(F.struct("id", "tie").alias(key_col))
    doc_spans = checkpoint_and_free_shuffle(
        by_document.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    )
    joined = docs.withColumn(key_col, F.struct(*doc_key)).join(
        doc_spans, key_col, "left"
    )
    return with_struct_fields(
        joined, apply_text_udf(_remove_spans, _RESULT_SCHEMA, text, F.col(spans_col))
    ).drop(key_col, spans_col)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    """Use the low 32 bits as the bucket id, since a minimum hash's high bits are mostly zero."""
    return hashes.astype(np.uint32).view(np.int32)


class _Windows:
    """The sliding word windows of a batch of texts, with their starts, text indices and buckets."""

    def __init__(self, texts: pa.Array, width: int, minimiser_words: int):
        self.width = width
        self.words = Words(texts)
        self.ids, self.distinct = self.words.numbered()
        self.hashes = hash_words(self.distinct)[self.ids]
        self.starts, self.owners = window_starts(self.words.bounds, width)
        positions = np.arange(max(len(self.ids) - minimiser_words + 1, 0))
        ngram_hashes = rolling_hashes(self.hashes, positions, minimiser_words)
        self.buckets = _hash_to_bucket(
            _sliding_minimum(ngram_hashes, width - minimiser_words + 1)[self.starts]
        )

    def content_hashes(self) -> np.ndarray:
        return rolling_hashes(self.hashes, self.starts, self.width)

    def super_kmers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window index of each run with the same text and bucket."""
        return runs(equals_previous(self.owners, self.buckets))


def _find_heavy_hitters(
    corpus: DataFrame,
    window_params: tuple[int, int],
    table_size: int,
    hot_contexts: int,
) -> tuple[pa.Array, pa.Array]:
    """Return the most frequent words and the buckets with the most distinct super-k-mers.

    Both are ranked by their repeat counts within batches, which avoids shuffling the long tail.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["word", "bucket", "repeats"]
        for batch in split_batches(batches):
            windows = _Windows(batch["text"], *window_params)
            repeats = np.bincount(windows.ids) - 1
            words = windows.distinct.filter(repeats > 0)
            yield pa.record_batch(
                [words, pa.nulls(len(words), "int32"), repeats[repeats > 0]], columns
            )

            run_starts, _ = windows.super_kmers()
            super_kmer_hashes = np.add.reduceat(windows.content_hashes(), run_starts)
            distinct_starts = run_starts[
                np.unique(super_kmer_hashes, return_index=True)[1]
            ]
            buckets, counts = np.unique(
                windows.buckets[distinct_starts], return_counts=True
            )
            buckets = buckets[counts > 1]
            repeats = counts[counts > 1] - 1
            yield pa.record_batch(
                [pa.nulls(len(buckets), "binary"), buckets, repeats], columns
            )

    partial_counts = corpus.select("text").mapInArrow(
        count_repeats, "word binary, bucket int, repeats long"
    )
    totals = checkpoint_and_free_shuffle(
        partial_counts.groupBy("word", "bucket").agg(F.sum("repeats").alias("repeats"))
    )

    def collect_top(column: str, min_repeats: int) -> pa.Array:
        candidates = totals.filter(
            F.col(column).isNotNull() & (F.col("repeats") >= min_repeats)
        )
        ranked = candidates.orderBy(F.desc("repeats"), column).limit(table_size)
        return ranked.select(column).toArrow()[column].combine_chunks()

    return collect_top("word", 1), collect_top("bucket", hot_contexts)


def _find_later_occurrences(
    labels: np.ndarray, *position_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of items after their label's first position, and each label's first index."""
    order = np.lexsort((*reversed(position_keys), labels))
    is_group_start = ~equals_previous(labels[order])
    first_indices = order[is_group_start]
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = first_indices[np.cumsum(is_group_start) - 1]
    return (
        np.logical_or.reduce([key != key[first_occurrence] for key in position_keys]),
        first_indices,
    )


def _merge_adjacent_spans(
    ids: np.ndarray, text_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge each span into the previous one if it extends that span in the same document."""
    extends_previous = equals_previous(ids, text_hashes)
    extends_previous[1:] &= (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= ends[:-1])
        & (ends[:-1] <= ends[1:])
    )
    run_starts, run_ends = runs(extends_previous)
    bounds = [starts[run_starts].astype(np.int32), ends[run_ends].astype(np.int32)]
    return pa.record_batch(
        [ids[run_starts], text_hashes[run_starts], *bounds], [*_POSITION_COLUMNS, "end"]
    )


class _SuperKmerPacker:
    """Splits texts into super-k-mers and encodes them for the shuffle."""

    def __init__(
        self,
        window_params: tuple[int, int],
        frequent_words: pa.Array,
        hot_buckets: pa.Array,
    ):
        self._shape = window_params
        self._code = WordCodec(frequent_words)
        self._hot = hot_buckets

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["bucket", *_POSITION_COLUMNS, "end", "packed"]
        for batch in split_batches(batches):
            windows = _Windows(batch["text"], *self._shape)
            is_hot = pc.is_in(windows.buckets, self._hot).to_numpy(False)
            if is_hot.any():
                windows.buckets[is_hot] = _hash_to_bucket(
                    windows.content_hashes()[is_hot]
                )

            run_starts, run_ends = windows.super_kmers()
            text_indices, lengths = (
                windows.owners[run_starts],
                run_ends - run_starts + windows.width,
            )
            word_ids = windows.ids[concat_ranges(windows.starts[run_starts], lengths)]
            data, offsets = to_buffers(
                self._code.encode(windows.distinct).take(word_ids)
            )
            packed = from_buffers(data, offsets[lengths_to_offsets(lengths)])

            starts = (
                windows.starts[run_starts] - windows.words.bounds[text_indices]
            ).astype(np.int32)
            position_keys = [
                batch["id"].to_numpy()[text_indices],
                batch["tie"].to_numpy()[text_indices],
                starts,
            ]
            is_duplicate, first_indices = _find_later_occurrences(
                number(packed)[0], *position_keys
            )
            header = [
                array[first_indices]
                for array in (windows.buckets[run_starts], *position_keys)
            ]
            yield pa.record_batch(
                [
                    *header,
                    pa.nulls(len(first_indices), "int32"),
                    packed.take(first_indices),
                ],
                columns,
            )

            spans = _merge_adjacent_spans(
                *(array[is_duplicate] for array in (*position_keys, starts + lengths))
            )
            span_buckets = _hash_to_bucket(mix64(spans["id"].to_numpy()))
            yield pa.record_batch(
                [span_buckets, *spans.columns, pa.nulls(len(spans), "binary")], columns
            )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a stream of records sorted by bucket.

    Only the last bucket of a batch can continue into the next. Its super-k-mers are carried over
    only if they contain the first occurrence of a window, so memory usage scales with the number of
    distinct windows in a bucket.
    """
    pending, n_carried = [], 0
    for batch in batches:
        is_known_duplicate = batch["packed"].is_null()
        yield batch.filter(is_known_duplicate).select([*_POSITION_COLUMNS, "end"])
        pending.append(batch.filter(pc.invert(is_known_duplicate)))
        if sum(map(len, pending)) > 2 * n_carried:
            super_kmers = pa.concat_batches(pending)
            spans, has_first_occurrence = _find_duplicate_spans(super_kmers, width)
            yield spans
            buckets = super_kmers["bucket"].to_numpy()
            pending = [
                super_kmers.filter(has_first_occurrence & (buckets == buckets[-1]))
            ]
            n_carried = len(pending[0])
    if sum(map(len, pending)) > n_carried:
        yield _find_duplicate_spans(pa.concat_batches(pending), width)[0]


def _find_duplicate_spans(
    super_kmers: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans of duplicate windows, and a mask of super-k-mers with a first occurrence."""
    words, bounds = split_codes(super_kmers["packed"])
    starts, row_indices = window_starts(bounds, width)
    repeated, labels = find_duplicate_windows(words, starts, width)
    repeated_rows = row_indices[repeated]
    ids, text_hashes, offsets = (
        super_kmers[name].to_numpy()[repeated_rows] for name in _POSITION_COLUMNS
    )
    positions = offsets + starts[repeated] - bounds[repeated_rows]
    is_later, _ = _find_later_occurrences(labels, ids, text_hashes, positions)
    spans = _merge_adjacent_spans(
        ids[is_later],
        text_hashes[is_later],
        positions[is_later],
        positions[is_later] + width,
    )
    return spans, np.bincount(
        repeated_rows[is_later], minlength=len(super_kmers)
    ) < np.bincount(row_indices)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans, which may overlap, from each text and return ``_RESULT_SCHEMA`` structs."""
    words = Words(texts)
    text_indices = words.owners()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    base_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = span_coverage_mask(
        base_offsets + starts, base_offsets + ends, len(text_indices)
    )

    run_starts, run_ends = runs(equals_previous(text_indices, is_removed))
    run_starts, run_stops = (
        run_starts[is_removed[run_starts]],
        run_ends[is_removed[run_starts]] + 1,
    )
    run_text_indices = text_indices[run_starts]
    next_word_starts = np.append(words.starts, len(words.data))[run_stops]
    removed_lengths = (
        np.minimum(next_word_starts, words.offsets[run_text_indices + 1])
        - words.starts[run_starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[run_starts], removed_lengths)] = False

    span_offsets = np.searchsorted(run_text_indices, np.arange(len(texts) + 1))
    kept_texts = from_buffers(
        words.data[keep_mask],
        words.offsets - lengths_to_offsets(removed_lengths)[span_offsets],
    )
    positions = make_struct_array(
        start=run_starts - words.bounds[run_text_indices],
        end=run_stops - words.bounds[run_text_indices],
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=segment_sums(is_removed, words.bounds),
        kept_text=kept_texts.view(pa.string()),
        removed_spans=pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), positions
        ),
    )
