"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models use the same smoothing and vocabulary: all lowercased words in the corpus, plus
an end-of-text token. The background model is trained on all documents, and the target model on
those flagged as target examples. With ``V`` words, ``N`` tokens and a prior weight ``a``,

    P(w | v) = (count(v w) + a * (count(w) + 1) / (N + V)) / (count(v) + a).

Scoring is leave-one-out: a token is excluded from the counts of any model trained on it, so a text
gains nothing from memorisation. Duplicates still count, so deduplicate the corpus before scoring.

Counts are not pruned, so the models grow with the corpus and are never collected on one node. The
most frequent words and bigrams (the head) are broadcast and scored map-side. All other tokens (the
tail) are shuffled so that equal tokens land in the same shard, where they are counted and scored.
This keeps hot keys out of the shards. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import WorkerSingleton, split_batches, sum_count_vectors
from martwright.llm.bundles import serialize_by_shard, deserialize_records
from martwright.llm.frames import checkpoint_and_free_shuffle, sanitize_text
from martwright.llm.words import Words, hash_words, mix64, number

_DOCUMENT_FIELDS = [("id", "<i8"), ("no_id", "?")]
_TOKEN_DTYPE = np.dtype(
    [*_DOCUMENT_FIELDS, ("in_target", "?"), ("word", "<i8"), ("previous", "<i8")]
)
_LOSS_DTYPE = np.dtype(
    [*_DOCUMENT_FIELDS, ("tokens", "<i4"), ("target", "<f4"), ("background", "<f4")]
)
_SHARD_SCHEMA = "shard long, records binary, scored boolean"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prior_weight: float = 100.0,
    head_size: int = 1 << 18,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Score every document against the rows for which ``in_target`` is true.

    Returns one row per id: ``doc_id``, ``n_tokens``, ``target_entropy`` and ``background_entropy``
    in bits per token, and their difference as ``score``. Lower scores are closer to the target.
    Rows with the same id, including null, are scored as one document. A null or empty text consists
    of just the end-of-text token. If there are no target rows, the target model is uniform.

    The last two arguments only affect performance. The head holds up to ``head_size`` words and as
    many bigrams; increase it until the total token count divided by ``head_size`` fits in a shard
    of ``shard_tokens``.
    """
    corpus = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
        sanitize_text(text_col).alias("text"),
    )
    spark = docs.sparkSession
    head, word_counts, totals, vocab_size = _count_words(corpus, head_size)
    head_index = WorkerSingleton(spark, _FrequentNgramIndex, *head)
    bigram_counts = sum_count_vectors(
        corpus, lambda batches: head_index.get().count(batches), 2 * len(head[1])
    )
    counts = word_counts, bigram_counts.reshape(2, -1), totals, vocab_size
    num_shards = int(totals[1]) // shard_tokens + 1
    models = WorkerSingleton(
        spark, _LanguageModels, head, counts, prior_weight, num_shards
    )

    sharded = corpus.mapInArrow(
        lambda batches: models.get().score_head(batches), _SHARD_SCHEMA
    )
    losses = sharded.groupBy("shard").applyInArrow(
        lambda shard: models.get().score_tail(shard), _SHARD_SCHEMA
    )
    scores = losses.groupBy("shard").applyInArrow(_compute_entropies, _SCORES_SCHEMA)
    return scores.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


class _TokenizedSlice:
    """The tokens of a batch slice, encoded as indices into the hashes of its distinct words."""

    def __init__(self, batch: pa.RecordBatch):
        words = Words(pc.utf8_lower(batch["text"]))
        ids, distinct_words = words.numbered()
        self.hashes = hash_words(
            pa.concat_arrays([distinct_words, pa.array([b""])])
        ).view(np.int64)
        # Each end-of-text token also serves as the context for the first word of the next text.
        self.ids = np.insert(ids, words.bounds[1:], len(distinct_words))
        self.owners = np.repeat(np.arange(len(batch)), words.counts + 1)
        self.in_target = batch["in_target"].to_numpy(False)[self.owners]


def _count_by_corpus(keys: np.ndarray, in_target: np.ndarray, size: int) -> np.ndarray:
    """Count occurrences of each key: row 0 for the target corpus, row 1 for the background."""
    return np.stack(
        [
            np.bincount(corpus_keys, minlength=size)
            for corpus_keys in (keys[in_target], keys)
        ]
    )


def _find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _hash_bigrams(previous_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(previous_words) ^ words.astype(np.uint64)).view(np.int64)


def _count_words(
    corpus: DataFrame, head_size: int
) -> tuple[tuple, np.ndarray, np.ndarray, int]:
    """Return the head (words and bigrams), its word counts, token totals and vocabulary size.

    Head bigrams are selected by how often they repeat within slices; their exact counts require
    another pass.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "previous", "target", "background"]
        for tokens in map(_TokenizedSlice, split_batches(batches)):
            size = len(tokens.hashes)
            slice_counts = _count_by_corpus(tokens.ids, tokens.in_target, size)
            yield pa.record_batch(
                [tokens.hashes, pa.nulls(size, "int64"), *slice_counts], names
            )
            keys = tokens.ids.astype(np.int64) * size + np.roll(tokens.ids, 1)
            unique_keys, key_counts = np.unique(keys, return_counts=True)
            word_ids = np.divmod(unique_keys[key_counts > 1], size)
            repeats = key_counts[key_counts > 1] - 1
            yield pa.record_batch(
                [*tokens.hashes[np.stack(word_ids)], 0 * repeats, repeats], names
            )

    sums = [F.sum(name).alias(name) for name in ("target", "background")]
    partial_counts = corpus.mapInArrow(
        count_ngrams, "word long, previous long, target long, background long"
    )
    counts = checkpoint_and_free_shuffle(
        partial_counts.groupBy("word", "previous").agg(*sums)
    )
    words = counts.filter("previous IS NULL")
    bigrams = counts.filter("previous IS NOT NULL")
    *totals, vocab_size = words.agg(*sums, F.count("*")).fillna(0).first()

    def collect_most_frequent(df: DataFrame, *columns: str) -> list[np.ndarray]:
        ranked = df.orderBy(F.desc("background"), "word", "previous").limit(head_size)
        return [
            column.to_numpy() for column in ranked.select(*columns).toArrow().columns
        ]

    head_words, *word_counts = collect_most_frequent(
        words, "word", "target", "background"
    )
    ranks = np.stack(
        [
            _find_indices(hashes, head_words)
            for hashes in collect_most_frequent(bigrams, "previous", "word")
        ]
    )
    head_bigrams = _hash_bigrams(*ranks[:, (ranks >= 0).all(axis=0)])
    return (
        (head_words, head_bigrams),
        np.stack(word_counts),
        np.array(totals),
        vocab_size,
    )


class _FrequentNgramIndex:
    """Lookup index for the most frequent words and bigrams."""

    def __init__(self, words: np.ndarray, bigrams: np.ndarray):
        self._words, self._pairs = words, bigrams

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a slice's token records and each token's head bigram index, or -1 if it has none.

        Head words are encoded by rank, and tail words by their hash with the sign bit set.
        """
        tokens = _TokenizedSlice(batch)
        ranks = _find_indices(tokens.hashes, self._words)
        words = np.where(ranks < 0, tokens.hashes | np.int64(-1 << 63), ranks)[
            tokens.ids
        ]
        records = np.empty(len(words), _TOKEN_DTYPE)
        records["id"] = batch["id"].fill_null(0).to_numpy()[tokens.owners]
        records["no_id"] = batch["id"].is_null().to_numpy(False)[tokens.owners]
        records["in_target"] = tokens.in_target
        records["word"], records["previous"] = words, np.roll(words, 1)
        return records, _find_indices(
            _hash_bigrams(np.roll(words, 1), words), self._pairs
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for tokens, bigram_ids in map(self.read, split_batches(batches)):
            in_head = bigram_ids >= 0
            yield _count_by_corpus(
                bigram_ids[in_head], tokens["in_target"][in_head], len(self._pairs)
            ).ravel()


class _LanguageModels:
    """The broadcast part of both models. Count arrays have a target row and a background row."""

    def __init__(
        self, head: tuple, counts: tuple, prior_weight: float, num_shards: int
    ):
        self._head = _FrequentNgramIndex(*head)
        self._prior = prior_weight
        self._shards = num_shards
        self._word_counts, self._pair_counts, self._totals, self._vocabulary = counts

    def score_head(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the losses of head bigrams and the remaining unscored tokens, serialised by shard.

        Tokens of a tail word are partitioned by word, because the shard has to count that word.
        Tokens of a head word are partitioned by bigram.
        """
        for tokens, bigram_ids in map(self._head.read, split_batches(batches)):
            head_tokens = tokens.compress(bigram_ids >= 0)
            tail_tokens = tokens.compress(bigram_ids < 0)
            bigram_counts = self._pair_counts[:, bigram_ids[bigram_ids >= 0]]
            yield self._losses(
                head_tokens, self._word_counts[:, head_tokens["word"]], bigram_counts
            )
            bigram_keys = _hash_bigrams(tail_tokens["previous"], tail_tokens["word"])
            yield self._bundles(
                tail_tokens,
                np.where(tail_tokens["word"] < 0, tail_tokens["word"], bigram_keys),
                False,
            )

    def score_tail(self, shard: pa.Table) -> pa.Table:
        """Count and score one shard's tokens. Already computed losses pass through unchanged."""
        tokens = deserialize_records(
            shard["records"].filter(pc.invert(shard["scored"])), _TOKEN_DTYPE
        )

        def count_in_shard(keys: np.ndarray) -> np.ndarray:
            indices, distinct_keys = number(keys)
            return _count_by_corpus(
                indices, tokens["in_target"], len(distinct_keys)
            ).take(indices, axis=1)

        word_counts = count_in_shard(tokens["word"])
        in_head = tokens["word"] >= 0
        word_counts[:, in_head] = self._word_counts[:, tokens["word"][in_head]]
        bigram_counts = count_in_shard(
            _hash_bigrams(tokens["previous"], tokens["word"])
        )
        losses = pa.table(self._losses(tokens, word_counts, bigram_counts))
        return pa.concat_tables(
            [losses, shard.filter(shard["scored"]).cast(losses.schema)]
        )

    def _losses(
        self, tokens: np.ndarray, words: np.ndarray, bigrams: np.ndarray
    ) -> pa.RecordBatch:
        """Compute each document's loss in bits on these tokens from their word and bigram counts.

        Every token in a text is also the context of exactly one token, so each denominator can be
        attributed to the context token. A token's loss then needs no count of the previous word.
        """
        bits = []
        for model_index, self_count in enumerate(
            (tokens["in_target"].astype(float), 1.0)
        ):
            loo_counts = words[model_index] - self_count
            prior = (loo_counts + 1) / (
                self._totals[model_index] - self_count + self._vocabulary
            )
            bits.append(
                np.log2(
                    (loo_counts + self._prior)
                    / (bigrams[model_index] - self_count + self._prior * prior)
                )
            )
        totals = _sum_by_document(tokens, np.ones(len(tokens)), *bits)
        losses = np.rec.fromarrays(totals, dtype=_LOSS_DTYPE).view(np.ndarray)
        return self._bundles(losses, losses["id"], True)

    def _bundles(
        self, records: np.ndarray, keys: np.ndarray, scored: bool
    ) -> pa.RecordBatch:
        shard_ids = (mix64(keys) % np.uint64(self._shards)).astype(
            np.min_scalar_type(self._shards)
        )
        shard_ids, payloads = serialize_by_shard(records, shard_ids)
        scored_flags = np.full(len(shard_ids), scored)
        return pa.record_batch(
            [shard_ids, payloads, scored_flags], ["shard", "records", "scored"]
        )


def _sum_by_document(records: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Group records by document and return the ids, null-id flags and the sum of each column."""
    ids = pa.array(records["id"].copy(), mask=records["no_id"].copy())
    encoded = ids.dictionary_encode(null_encoding="encode")
    doc_ids = encoded.dictionary
    indices = encoded.indices.to_numpy()
    sums = [np.bincount(indices, column) for column in columns]
    return [doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(False), *sums]


def _compute_entropies(shard: pa.Table) -> pa.Table:
    losses = deserialize_records(shard["records"], _LOSS_DTYPE)
    columns = (losses[name] for name in ("tokens", "target", "background"))
    ids, null_mask, n_tokens, target_bits, background_bits = _sum_by_document(
        losses, *columns
    )
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=null_mask),
            "n_tokens": n_tokens.astype(np.int64),
            "target_entropy": target_bits / n_tokens,
            "background_entropy": background_bits / n_tokens,
        }
    )
