"""Tests that token counts match the libraries and are cached per distinct text and tokenizer."""

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm.frames import sanitize_text
from martwright.llm.ledger import content_digest, join_content
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.runtime import materialize
from tests.llm.corpora import collect_by_id, create_docs_df, generate_mixed_corpus

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def test_cache_supports_multiple_tokenizers(spark, tmp_path):
    sentencepiece_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECES)
    )
    byte_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    encoders = {
        PIECES: sentencepiece_tokenizer.encode,
        BYTES: lambda t: byte_tokenizer.encode(t, add_special_tokens=False),
    }
    rows = generate_mixed_corpus()
    cache_path = str(tmp_path / "cache")
    for name, encode in encoders.items():
        counts_df = count_tokens(
            create_docs_df(spark, rows), resolve_tokenizer_path(name), cache_path
        )
        assert collect_by_id(counts_df, "n_tokens") == {
            i: len(encode(text or "")) for i, text in rows
        }
    assert spark.read.parquet(cache_path).count() == 2 * len(
        {text or "" for _, text in rows}
    )


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path):
    seed_cache_path = str(tmp_path / "first")
    cache_path = str(tmp_path / "second")
    count_tokens(
        create_docs_df(spark, [(1, "known")]),
        resolve_tokenizer_path(PIECES),
        seed_cache_path,
    )
    # Store a deliberately wrong count twice to verify that hits come from the cache, not the tokenizer.
    fake_entry_df = spark.read.parquet(seed_cache_path).selectExpr(
        "digest", "tokenizer", "99L AS n_tokens"
    )
    fake_entry_df.union(fake_entry_df).write.parquet(cache_path)
    docs_df = create_docs_df(
        spark, [(1, "known"), (2, "new"), (2, "new"), (None, "new")]
    )
    for _ in range(2):
        counts_df = count_tokens(docs_df, resolve_tokenizer_path(PIECES), cache_path)
        assert sorted(row.n_tokens for row in counts_df.collect()) == [1, 1, 1, 99]
        assert spark.read.parquet(cache_path).count() == 3


def test_small_cache_miss_set_is_semi_joined_before_shuffle(spark):
    docs_df = materialize(create_docs_df(spark, generate_mixed_corpus()))
    cache_misses_df = materialize(
        docs_df.limit(1).select(content_digest(sanitize_text("text")).alias("digest"))
    )
    joined_df = join_content(cache_misses_df, docs_df, sanitize_text("text"))
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
