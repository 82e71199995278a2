"""Test skew handling: a text that makes up a third of the corpus is not joined in a single task."""

import hashlib

import pytest

from martwright.llm.secret_scan import scan_for_secrets
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.runtime import materialize
from tests.llm.corpora import create_docs_df
from tests.support.sessions import with_settings

# Simulate a large corpus: neither side can be broadcast, and duplicates exceed the skew threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}
OPERATORS = {
    "secrets": scan_for_secrets,
    "token_counts": lambda docs, path: count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model"), path
    ),
    "near_duplicates": lambda docs, _: near_duplicate_groups(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_heavily_duplicated_text_uses_skew_join(spark, tmp_path, name):
    def make_row(index):
        digest = hashlib.sha256(str(index).encode()).hexdigest()
        # The passwords are synthetic test data.
        return (
            int(digest[:15], 16),
            f"password={digest[:8] if index % 3 else 'madeup123'}",
        )

    docs = materialize(
        create_docs_df(spark, [make_row(index) for index in range(12_000)]).repartition(
            4
        )
    )
    with with_settings(spark, LARGE_DATA_CONF):
        result_df = OPERATORS[name](docs, str(tmp_path / "kept"))
        assert len(result_df.collect()) == 12_000
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
