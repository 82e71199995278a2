"""Test that flagging documents returns the same rows whether or not the IDs are broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm.frames import flag_by_ids
from tests.llm.corpora import create_docs_df


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_flags_matching_rows_without_duplicating_them(spark, broadcast_ids):
    docs = create_docs_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    ).withColumn("good", F.lit("x"))
    ids_df = create_docs_df(spark, [(1, ""), (1, ""), (3, ""), (None, "")]).select(
        "doc_id"
    )
    rows = flag_by_ids(docs, ids_df, "good", broadcast_ids).collect()
    assert Counter(map(tuple, rows)) == {
        (1, "a", True): 2,
        (2, "b", None): 1,
        (None, "c", None): 1,
    }
