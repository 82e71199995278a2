"""Append-only result tables keyed by content digest, used to avoid reprocessing the same content.

Ledger rows are independent of each other. A partially failed append or concurrent appends can at
worst cause recomputation or duplicate rows, so readers must ignore duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def content_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current ledger at ``path``, or return an empty DataFrame if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return (
            spark.range(0)
            .select(F.from_json(F.lit("{}"), schema).alias("row"))
            .select("row.*")
        )


def join_content(digests_df: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Join each digest's ``content`` onto ``digests_df``, a materialized table unique on ``digest``.

    Texts are deduplicated map-side, so there is no skew even if one text is a third of the corpus.
    If ``digests_df`` is small enough to broadcast, Spark pushes the semi-join down to the scan,
    and only matching texts are shuffled.
    """
    texts_df = docs.select(content_digest(text).alias("digest"), text.alias("content"))
    deduped_df = texts_df.groupBy("digest").agg(F.min("content").alias("content"))
    return deduped_df.join(digests_df, "digest", "left_semi").join(digests_df, "digest")
