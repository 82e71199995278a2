"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as top-level columns."""
    temp_name = unique_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete the shuffle files that produced it.

    Spark otherwise keeps them until garbage collection, so a multi-step job needs disk space for
    every step at once. The config is session-wide: a query started concurrently by another thread
    also deletes its shuffle files when it finishes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def flag_by_ids(
    docs: DataFrame, ids_df: DataFrame, flag_col: str, broadcast_ids: int = 2_000_000
) -> DataFrame:
    """Add ``flag_col`` to ``docs``: true for rows that match ``ids_df``, and null otherwise.

    The result can be read repeatedly without a shuffle. Up to ``broadcast_ids`` integer ids are
    broadcast; above that, the documents are shuffled once and the join result is checkpointed.
    """
    flags_df = checkpoint_and_free_shuffle(
        ids_df.distinct().withColumn(flag_col, F.lit(True))
    )
    if flags_df.count() <= broadcast_ids:
        return docs.drop(flag_col).join(F.broadcast(flags_df), ids_df.columns, "left")
    return checkpoint_and_free_shuffle(
        docs.drop(flag_col).join(flags_df, ids_df.columns, "left")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)
