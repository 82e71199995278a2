"""Apply streaming corrections to the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import line_amount
from martwright.plans.sales import ORDER_PARTITIONING, LINE_KEY, MEASURES, orders
from martwright.plans.star.facts import by_line
from martwright.runtime import materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_stream, read_source_tables
from martwright.streaming.sinks import start_stream

FACTS = "live/corrected_sales"

# A fact's state columns, ordered so that the later correction is greater in a struct comparison.
_STATE_COLUMNS = ("corrected_at", "correction_id", *MEASURES)


def apply_corrections(
    store: Store,
    tables: Tables,
    lines: DataFrame,
    interval: str | None = None,
    partitioning: str = ORDER_PARTITIONING,
) -> StreamingQuery:
    """Update the measures of existing facts with their latest correction. No rows are inserted.

    Each fact records which correction was applied, so an older one that arrives late only
    increments the correction count.
    """

    def process_batch(target: Store, batch_df: DataFrame) -> None:
        ordering_key = F.struct("corrected_at", "correction_id")
        latest_corrections_df = (
            batch_df.dropna()
            .withColumnsRenamed(
                {"loaded_at": "corrected_at", "row_id": "correction_id"}
            )
            .groupBy(*LINE_KEY)
            .agg(
                F.max_by(F.struct(*_STATE_COLUMNS), ordering_key).alias("offer"),
                F.count("*").alias("offers"),
            )
            .join(tables["products"].select("product_id"), "product_id")
        )
        corrected_df = (
            target.read(FACTS, near=batch_df)
            .join(latest_corrections_df, LINE_KEY)
            .withColumn("state", F.greatest("offer", F.struct(*_STATE_COLUMNS)))
            .selectExpr(*LINE_KEY, "state.*", "corrections + offers AS corrections")
        )
        target.upsert(FACTS, materialize(corrected_df), LINE_KEY)

    if not store.exists(FACTS):
        details_df = tables["order_details"]
        initial_facts_df = by_line(
            details_df.join(orders(tables), "order_id"), details_df
        ).selectExpr(
            *LINE_KEY,
            "CAST(NULL AS timestamp_ntz) AS corrected_at",
            "bigint(NULL) AS correction_id",
            *MEASURES,
            "0L AS corrections",
        )
        store.replace(FACTS, initial_facts_df, partitioning=partitioning)
    return start_stream(store, "fact_corrections", lines, process_batch, interval)


def corrected_facts(store: Store) -> DataFrame:
    """Return the stored facts with their amount, correction count and latest correction time."""
    amount = line_amount().cast("double").alias("amount")
    return store.read(FACTS).select(
        *LINE_KEY, *MEASURES, amount, "corrections", "corrected_at"
    )


def stream_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delta lines as corrections to the initial load and return the resulting facts."""
    store = Store.fresh(spark, "stream-corrections")
    lines = read_source_stream(spark, data_dir, "order_details_delta")
    apply_corrections(
        store, read_source_tables(spark, data_dir), lines
    ).awaitTermination()
    return corrected_facts(store)
