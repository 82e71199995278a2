"""Match country names in the sales tables to the external country statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import strip_whitespace
from martwright.mart import logged_run
from martwright.operators import checks
from martwright.operators.matching import edit_distance_join
from martwright.operators.rows import with_match_flag, distinct_keys, union_all
from martwright.plans.sales import (
    ADDRESS_TABLES,
    get_country_column,
    standard_country,
    standardize_country_names,
)
from martwright.runtime import ParallelTasks, materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

COUNTRY_LINKS = "reports/country_links"
MAX_SUGGESTION_DISTANCE = 2


def country_mentions(
    tables: Tables, table_names: Iterable[str] = ADDRESS_TABLES
) -> DataFrame:
    """Return ``table_name`` and the raw ``country`` for every row with a non-null country."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{get_country_column(tables[name])} AS country"
        )
        for name in table_names
    ).filter("country IS NOT NULL")


def country_links(tables: Tables) -> DataFrame:
    """Flag whether each table's country names match the statistics before and after recoding."""
    reference_names = tables["country_stats"].select(
        strip_whitespace("country").alias("_name")
    )
    country_counts = (
        country_mentions(tables)
        .groupBy("table_name", "country")
        .agg(F.count("*").alias("row_count"))
    )
    links = country_counts.select(
        "table_name",
        "country",
        standard_country("country").alias("standard_country"),
        "row_count",
    )
    for column, flag in (
        ("country", "matched_before"),
        ("standard_country", "matched_after"),
    ):
        stripped_df = links.withColumn("_name", strip_whitespace(column))
        links = with_match_flag(
            stripped_df, distinct_keys(reference_names, "_name"), flag
        ).drop("_name")
    return links


def unmatched_results(links: DataFrame) -> DataFrame:
    """Check for distinct unmatched names, per table and overall, before and after recoding."""
    names = links.selectExpr(
        "table_name",
        "stack(2, 'unmatched_countries_before', country, matched_before, "
        "'unmatched_countries_after', standard_country, matched_after) "
        "AS (check_name, name, matched)",
    ).select(
        F.explode(F.array("table_name", F.lit("all_tables"))).alias("entity"),
        "check_name",
        strip_whitespace("name").alias("name"),
        "matched",
    )
    check_counts = (
        names.distinct()
        .groupBy("entity", "check_name")
        .agg(
            F.count("*").alias("total"),
            F.count_if(~F.col("matched")).alias("violations"),
        )
    )
    return checks.apply_grading(
        check_counts, checks.grade_on_any_violation(checks.WARNING)
    )


def link_countries(store: Store, tables: Tables) -> DataFrame:
    """Write the four address tables with standardized country names, and report unmatched names."""
    with logged_run(store, "link_country_data") as run, ParallelTasks(
        store.spark
    ) as tasks:
        for name in ADDRESS_TABLES:
            tasks.submit(
                store.replace, f"linked/{name}", standardize_country_names(tables[name])
            )
        links = store.written(store.replace(COUNTRY_LINKS, country_links(tables)))
        run.record(unmatched_results(links))
    return links


def link_country_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize country names, and list which spellings match the statistics before and after."""
    return link_countries(
        Store.fresh(spark, "link-countries"), read_source_tables(spark, data_dir)
    )


def count_unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct unmatched country names, per table and overall, before and after recoding."""
    results = unmatched_results(country_links(read_source_tables(spark, data_dir)))
    return results.selectExpr(
        "entity AS table_name",
        "check_name",
        "total AS names",
        "violations AS unmatched",
        "status",
    )


def suggest_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest reference name within edit distance 2 for each unmatched country.

    Case and surrounding whitespace are ignored. Suggestions are candidates for the recode list.
    """
    tables = read_source_tables(spark, data_dir)
    reference_names = tables["country_stats"].select("country").dropna().distinct()
    grouped_by_country = standardize_country_names(country_mentions(tables)).groupBy(
        "country"
    )
    unmatched_df = materialize(
        grouped_by_country.agg(F.count("*").alias("row_count")).join(
            reference_names, "country", "left_anti"
        )
    )
    normalized_name = F.lower(strip_whitespace("country"))
    candidates = edit_distance_join(
        unmatched_df.select("country", normalized_name.alias("spelling")),
        "spelling",
        reference_names.select(
            F.col("country").alias("suggestion"), normalized_name.alias("name")
        ),
        "name",
        MAX_SUGGESTION_DISTANCE,
    )
    best_matches = candidates.groupBy("country").agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return unmatched_df.join(best_matches, "country", "left").select(
        "country", "row_count", "best.suggestion", "best.distance"
    )
