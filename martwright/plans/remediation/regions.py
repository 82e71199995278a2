"""Fill missing regions from a customer's country and city.

Country names are not standardised first. Matching runs on distinct values, and the results are
joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import is_null_or_empty
from martwright.operators.matching import substring_join
from martwright.operators.repairs import (
    repair,
    repair_method,
    trace_of,
    value_before_repair,
    was_repaired,
    drop_repair_metadata,
)
from martwright.operators.rows import get_latest_records, build_lookup_table, union_all
from martwright.plans.ingest.countries import country_mentions
from martwright.plans.sales import ADDRESS_TABLES
from martwright.plans.star.dimensions import customer_dimension
from martwright.plans.star.load import DIM_CUSTOMER
from martwright.runtime import materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

# Fallback region per entity for rows whose country is not in the region mapping.
DEFAULT_REGIONS = {
    "customers": "International Region",
    "customers_delta": "Unknown Region",
    "suppliers": "Business Region",
    "employees": "Corporate Region",
}
# Fallback region for countries that are in the country statistics but not in the region mapping.
UNMAPPED_REGION = "Global Region"
# Repair method logged when a customer version is patched in place.
PATCH_METHOD = "latest_delta"


def _get_valid_region_mappings(tables: Tables) -> DataFrame:
    return tables["country_region"].filter("name != '' AND region != ''")


def _build_region_lookup(
    tables: Tables, country_column: str, region_column: str
) -> DataFrame:
    """Build a region lookup with the given column names, keeping each country's first entry."""
    first_region = F.min_by("region", "position").alias("region")
    return build_lookup_table(
        _get_valid_region_mappings(tables), ["name"], first_region
    ).toDF(country_column, region_column)


def _match_countries_by_substring(countries_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the first mapping entry per ``country`` where either name contains the other."""
    mappings_df = _get_valid_region_mappings(tables)
    matches_df = union_all(
        [
            substring_join(mappings_df, "name", countries_df, "country"),
            substring_join(countries_df, "country", mappings_df, "name"),
        ]
    )
    first_match = F.min_by(F.struct("name", "region"), "position")
    return build_lookup_table(matches_df, ["country"], first_match.alias("entry"))


def _join_country_stats_match(
    df: DataFrame, probes: DataFrame, tables: Tables
) -> DataFrame:
    """Add ``matched_country`` and ``matched_region`` for the countries and cities in ``probes``.

    A country in the statistics matches if its name contains the row's country or its largest city
    contains the row's city. If several match, the lexicographically smallest name is used.
    """
    stats_df = tables["country_stats"].dropna(subset="country")
    for column, stats_column in (("country", "country"), ("city", "largest_city")):
        candidates_df = stats_df.selectExpr(
            "country AS listed", f"{stats_column} AS text"
        )
        matches_df = substring_join(
            candidates_df, "text", probes.select(column).distinct(), column
        )
        first_match_df = build_lookup_table(
            matches_df, [column], F.min("listed").alias(f"_by_{column}")
        )
        df = df.join(first_match_df, column, "left")
    region = F.coalesce("matched_region", F.lit(UNMAPPED_REGION))
    return (
        df.withColumn("matched_country", F.least("_by_country", "_by_city"))
        .join(
            _build_region_lookup(tables, "matched_country", "matched_region"),
            "matched_country",
            "left",
        )
        .withColumn(
            "matched_region", F.when(F.col("matched_country").isNotNull(), region)
        )
    )


def map_regions(tables: Tables, entity: str) -> DataFrame:
    """Fill the entity's missing regions from the region mapping, falling back to its default."""
    df = tables[entity]
    mapped_df = df.join(
        _build_region_lookup(tables, "country", "_mapped"), "country", "left"
    )
    region = F.coalesce("_mapped", F.lit(DEFAULT_REGIONS[entity]))
    method = F.when(F.col("_mapped").isNull(), "default").otherwise("mapped")
    repaired_df = repair(
        mapped_df, "region", is_null_or_empty("region"), region, method
    )
    return repaired_df.select(*df.columns, trace_of("region"))


def infer_regions(tables: Tables) -> DataFrame:
    """Deduplicate customers and fill missing regions using the first of four methods to match."""
    customers_df = tables["customers"]
    missing_region_df = customers_df.filter(is_null_or_empty("region"))
    candidates_df = (
        customers_df.dropDuplicates(["customer_id"])
        .join(_build_region_lookup(tables, "country", "_mapped"), "country", "left")
        .join(
            _match_countries_by_substring(
                missing_region_df.select("country").distinct(), tables
            ),
            "country",
            "left",
        )
        .transform(_join_country_stats_match, missing_region_df, tables)
    )
    region_by_method = {
        "DIRECT_MAPPING": F.col("_mapped"),
        "FUZZY_MATCHING": F.col("entry.region"),
        "WORLD_DATA_ENRICHMENT": F.col("matched_region"),
        "DEFAULT_ASSIGNMENT": F.lit(DEFAULT_REGIONS["customers"]),
    }
    method = F.coalesce(
        *(F.when(region.isNotNull(), name) for name, region in region_by_method.items())
    )
    region = F.coalesce(*region_by_method.values())
    repaired_df = repair(
        candidates_df, "region", is_null_or_empty("region"), region, method
    )
    return repaired_df.select(*customers_df.columns, trace_of("region"))


def patch_regions(dimension_df: DataFrame, repaired_updates_df: DataFrame) -> DataFrame:
    """Update current customer versions in place with imputed regions.

    Applies to customers whose latest update had its region imputed. Without the patch, the imputed
    region alone would be detected as a change and create a new SCD2 version.
    """
    imputed_region = F.when(was_repaired("region"), F.col("region")).alias("_patch")
    updates_df = repaired_updates_df.select(
        "customer_id", "loaded_at", "row_id", imputed_region
    )
    patches_df = get_latest_records(
        updates_df, ["customer_id"], ["loaded_at", "row_id"]
    ).select("customer_id", "_patch")
    joined_df = dimension_df.join(patches_df, "customer_id", "left")
    patched_df = repair(
        joined_df, "region", F.col("is_current"), F.col("_patch"), PATCH_METHOD
    )
    return patched_df.select(*dimension_df.columns, trace_of("region"))


def fill_region_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kept, mapped or default region of every delta customer, supplier and employee."""
    tables = read_source_tables(spark, data_dir)
    return union_all(
        map_regions(tables, entity).select(
            F.lit(entity).alias("entity"),
            F.col(tables[entity].columns[0]).alias("id"),
            value_before_repair("region").alias("old_region"),
            "region",
            F.coalesce(repair_method("region"), F.lit("kept")).alias("method"),
        )
        for entity in ("customers_delta", "suppliers", "employees")
    )


def patch_current_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert imputed delta regions and return each stored customer's old and new region."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "patch-regions")
    original_df = store.written(store.replace(DIM_CUSTOMER, customer_dimension(tables)))
    patched_df = patch_regions(original_df, map_regions(tables, "customers_delta"))
    patches_df = materialize(
        drop_repair_metadata(patched_df.filter(was_repaired("region")))
    )
    store.upsert(DIM_CUSTOMER, patches_df, ["customer_key"])
    return (
        original_df.selectExpr("customer_key", "customer_id", "region AS old_region")
        .join(patches_df.select("customer_key", "region"), "customer_key", "left")
        .selectExpr(
            "customer_id",
            "old_region",
            "coalesce(region, old_region) AS region",
            "region IS NOT NULL AS patched",
        )
    )


def match_country_by_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped country names, each with its first substring match in the region mapping."""
    tables = read_source_tables(spark, data_dir)
    unmapped_df = materialize(
        country_mentions(tables, [*ADDRESS_TABLES, "customers_delta"])
        .filter("country != ''")
        .groupBy("country")
        .agg(F.count("*").alias("row_count"))
        .join(
            _get_valid_region_mappings(tables).selectExpr("name AS country"),
            "country",
            "left_anti",
        )
    )
    matches_df = _match_countries_by_substring(unmapped_df.select("country"), tables)
    return unmapped_df.join(matches_df, "country", "left").selectExpr(
        "country", "row_count", "entry.name AS matched_name", "entry.region"
    )


def match_by_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct customer country and city to the country statistics and a region."""
    tables = read_source_tables(spark, data_dir)
    locations_df = tables["customers"].select("country", "city")
    return _join_country_stats_match(
        locations_df.distinct(), locations_df, tables
    ).selectExpr("country", "city", "matched_country", "matched_region AS region")


def infer_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred region and the method used for each customer with a missing region."""
    inferred_df = infer_regions(read_source_tables(spark, data_dir)).filter(
        was_repaired("region")
    )
    return inferred_df.select(
        "customer_id", "region", repair_method("region").alias("method")
    )
