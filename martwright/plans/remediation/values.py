"""Row-level repairs that depend only on values in the same row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import is_null_or_empty, recode
from martwright.operators.history import has_inverted_validity
from martwright.operators.repairs import repair, value_before_repair, was_repaired
from martwright.operators.rows import union_all
from martwright.plans.incremental.customers import customer_versions
from martwright.sources.tables import read_source_tables

# Repair method logged for placeholder contact data.
GENERATED_METHOD = "generated"

# Fax placeholders by country, and the suffix that marks them as generated in each table.
FAX_MASKS = {
    "Germany": "+49-XXX-XXXXXXX",
    "USA": "+1-XXX-XXX-XXXX",
    "United States": "+1-XXX-XXX-XXXX",
    "France": "+33-X-XX-XX-XX-XX",
    "UK": "+44-XXX-XXX-XXXX",
    "United Kingdom": "+44-XXX-XXX-XXXX",
}
DEFAULT_FAX_MASK = "+XX-XXX-XXXXXXX"
FAX_PLACEHOLDER_SUFFIXES = {
    "customers": " (Auto-generated)",
    "suppliers": " (Generated)",
}

# Domain names for placeholder home pages, all under the reserved ".example" TLD.
HOME_PAGE_WORDS = (
    "company",
    "business",
    "corp",
    "enterprise",
    "trading",
    "suppliers",
    "wholesale",
)
SLUG_LENGTH = 15

# (threshold, rate) pairs: minimum wage as a fraction of GDP per capita when GDP > threshold.
WAGE_TIERS = ((50_000, "0.0003"), (20_000, "0.0002"), (5_000, "0.0001"))
DEFAULT_MINIMUM_WAGE = 1.0


def repair_validity_intervals(
    versions_df: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Set ``valid_to`` to the day after ``valid_from`` where the validity interval is inverted."""
    next_day = F.date_add("valid_from", 1)
    return repair(
        versions_df,
        "valid_to",
        has_inverted_validity() & condition,
        next_day,
        "day_after_start",
    )


def fill_faxes(df: DataFrame, entity: str) -> DataFrame:
    """Fill missing fax numbers with a country-specific placeholder marked as generated."""
    mask = recode("country", FAX_MASKS, F.lit(DEFAULT_FAX_MASK))
    return repair(
        df,
        "fax",
        is_null_or_empty("fax"),
        F.concat(mask, F.lit(FAX_PLACEHOLDER_SUFFIXES[entity])),
        GENERATED_METHOD,
    )


def fill_home_pages(suppliers_df: DataFrame) -> DataFrame:
    """Fill missing home pages with a deterministic placeholder URL based on the company name."""
    normalized_name = F.replace(
        F.translate(F.lower("company_name"), " .", ""), F.lit("&"), F.lit("and")
    )
    fallback_slug = F.concat(F.lit("supplier"), F.col("supplier_id").cast("string"))
    slug = F.when(is_null_or_empty("company_name"), fallback_slug).otherwise(
        normalized_name.substr(1, SLUG_LENGTH)
    )
    domain_index = F.pmod("supplier_id", F.lit(len(HOME_PAGE_WORDS))).cast("int")
    domain = F.lit(list(HOME_PAGE_WORDS))[domain_index]
    url = F.format_string("http://www.%s.%s.example", slug, domain)
    return repair(
        suppliers_df, "home_page", is_null_or_empty("home_page"), url, GENERATED_METHOD
    )


def impute_wages(country_stats_df: DataFrame, income_column: str = "gdp") -> DataFrame:
    """Impute null minimum wages from ``income_column`` using ``WAGE_TIERS``, rounded to cents."""
    gdp = F.col(income_column)

    def estimate_wage(rate: str) -> Column:
        rounded_wage = F.round(gdp.try_cast("decimal(33,13)") * Decimal(rate), 2).cast(
            "double"
        )
        return F.coalesce(
            rounded_wage, gdp * float(rate)
        )  # Unrounded double on decimal overflow

    tier_wages = [
        F.when(gdp > threshold, estimate_wage(rate)) for threshold, rate in WAGE_TIERS
    ]
    wage = F.coalesce(*tier_wages, F.when(gdp.isNotNull(), DEFAULT_MINIMUM_WAGE))
    return repair(
        country_stats_df,
        "minimum_wage",
        F.col("minimum_wage").isNull(),
        wage,
        "gdp_tier",
    )


def repair_scd2_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merged customer versions, with inverted validity intervals repaired."""
    return repair_validity_intervals(
        customer_versions(read_source_tables(spark, data_dir))
    ).select(
        "customer_id",
        "version",
        "valid_from",
        value_before_repair("valid_to").alias("old_valid_to"),
        "valid_to",
        "is_current",
        was_repaired("valid_to").alias("repaired"),
    )


def fill_fax_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer and supplier fax number, with a flagged placeholder where missing."""
    tables = read_source_tables(spark, data_dir)
    contacts_by_entity = {
        "customers": (
            tables["customers"]
            .selectExpr("customer_id AS id", "country", "fax")
            .distinct()
        ),
        "suppliers": tables["suppliers"].selectExpr(
            "string(supplier_id) AS id", "country", "fax"
        ),
    }
    return union_all(
        fill_faxes(df, entity).select(
            F.lit(entity).alias("entity"),
            "id",
            "fax",
            was_repaired("fax").alias("is_generated"),
        )
        for entity, df in contacts_by_entity.items()
    )


def fill_home_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every supplier's home page, with a flagged placeholder where missing."""
    return fill_home_pages(read_source_tables(spark, data_dir)["suppliers"]).select(
        "supplier_id", "home_page", was_repaired("home_page").alias("is_generated")
    )


def impute_minimum_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum wage for every country row, imputed from GDP where missing."""
    return impute_wages(read_source_tables(spark, data_dir)["country_stats"]).select(
        "country", "gdp", "minimum_wage", was_repaired("minimum_wage").alias("imputed")
    )
