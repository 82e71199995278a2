"""Quarterly freight cost and volume by shipper and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_from_key, year_and_quarter
from martwright.functions.money import percent, ratio_sort_keys
from martwright.operators.key_filter import split_by_bloom_filter
from martwright.operators.ranking import RankSpec, with_ranks
from martwright.operators.rows import cast_to_double, build_lookup_table, union_all
from martwright.plans.incremental.update import update_warehouse
from martwright.plans.products.employees import QUARTER_COLUMNS
from martwright.plans.products.publishing import DataProduct
from martwright.plans.sales import (
    ADDRESS_TABLES,
    DESTINATION_COLUMNS,
    compute_order_totals,
    orders,
)
from martwright.plans.star.dimensions import extract_locations, join_country_metrics
from martwright.plans.star.facts import ADDRESS_COLUMNS
from martwright.plans.star.load import build_star
from martwright.runtime import materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

SHIPPER_LOGISTICS = DataProduct(
    "shipper_logistics",
    "Freight and volume per quarter, shipper and destination, ranked by cost and by units.",
    sorted_by=("year", "quarter", "cost_rank"),
    then_largest="units",
)
_AREA_COLUMNS = ("country", "region", "city")


def _build_cost_ranking(freight_col: str) -> RankSpec:
    """Rank by the exact freight-to-sales ratio, ascending. The ratio is 0 unless sales are positive."""
    has_sales = F.col("total_sales") > 0
    numerator = F.when(has_sales, F.col(freight_col)).otherwise(0)
    return RankSpec(
        ratio_sort_keys(numerator, F.when(has_sales, F.col("total_sales")).otherwise(1))
    )


def _get_shipments(tables: Tables, *destination_cols: str) -> DataFrame:
    """Return orders with lines, positive freight, and non-null date, shipper and ``destination_cols``."""
    headers_df = orders(tables, "order_date", "ship_via", "freight", *destination_cols)
    return (
        headers_df.dropna()
        .filter("freight > 0")
        .join(compute_order_totals(tables), "order_id")
        .withColumn("line_freight", F.expr("freight * lines"))
        .withColumnRenamed("ship_via", "shipper_id")
        .withColumnsRenamed(
            dict(zip(DESTINATION_COLUMNS, ADDRESS_COLUMNS, strict=True))
        )
    )


def _build_shipper_logistics(
    shipments_df: DataFrame,
    shippers_df: DataFrame,
    shipper_col: str,
    countries_df: DataFrame,
) -> DataFrame:
    """Build shipper logistics from one row per order and area, joining shippers on ``shipper_col``.

    An area belongs to one country, so its average density and GDP come directly from
    ``countries_df``.
    """
    totals_df = shipments_df.groupBy(
        *year_and_quarter("order_date"), shipper_col, *_AREA_COLUMNS
    ).agg(
        F.count("*").alias("shipments"),
        F.sum("line_freight").alias("total_freight"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("total_sales"),
    )
    enriched_df = join_country_metrics(
        totals_df.join(shippers_df, shipper_col), countries_df
    ).select(
        *QUARTER_COLUMNS,
        "shipper_id",
        F.col("company_name").alias("shipper_name"),
        F.col("phone").alias("shipper_phone"),
        *_AREA_COLUMNS,
        "shipments",
        "total_freight",
        F.expr("double(total_freight) / shipments AS freight_per_shipment"),
        "units",
        "total_sales",
        percent("total_freight", "total_sales").alias("freight_pct"),
        F.col("density").alias("avg_density"),
        F.col("gdp").alias("avg_gdp"),
    )
    volume_rank_spec = RankSpec([F.col("units")], descending=True)
    rank_specs = {
        "cost_rank": _build_cost_ranking("total_freight"),
        "volume_rank": volume_rank_spec,
    }
    return with_ranks(enriched_df, QUARTER_COLUMNS, rank_specs)


def shipper_logistics(tables: Tables) -> DataFrame:
    """Build shipper logistics from the initial batch, counting freight once per order line.

    An address with multiple regions resolves to the minimum, matching the geography key lookup.
    """
    locations_df = union_all(extract_locations(tables[name]) for name in ADDRESS_TABLES)
    region_lookup_df = build_lookup_table(
        locations_df.drop("postal_code").distinct(),
        ADDRESS_COLUMNS,
        F.min(F.struct("region"))["region"].alias("region"),
    )
    shipments_df = _get_shipments(tables, *DESTINATION_COLUMNS).join(
        region_lookup_df, ADDRESS_COLUMNS, "left"
    )
    return _build_shipper_logistics(
        shipments_df, tables["shipper"], "shipper_id", tables["country_stats"]
    )


def build_shipper_logistics_from_star(star: Tables) -> DataFrame:
    """Build shipper logistics from a star schema.

    Lines are aggregated per order before joining string attributes. Only orders that may have
    multiple locations are re-aggregated, since two locations can be in the same area.
    """
    facts_df = star["fact_sales"].filter("freight > 0 AND date_key IS NOT NULL")
    quarter_start = F.trunc(date_from_key("date_key"), "quarter").alias("order_date")
    sum_columns = {"line_freight": "freight", "units": "quantity", "amount": "amount"}

    def aggregate_by_order_location(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.groupBy("order_id", quarter_start, "shipper_key", "geography_key")
            .agg(*(F.sum(column).alias(name) for name, column in sum_columns.items()))
            .join(star["dim_geography"], "geography_key")
        )

    order_flags_df = facts_df.groupBy("order_id").agg(
        F.expr("min(geography_key) < max(geography_key) AS wide")
    )
    multi_location_ids_df = materialize(
        order_flags_df.filter("wide").select("order_id")
    )
    multi_location_df, single_location_df = map(
        aggregate_by_order_location,
        split_by_bloom_filter(facts_df, multi_location_ids_df, ["order_id"]),
    )
    area_totals_df = multi_location_df.groupBy(
        "order_id", "order_date", "shipper_key", *_AREA_COLUMNS
    ).agg(*(F.sum(name).alias(name) for name in sum_columns))
    shipments_df = area_totals_df.union(
        single_location_df.select(*area_totals_df.columns)
    )
    return _build_shipper_logistics(
        shipments_df, star["dim_shipper"], "shipper_key", star["dim_geography"]
    )


def publish_shipper_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish freight and volume per quarter, shipper and destination, ranked by cost and volume."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "shipper-logistics")
    published_df = SHIPPER_LOGISTICS.publish(store, lambda: shipper_logistics(tables))
    return cast_to_double(published_df, "total_freight", "total_sales")


def publish_shipper_logistics_after_merge(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Publish shipper logistics from the stored star schema after merging all delta batches.

    An address keeps the region of its lowest geography key, so a later batch never changes it.
    """
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "merged-logistics")
    build_star(store, tables)
    update_warehouse(store, tables)
    published_df = SHIPPER_LOGISTICS.publish(
        store, lambda: build_shipper_logistics_from_star(store.layer("star"))
    )
    return cast_to_double(published_df, "total_freight", "total_sales")


def freight_once_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shipper and country pairs within each quarter, counting freight once per order.

    For comparison, ``line_freight`` is the shipper logistics metric, which repeats freight per line.
    """
    tables = read_source_tables(spark, data_dir)
    totals_df = (
        _get_shipments(tables, "ship_country")
        .groupBy(*year_and_quarter("order_date"), "shipper_id", "country")
        .agg(
            F.count("*").alias("shipments"),
            F.sum("freight").alias("order_freight"),
            F.sum("line_freight").alias("line_freight"),
            F.sum("amount").alias("total_sales"),
        )
        .withColumn("freight_pct", percent("order_freight", "total_sales"))
    )
    matched_df = totals_df.join(tables["shipper"], "shipper_id").select(
        *totals_df.columns
    )
    ranked_df = with_ranks(
        matched_df, QUARTER_COLUMNS, {"cost_rank": _build_cost_ranking("order_freight")}
    )
    return cast_to_double(ranked_df, "order_freight", "line_freight", "total_sales")
