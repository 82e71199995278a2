"""Extend the date and geography dimensions so that every new order resolves to a dimension key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.calendar import build_sparse_date_spine, with_date_attributes
from martwright.operators.keys import get_max_key, with_surrogate_keys
from martwright.operators.rows import union_all, null_safe_anti_join
from martwright.plans.star.dimensions import (
    DAY_NAMES,
    MONTH_NAMES,
    geography_dimension,
    extract_locations,
    join_country_metrics,
)
from martwright.plans.star.load import DIM_DATE, DIM_GEOGRAPHY
from martwright.sources.schemas import LOCATION_COLUMNS
from martwright.sources.store import ProgressMarker, Store
from martwright.sources.tables import Tables, read_source_tables


def extend_calendar(
    store: Store, headers: DataFrame, mark: ProgressMarker = None
) -> None:
    """Append the missing dates needed for the date dimension to cover the given orders.

    The date range stays contiguous, except that an outlier decades away is added as a single date.
    """
    existing_dates = store.read(DIM_DATE).select("calendar_date")
    order_dates = headers.selectExpr("order_date AS calendar_date").dropna()
    date_spine = build_sparse_date_spine(
        existing_dates.union(order_dates), "calendar_date"
    )
    new_dates = date_spine.join(existing_dates, "calendar_date", "left_anti")
    store.append(
        DIM_DATE, with_date_attributes(new_dates, MONTH_NAMES, DAY_NAMES), mark
    )


def extend_geography(
    store: Store, tables: Tables, mark: ProgressMarker = None
) -> DataFrame:
    """Append new locations from the deltas and return them with the batch they first appeared in."""
    dimension = store.read(DIM_GEOGRAPHY)
    delta_locations = union_all(
        extract_locations(tables[name], "loaded_at")
        for name in ("customers_delta", "order_headers_delta")
    )
    first_seen = delta_locations.groupBy(*LOCATION_COLUMNS).agg(
        F.min("loaded_at").alias("first_loaded_at")
    )
    keyed = with_surrogate_keys(
        null_safe_anti_join(
            first_seen, dimension.hint("merge"), LOCATION_COLUMNS
        ),  # Too much string data to broadcast
        "geography_key",
        ["first_loaded_at", *LOCATION_COLUMNS],
        after=get_max_key(dimension, "geography_key"),
    )
    new_locations = join_country_metrics(keyed, tables["country_stats"])
    return store.written(store.append(DIM_GEOGRAPHY, new_locations, mark))


def extend_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations the deltas add to the geography dimension, continuing its key sequence."""
    tables = read_source_tables(spark, data_dir)
    store = Store.fresh(spark, "extend-geography")
    store.replace(DIM_GEOGRAPHY, geography_dimension(tables))
    return extend_geography(store, tables)
