"""Model-based imputation, trained on rows with known values and evaluated on a holdout set.

Each job appends its test score and a naive baseline score to the entity metrics.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import is_blank, strip_whitespace
from martwright.mart import Run, logged_run
from martwright.operators import imputation
from martwright.operators.rows import create_literal_df
from martwright.plans.sales import compute_order_totals, orders, standard_country
from martwright.runtime import materialize
from martwright.sources.store import Store
from martwright.sources.tables import Tables, read_source_tables

_logger = logging.getLogger(__name__)

_FREIGHT_LIMITS = (0.01, 1e10)


def _record_model_metrics(
    spark: SparkSession, run: Run, entity: str, metrics: dict[str, float | None]
) -> None:
    _logger.info("%s: %s", run.process, metrics)
    rows = (
        {"entity": entity, "metric": name, "value": value}
        for name, value in metrics.items()
    )
    run.measure(
        create_literal_df(spark, rows, "entity string, metric string, value double")
    )


def predict_regions(store: Store, tables: Tables) -> DataFrame:
    """Predict every customer's region from their country, city and postal code."""
    country = F.lower(standard_country(strip_whitespace("country")))
    city = F.lower(strip_whitespace("city"))
    contexts = (
        [country, city],
        [city],
        [country, strip_whitespace("postal_code")],
        [country],
    )
    customers_df = (
        tables["customers"]
        .withColumn("known_region", F.when(~is_blank("region"), F.col("region")))
        .select("customer_id", "known_region", "country", "city", "postal_code")
        .distinct()
        .withColumn(
            "split", imputation.assign_data_split("customer_id", "known_region")
        )
    )
    with logged_run(store, "learn_customer_region") as run:
        train_df = customers_df.filter("split = 'train'")
        is_validation = F.pmod(F.hash("customer_id"), F.lit(3)) == 0
        predictions_df = materialize(
            imputation.predict_by_context(
                customers_df,
                train_df,
                "known_region",
                [F.col("country")],
                contexts,
                is_validation,
            )
        )
        baseline_df = imputation.mode_by_context(
            predictions_df.filter("split = 'train'"),
            ["country"],
            "known_region",
            "naive",
        )
        metrics_df = (
            predictions_df.filter("split = 'test'")
            .join(baseline_df, "country", "left")
            .selectExpr(
                "count(*) AS test_rows",
                "avg(int(prediction <=> known_region)) AS test_accuracy",
                "avg(int(naive.value <=> known_region)) AS baseline_accuracy",
            )
        )
        _record_model_metrics(
            store.spark, run, "customers", metrics_df.first().asDict()
        )
    return predictions_df.selectExpr(
        "customer_id",
        "known_region",
        "split",
        "prediction AS predicted_region",
        "confidence",
    )


def predict_freight(store: Store, tables: Tables) -> DataFrame:
    """Predict every order's freight from its shipper, destination and size."""

    def log_bin(column: str, bins_per_unit: int) -> Column:
        return (
            F.round(F.log1p(F.greatest(column, F.lit(0))) * bins_per_unit)
            / bins_per_unit
        )

    features = {
        "shipper": F.col("ship_via").cast("string"),
        "destination": F.lower(standard_country(strip_whitespace("ship_country"))),
        "size_class": log_bin("units", 2).cast("string"),
        "log_units": log_bin("units", 6),
        "log_lines": log_bin("lines", 2),
    }
    features_df = (
        orders(tables, "freight", "ship_via", "ship_country")
        .join(compute_order_totals(tables), "order_id", "left")
        .withColumns(
            {"known_freight": F.expr("if(freight > 0, freight, NULL)"), **features}
        )
        .withColumn("split", imputation.assign_data_split("order_id", "known_freight"))
    )
    with logged_run(store, "learn_missing_freight") as run:
        examples_df = materialize(
            features_df.select("order_id", "known_freight", "split", *features)
        )
        is_training = F.col("split") == "train"
        predictions_df = imputation.predict_log_linear(
            examples_df, is_training, "known_freight", list(features), _FREIGHT_LIMITS
        )
        median = F.percentile_approx("known_freight", 0.5)
        baseline_freight = examples_df.filter(is_training).agg(median).first()[0]
        metrics_df = (
            predictions_df.filter("split = 'test'")
            .withColumn("naive", F.lit(baseline_freight).cast("double"))
            .selectExpr(
                "count(*) AS test_rows",
                "percentile_approx(abs(prediction - known_freight), 0.5) AS test_median_error",
                "percentile_approx(abs(naive - known_freight), 0.5) AS baseline_median_error",
            )
        )
        _record_model_metrics(
            store.spark, run, "order_headers", metrics_df.first().asDict()
        )
    return predictions_df.selectExpr(
        "order_id", "known_freight", "split", "prediction AS predicted_freight"
    )


def learn_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every customer's region from similar customers, with a confidence score."""
    return predict_regions(
        Store.fresh(spark, "learn-regions"), read_source_tables(spark, data_dir)
    )


def learn_missing_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate freight for every order, to cover those the logistics data product has to drop."""
    return predict_freight(
        Store.fresh(spark, "learn-freight"), read_source_tables(spark, data_dir)
    )
