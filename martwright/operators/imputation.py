"""Missing-value imputation using models trained on the labeled rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.rows import build_lookup_table
from martwright.runtime import materialize, attach_observation


def assign_data_split(key: str, label: str, test_one_in: int = 5) -> Column:
    """Assign unlabeled rows to ``predict`` and the rest to ``test`` or ``train`` by key hash."""
    is_holdout = F.pmod(F.xxhash64(key), F.lit(test_one_in)) == 0
    return (
        F.when(F.col(label).isNull(), "predict")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def mode_by_context(
    df: DataFrame, context: Sequence[str], label: str, output_column: str
) -> DataFrame:
    """Return the most frequent ``label`` per non-null ``context``; ties go to the smallest value.

    ``output_column`` is a struct of the mode (``value``), its frequency (``support``) and the
    number of labeled rows in the context (``rows``).
    """
    counts = df.dropna(subset=[*context, label]).groupBy(*context, label).count()
    summary = F.struct(
        F.min(F.struct(-F.col("count"), label))[label].alias("value"),
        F.max("count").alias("support"),
        F.sum("count").alias("rows"),
    )
    return build_lookup_table(counts, context, summary.alias(output_column))


def _with_candidate_labels(
    df: DataFrame, training: DataFrame, label: str, keys: list[Column]
) -> DataFrame:
    """Add ``proposals``: the row's ``mode_by_context`` candidate label for each context key."""
    examples = training.select(
        F.posexplode(F.array(*keys)).alias("kind", "_context"), label
    )
    modes = materialize(mode_by_context(examples, ["kind", "_context"], label, "mode"))
    joined = df
    for kind, key in enumerate(keys):
        kind_modes = modes.filter(F.col("kind") == kind).selectExpr(
            "_context", f"mode AS _mode{kind}"
        )
        joined = joined.withColumn("_context", key).join(kind_modes, "_context", "left")
    candidates = F.array(*(f"_mode{kind}" for kind in range(len(keys))))
    return joined.select(*df.columns, candidates.alias("proposals"))


def _calibration_bucket(candidate: Column, kind: Column) -> Column:
    """Bucket candidates of similar expected accuracy by context kind, support and unanimity."""
    is_unanimous = (candidate["support"] == candidate["rows"]).cast("int")
    return kind * 100 + F.least(candidate["support"], F.lit(3)) * 10 + is_unanimous


def predict_by_context(
    df: DataFrame,
    training: DataFrame,
    label: str,
    baseline: Sequence[Column],
    contexts: Sequence[Sequence[Column]],
    is_validation: Column,
) -> DataFrame:
    """Add a ``prediction`` of a categorical ``label`` and its ``confidence``.

    The default is the most frequent training label in the row's ``baseline`` context, such as its
    country. Each of the finer-grained ``contexts``, such as the city, supplies a candidate label
    whose confidence is shrunk toward the baseline. A candidate overrides the baseline only if its
    calibration bucket beat the baseline by more than three standard deviations on the validation
    split. A row with an unseen baseline falls back to any candidate, then to the global mode.
    """
    context_keys = [F.array(*context).cast("array<string>") for context in contexts]
    keys = [F.array(*baseline).cast("array<string>")]
    keys += [F.when(~F.exists(key, F.isnull), key) for key in context_keys]
    baseline_mode = F.col("proposals")[0]
    actual = F.col(label)

    validation = _with_candidate_labels(
        training.filter(is_validation), training.filter(~is_validation), label, keys
    )
    candidates = validation.select(
        "*", F.posexplode("proposals").alias("kind", "proposal")
    )
    candidate = F.col("proposal")
    bucket_stats = (
        candidates.filter(candidate["value"] != baseline_mode["value"])
        .groupBy(_calibration_bucket(candidate, F.col("kind")))
        .agg(
            F.count_if(candidate["value"] == actual).alias("wins"),
            F.count_if(baseline_mode["value"] == actual).alias("losses"),
        )
    )
    trusted_buckets = [
        row[0]
        for row in bucket_stats.filter(
            "wins - losses > 3 * sqrt(wins + losses)"
        ).collect()
    ]
    global_row = mode_by_context(
        training.withColumn("_all", F.lit(0)), ["_all"], label, "mode"
    ).first()

    def score_candidate(candidate: Column, kind: Column) -> Column:
        prior = F.when(
            candidate["value"] == baseline_mode["value"],
            baseline_mode["support"] / baseline_mode["rows"],
        )
        confidence = (candidate["support"] + F.coalesce(prior, F.lit(0))) / (
            candidate["rows"] + 1
        )
        priority = (
            F.when(_calibration_bucket(candidate, kind).isin(trusted_buckets), 2)
            .when(kind == 0, 1)
            .otherwise(0)
        )
        scored = F.struct(
            priority, confidence.alias("confidence"), candidate["value"].alias("value")
        )
        return F.when(candidate.isNotNull(), scored)

    best = F.array_max(F.transform("proposals", score_candidate))
    fallback = global_row and (
        global_row.mode.value,
        global_row.mode.support / global_row.mode.rows,
    )
    fallback_value, fallback_confidence = map(F.lit, fallback or (None, None))
    return _with_candidate_labels(df, training, label, keys).select(
        *df.columns,
        F.coalesce(best["value"], fallback_value).alias("prediction"),
        F.coalesce(best["confidence"], fallback_confidence).alias("confidence"),
    )


def predict_log_linear(
    df: DataFrame,
    is_training: Column,
    label: str,
    features: Sequence[str],
    bounds: tuple[float, float],
    num_features: int = 1024,
) -> DataFrame:
    """Add a ``prediction`` of a positive ``label``, modeled as a product of per-feature factors.

    Fits a ridge regression on the log of the label in one pass. Rows with identical features are
    first aggregated into one weighted example, so low-cardinality features keep it cheap at any
    scale. String features are hashed into ``num_features`` buckets, so the model size is fixed and
    null or unseen values are safe. Predictions are clamped to ``bounds``, or are null if there are
    no training rows.
    """
    log_label = F.when(is_training, F.log(label))
    keyed = df.withColumn("_cell", F.struct(*features))
    aggregated = keyed.groupBy("_cell").agg(
        F.avg(log_label).alias("label"), F.count(log_label).alias("rows")
    )
    observed, metrics = attach_observation(
        aggregated.select("*", "_cell.*"), examples=F.count("label")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    featurized = hasher.transform(materialize(observed))
    if not metrics.get["examples"]:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    regression = LinearRegression(weightCol="rows", solver="normal", regParam=1e-3)
    model = regression.fit(featurized.filter("rows > 0"))
    log_min, log_max = (F.lit(math.log(bound)) for bound in bounds)
    clamped = F.exp(F.least(F.greatest("prediction", log_min), log_max)).alias(
        "prediction"
    )
    return keyed.join(
        model.transform(featurized).select("_cell", clamped), "_cell"
    ).drop("_cell")
