"""Shared helpers for training, saving and evaluating models."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from tickweave import files
from tickweave.scratch import materialize

log = logging.getLogger(__name__)


def report_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log a model's quality, and keep it as ``metrics.json`` in the model's folder."""
    log.info("model %s: %s", path, metrics)
    files.write_text(spark, f"{path}/metrics.json", json.dumps(metrics) + "\n")


def fit_forecast(training_data: DataFrame, width: int, path: str) -> None:
    """Fit and save a logistic regression of the boolean ``label`` on a ``features`` array of length ``width``."""
    # Add an all-zero example per class so that the fit is defined even if one or both are missing from the data.
    placeholders = training_data.sparkSession.range(0, 2, numPartitions=1).select(
        (col("id") == 1).alias("label"), array_repeat(lit(0.0), width).alias("features")
    )
    examples = training_data.select("label", "features").unionByName(placeholders)
    vectorized = examples.withColumns(
        {
            "label": col("label").cast("double"),
            "features": array_to_vector(col("features")),
        }
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
    GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        vectorized
    ).save(f"{path}/model")


def score_forecast(examples: DataFrame, path: str) -> DataFrame:
    """Score examples with a saved forecast model, replacing ``features`` with the predicted ``probability``."""
    model = GeneralizedLinearRegressionModel.load(f"{path}/model").setPredictionCol(
        "probability"
    )
    return model.transform(
        examples.withColumn("features", array_to_vector(col("features")))
    ).drop("features")


def backtest(examples: DataFrame, width: int, cutoff: datetime, path: str) -> DataFrame:
    """Train on examples before the cutoff, score those at or after it with the saved model, and report ROC AUC.

    ``settled_at`` is when an example's label became known. Training only uses labels known by the cutoff, to
    avoid leakage.
    """
    examples = materialize(examples, "examples")
    fit_forecast(examples.where(col("settled_at") <= cutoff), width, path)
    scored = score_forecast(
        examples.where(col("window_start") >= cutoff).drop("settled_at"), path
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(scored.withColumn("label", col("label").cast("double")))
    report_metrics(examples.sparkSession, path, area_under_roc=auc)
    return scored
