"""K-means clustering of symbol-hours into market regimes, numbered by increasing price range."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, replace
from itertools import compress

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    stddev_pop,
    when,
)

from tickweave import files
from tickweave.functions.aggregates import varies
from tickweave.functions.numbers import clamped_log
from tickweave.functions.times import HOUR
from tickweave.operators.candles import build_candles
from tickweave.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("log_change", "log_range", "log_turnover")

# A clustering that leaves more than this fraction of the variance unexplained is treated as a poor local optimum.
_MAX_UNEXPLAINED_VARIANCE = 0.5
_MAX_ATTEMPTS = 8


def compute_hourly_features(clean_trades: DataFrame) -> DataFrame:
    """Compute the log price change, log price range and log turnover per symbol and hour."""
    return build_candles(clean_trades, HOUR).select(
        "symbol",
        col("window_start").alias("hour_start"),
        clamped_log(col("close_price") / col("open_price")).alias("log_change"),
        clamped_log(col("high_price") / col("low_price")).alias("log_range"),
        clamped_log("turnover").alias("log_turnover"),
    )


@dataclass(frozen=True)
class RegimeModel:
    """Feature scaling parameters, regime centroids in standardized units, and the unexplained variance ratio."""

    offsets: list[float]
    scales: list[float]
    centers: list[list[float]]
    scatter_share: float = 0.0

    def standardized(self) -> list[Column]:
        """Return the features scaled to zero mean and unit variance. Constant features become 0."""
        scaling = zip(FEATURES, self.offsets, self.scales, strict=True)
        return [(col(name) - offset) * scale for name, offset, scale in scaling]

    def assign(self, hourly_features: DataFrame) -> DataFrame:
        """Add ``regime``, the index of the nearest centroid."""
        point = self.standardized()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, center, strict=True))
                for center in self.centers
            )
        )
        return hourly_features.withColumn(
            "regime", (array_position(distances, array_min(distances)) - 1).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that it can score later data."""
        files.write_text(spark, f"{path}/regimes.json", json.dumps(asdict(self)) + "\n")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        """Load a saved model."""
        return cls(**json.loads(spark.read.text(f"{path}/regimes.json").first().value))


def fit_regimes(hourly_features: DataFrame, num_regimes: int = 4) -> RegimeModel:
    """Fit k-means on the standardized output of `compute_hourly_features`.

    Poor fits are retried with a new seed. Logs a warning if even the best fit leaves too much variance unexplained.
    """
    stddev_exprs = [when(varies(name), stddev_pop(name)) for name in FEATURES]
    count, means, stddevs = hourly_features.agg(
        F.count("*"), array(*map(avg, FEATURES)), array(*stddev_exprs)
    ).first()
    model = RegimeModel(
        offsets=[mean or 0.0 for mean in means],
        scales=[1 / stddev if stddev else 0.0 for stddev in stddevs],
        centers=[[0.0] * len(FEATURES)],
    )
    total_scatter = count * sum(map(bool, model.scales))
    if not total_scatter:
        return model

    scaled_features = hourly_features.select(
        array(*model.standardized()).alias("features")
    )
    points = scaled_features.withColumn("features", array_to_vector(col("features")))
    # Spark's k-means fails unless initialization finds k distinct points, and each init step may find only one.
    k = scaled_features.distinct().limit(num_regimes).count()
    candidates = []
    for seed in range(_MAX_ATTEMPTS):
        candidates.append(
            KMeans(k=k, initSteps=k, seed=seed, maxIter=200, tol=1e-3).fit(points)
        )
        summary = candidates[-1].summary
        if (
            all(summary.clusterSizes)
            and summary.trainingCost <= _MAX_UNEXPLAINED_VARIANCE * total_scatter
        ):
            break
    best = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    non_empty_centers = compress(best.clusterCenters(), best.summary.clusterSizes)
    centers = sorted(
        (center.tolist() for center in non_empty_centers),
        key=lambda c: c[FEATURES.index("log_range")],
    )
    unexplained_ratio = best.summary.trainingCost / total_scatter
    if unexplained_ratio > _MAX_UNEXPLAINED_VARIANCE:
        log.warning(
            "the hours form no clear regimes: the best clustering leaves %.0f%% of the variance",
            100 * unexplained_ratio,
        )
    return replace(model, centers=centers, scatter_share=unexplained_ratio)


def detect_market_regimes(
    clean_trades: DataFrame, path: str, num_regimes: int = 4
) -> DataFrame:
    """Return the features and regime of each symbol-hour. The fitted model is saved under ``path``."""
    hourly_features = materialize(compute_hourly_features(clean_trades), "hours")
    model = fit_regimes(hourly_features, num_regimes)
    model.save(hourly_features.sparkSession, path)
    return model.assign(hourly_features)
