"""Per-symbol anomaly scores for one-minute candles, as an alternative to a single threshold for all symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, try_divide, when

from tickweave.functions import matrices
from tickweave.functions.aggregates import varies
from tickweave.functions.numbers import clamped_log
from tickweave.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
_MIN_DETERMINANT = 1e-9


def compute_anomaly_scores(
    candles_df: DataFrame, min_candles: int = 30, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each candle's squared Mahalanobis distance from its symbol's mean log return, range and turnover.

    Symbols with fewer than ``min_candles`` candles are dropped. The score is null if a feature is constant or the
    features are collinear.
    """
    features = {
        "move": clamped_log(col("close_price") / col("open_price")),
        "range": clamped_log(col("high_price") / col("low_price")),
        "size": clamped_log("turnover"),
    }
    features_df = materialize(
        candles_df.withColumns(features).select("symbol", "window_start", *features),
        "traits",
    )
    symbol_stats_df = (
        features_df.groupBy("symbol")
        .agg(
            count("*").alias("candles"),
            least(*map(varies, features)).alias("all_vary"),
            *matrices.moment_aggregates(list(features)),
        )
        .where(col("candles") >= min_candles)
    )
    standardized = {
        name: try_divide(col(name) - col(f"mean_{i}"), f"sd_{i}")
        for i, name in enumerate(features)
    }
    z_scores = [col(name) for name in features]
    is_defined = col("all_vary") & (
        matrices.correlation_determinant() >= _MIN_DETERMINANT
    )
    score = when(
        is_defined, matrices.dot(z_scores, matrices.solve_correlation_system(z_scores))
    )
    return (
        features_df.join(symbol_stats_df, "symbol")
        .withColumns(standardized)
        .select("symbol", "window_start", score.alias("score"))
        .withColumn("is_anomaly", (col("score") > threshold).eqNullSafe(True))
    )
