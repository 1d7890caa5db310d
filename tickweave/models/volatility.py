"""Per-symbol regression of next-minute volatility on its trailing averages.

This is the heterogeneous autoregressive (HAR) model of Corsi (2009) at minute resolution. Least squares needs only
means and covariances, so a single aggregation fits all symbols without collecting any symbol's rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from tickweave.functions import matrices
from tickweave.operators.blocks import value_at_offset, with_range_window
from tickweave.scratch import materialize

LOOKBACKS = (1, 5, 30)

_LEVEL_COLUMNS = [f"level_{lookback}" for lookback in LOOKBACKS]
_WEIGHT_COLUMNS = [f"weight_{lookback}" for lookback in LOOKBACKS]
# Determinants and relative standard deviations below this are indistinguishable from floating-point error.
_EPSILON = 1e-12


def _build_examples(bars: DataFrame) -> DataFrame:
    def window_columns(window: WindowSpec) -> dict[str, Column]:
        levels = (
            avg("volatility").over(window.rangeBetween(1 - lookback, 0))
            for lookback in LOOKBACKS
        )
        return {
            **dict(zip(_LEVEL_COLUMNS, levels, strict=True)),
            "target": value_at_offset("volatility", 1, window),
        }

    valid_bars = bars.select("symbol", "window_start", "volatility")
    valid_bars = valid_bars.where(isnotnull("symbol") & isnotnull("volatility"))
    return with_range_window(
        valid_bars, window_columns, back=max(LOOKBACKS), ahead=1
    ).where(isnotnull("target"))


def _fit_coefficients(training_data: DataFrame, min_examples: int) -> DataFrame:
    """Fit least-squares coefficients for each symbol with at least ``min_examples`` rows and a unique solution."""
    covariances = [
        covar_samp(level, "target").alias(f"link_{i}")
        for i, level in enumerate(_LEVEL_COLUMNS)
    ]
    statistics = training_data.groupBy("symbol").agg(
        count("*").alias("examples"),
        avg("target").alias("target"),
        *matrices.moment_aggregates(_LEVEL_COLUMNS),
        *covariances,
    )
    means, stddevs = ([col(f"{name}_{i}") for i in range(3)] for name in ("mean", "sd"))
    is_full_rank = matrices.correlation_determinant() > _EPSILON
    for mean, stddev in zip(means, stddevs, strict=True):
        is_full_rank &= stddev > _EPSILON * mean
    scaled_weights = matrices.solve_correlation_system(
        [try_divide(f"link_{i}", stddevs[i]) for i in range(3)]
    )
    intercept = col("target") - matrices.dot(
        [col(name) for name in _WEIGHT_COLUMNS], means
    )
    return (
        statistics.where((col("examples") >= min_examples) & is_full_rank)
        .withColumns(
            {
                name: try_divide(scaled_weights[i], stddevs[i])
                for i, name in enumerate(_WEIGHT_COLUMNS)
            }
        )
        .select("symbol", intercept.alias("intercept"), *_WEIGHT_COLUMNS)
    )


def forecast_volatility(
    bars: DataFrame, cutoff: datetime, min_examples: int = 20
) -> DataFrame:
    """Return each symbol's coefficients and its RMSE from the cutoff onwards, alongside a naive no-change baseline."""
    examples = materialize(_build_examples(bars), "examples")
    is_test = col("window_start") >= cutoff
    forecast = col("intercept") + matrices.dot(
        *([col(n) for n in names] for names in (_WEIGHT_COLUMNS, _LEVEL_COLUMNS))
    )

    def holdout_rmse(prediction: Column) -> Column:
        return sqrt(avg(when(is_test, (col("target") - prediction) ** 2)))

    return (
        examples.join(
            _fit_coefficients(examples.where(~is_test), min_examples), "symbol", "left"
        )
        .groupBy("symbol")
        .agg(
            count_if(~is_test).alias("train_count"),
            count_if(is_test).alias("test_count"),
            *(F.max(name).alias(name) for name in ("intercept", *_WEIGHT_COLUMNS)),
            holdout_rmse(forecast).alias("test_rmse"),
            holdout_rmse(col("volatility")).alias("naive_rmse"),
        )
    )
