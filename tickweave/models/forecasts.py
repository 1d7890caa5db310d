"""Five-minute forecasts of volatility alerts and price direction. Features never use data after their own minute."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tickweave.functions.times import MINUTE, shift
from tickweave.models.training import backtest
from tickweave.operators.blocks import value_at_offset, with_range_window
from tickweave.operators.features import aggregate_recent_news
from tickweave.scratch import materialize
from tickweave.settings import AlertRule

HORIZON_MINUTES = 5

_LOOKBACKS = (1, 5, 15, 30)
_NEWS_LOOKBACKS = (5, 30)


def _log_scale(relative_move: Column) -> Column:
    """Clamp and asinh-scale a relative move (logarithmic beyond 0.1%) so that a bad tick cannot dominate the fit."""
    clamped = greatest(least(relative_move, lit(10.0)), lit(-10.0))
    return when(relative_move.isNotNull(), asinh(1000 * clamped)).otherwise(0.0)


def _build_examples(df: DataFrame, features: list[Column]) -> DataFrame:
    settled_at = shift("window_start", MINUTE, HORIZON_MINUTES + 1).alias("settled_at")
    return df.select(
        "symbol",
        "window_start",
        "label",
        settled_at,
        array(*features).alias("features"),
    )


def forecast_alerts(
    bars: DataFrame, cutoff: datetime, path: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Predict the probability of a volatility alert in the next five minutes for each bar at or after the cutoff.

    The features are the symbol's recent volatility, price range and activity. The model is saved under ``path``.
    """
    is_alert = col("volatility") >= rule.volatility

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            "label": count_if(is_alert).over(window.rangeBetween(1, HORIZON_MINUTES))
            > 0
        }
        for lookback in _LOOKBACKS:
            trailing_window = window.rangeBetween(1 - lookback, 0)
            price_range = F.max("max_price").over(trailing_window) - F.min(
                "min_price"
            ).over(trailing_window)
            columns[f"volatility_{lookback}"] = avg("volatility").over(trailing_window)
            columns[f"range_{lookback}"] = try_divide(price_range, F.abs("avg_price"))
            columns[f"trades_{lookback}"] = F.sum("trade_count").over(trailing_window)
            columns[f"alerts_{lookback}"] = count_if(is_alert).over(trailing_window)
        return columns

    features = []
    for lookback in _LOOKBACKS:
        features += [
            _log_scale(col(f"{name}_{lookback}")) for name in ("volatility", "range")
        ]
        features += [log1p(f"{name}_{lookback}") for name in ("trades", "alerts")]
    df = with_range_window(
        bars.where(isnotnull("symbol")),
        window_columns,
        back=max(_LOOKBACKS),
        ahead=HORIZON_MINUTES,
    )
    return backtest(_build_examples(df, features), len(features), cutoff, path)


def forecast_price_direction(
    candles: DataFrame, deduped_news: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Predict the probability of a higher close five minutes later for each candle at or after the cutoff.

    The features are the symbol's recent returns and the sentiment of recently ingested news. The model is saved
    under ``path``. Candles with no close five minutes later are excluded.
    """
    close = col("close_price")

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {"label": value_at_offset(close, HORIZON_MINUTES, window) > close}
        for lookback in _LOOKBACKS:
            open_price = first("open_price").over(window.rangeBetween(1 - lookback, 0))
            columns[f"return_{lookback}"] = log(close / open_price)
        columns["stretch"] = log(
            close / avg("vwap").over(window.rangeBetween(-HORIZON_MINUTES, 0))
        )
        return columns

    df = with_range_window(
        candles, window_columns, back=max(_LOOKBACKS), ahead=HORIZON_MINUTES
    )
    df = df.where(isnotnull("label")).withColumn(
        "cutoff", shift("window_start", MINUTE)
    )
    features = [
        _log_scale(col(name))
        for name in ("stretch", *(f"return_{n}" for n in _LOOKBACKS))
    ]
    scores = materialize(
        deduped_news.select("ingestion_time", "sentiment_score"), "scores"
    )
    for lookback in _NEWS_LOOKBACKS:
        sentiment = aggregate_recent_news(scores, lookback).select(
            "cutoff", col("sentiment_score").alias(f"tone_{lookback}")
        )
        df = df.join(sentiment, "cutoff", "left")
        features.append(coalesce(f"tone_{lookback}", lit(0.0)))
    return backtest(_build_examples(df, features), len(features), cutoff, path)
