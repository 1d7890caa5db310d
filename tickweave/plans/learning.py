"""Machine learning models trained on the archive. Models that support persistence are saved under ``output``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickweave.models import (
    anomalies,
    factor,
    forecasts,
    regimes,
    sentiment,
    topics,
    volatility,
)
from tickweave.operators.candles import compute_minute_returns
from tickweave.plans import inputs
from tickweave.scratch import scratch_path
from tickweave.sources.tables import read_table

# Train/test split: models are trained on data before this timestamp and evaluated on data after it.
CUTOFF = datetime(2026, 4, 2, tzinfo=UTC)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the labelled articles and return every article's predicted sentiment and keyword baseline."""
    articles = inputs.distinct(spark, data_dir)
    labels = read_table(spark, data_dir, "article_labels")
    return sentiment.train_and_classify_sentiment(
        articles, labels, CUTOFF, output or scratch_path(spark, "model")
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a next-minute volatility model per symbol and report its test error."""
    return volatility.forecast_volatility(inputs.bars(spark, data_dir), CUTOFF)


def alert_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that a symbol triggers a volatility alert within five minutes."""
    return forecasts.forecast_alerts(
        inputs.bars(spark, data_dir), CUTOFF, output or scratch_path(spark, "model")
    )


def price_direction_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Predict the probability that a symbol closes higher in five minutes."""
    candles = inputs.load_minute_candles(spark, data_dir, clean_table)
    articles = inputs.distinct(spark, data_dir)
    return forecasts.forecast_price_direction(
        candles, articles, CUTOFF, output or scratch_path(spark, "model")
    )


def market_regimes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Assign each symbol-hour to one of four regimes, from calm to turbulent."""
    return regimes.detect_market_regimes(
        inputs.load_clean_trades(spark, data_dir, clean_table),
        output or scratch_path(spark, "model"),
    )


def market_factor(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute each symbol's loading on the common factor of all minute returns."""
    return factor.compute_market_factor(
        compute_minute_returns(inputs.load_minute_candles(spark, data_dir, clean_table))
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Score each one-minute candle by its deviation from the symbol's baseline."""
    return anomalies.compute_anomaly_scores(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def news_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a topic model on the news and report each topic's daily volume and sentiment."""
    return topics.summarize_news_topics(
        inputs.distinct(spark, data_dir), output or scratch_path(spark, "model")
    )
