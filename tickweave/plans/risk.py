"""Alert analytics and portfolio risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import alerts, portfolios
from tickweave.plans import inputs
from tickweave.sources.tables import read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alert minutes into episodes."""
    return alerts.find_alert_episodes(inputs.load_alerted_bars(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative thresholds would have triggered."""
    return alerts.sweep_thresholds(inputs.load_signals(spark, data_dir))


def alert_outcomes(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compare price changes after alert minutes with those after non-alert minutes."""
    return alerts.compute_alert_outcomes(
        inputs.load_minute_candles(spark, data_dir, clean_table),
        inputs.load_alerted_bars(spark, data_dir),
    )


def portfolio_valuation(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute each portfolio's end-of-day mark-to-market value."""
    return portfolios.compute_daily_valuation(
        read_table(spark, data_dir, "holdings"),
        inputs.load_clean_trades(spark, data_dir, clean_table),
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute one-hour historical value at risk and expected shortfall for each portfolio's open positions."""
    return portfolios.compute_value_at_risk(
        read_table(spark, data_dir, "holdings"),
        inputs.load_clean_trades(spark, data_dir, clean_table),
    )


def portfolio_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which portfolios held a symbol during an alert, and how often."""
    return portfolios.compute_alert_exposure(
        read_table(spark, data_dir, "holdings"),
        inputs.load_alerted_bars(spark, data_dir),
    )
