"""Chart data, technical indicators and risk metrics derived from trades and order book quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import (
    bars,
    candles,
    clipping,
    correlations,
    indicators,
    quotes,
    sketches,
)
from tickweave.plans import inputs
from tickweave.scratch import scratch_path
from tickweave.sinks.tables import replace_table
from tickweave.sources.tables import read_table


def minute_candles(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute OHLC prices, VWAP and log return per symbol and minute."""
    return candles.with_log_return(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def bar_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily bar rollups, partitioned by width."""
    rollups = bars.build_bar_rollups(read_table(spark, data_dir, "trades"))
    return replace_table(rollups, output or scratch_path(spark, "rollups"), "width")


def gap_filled_prices(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Resample prices to a one-minute grid, forward-filling the last close for less than an hour."""
    return candles.fill_candle_gaps(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def rolling_price_bands(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute Bollinger Bands: the 20-candle moving average plus and minus two standard deviations."""
    return indicators.compute_price_bands(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def momentum_indicators(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute exponential moving averages and RSI over each symbol's full history."""
    return indicators.compute_momentum(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def max_drawdowns(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return indicators.compute_max_drawdowns(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def top_movers(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Find the top five gainers and losers per hour."""
    return candles.find_top_movers(
        inputs.load_clean_trades(spark, data_dir, clean_table)
    )


def volume_spikes(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Find the minutes in which a symbol's turnover reached five times its trailing one-hour mean."""
    return indicators.find_volume_spikes(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )


def sector_turnover(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute daily turnover and market share by symbol, by sector and in total."""
    trades = inputs.load_clean_trades(spark, data_dir, clean_table)
    return candles.compute_sector_turnover(
        trades, read_table(spark, data_dir, "instruments")
    )


def large_trade_thresholds(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute each symbol's trade size percentiles and the share of turnover from large trades."""
    return sketches.compute_large_trade_thresholds(
        inputs.load_clean_trades(spark, data_dir, clean_table)
    )


def clipped_bars(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Build five-minute bars with outlier prices removed by sigma clipping."""
    return clipping.build_sigma_clipped_bars(
        inputs.load_clean_trades(spark, data_dir, clean_table)
    )


def trades_with_quotes(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """As-of join each trade to the prevailing quote and classify its side."""
    raw_trades = read_table(spark, data_dir, "trades")
    book_quotes = read_table(spark, data_dir, "book_quotes")
    return quotes.join_trades_to_quotes(
        inputs.load_clean_trades(spark, data_dir, clean_table),
        book_quotes,
        archive=raw_trades,
    )


def bars_with_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the time-weighted bid-ask spread for its minute."""
    return quotes.join_bars_to_spreads(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "book_quotes")
    )


def return_correlations(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Compute the correlation and beta of minute returns for each pair of symbols."""
    return correlations.return_correlations(
        candles.compute_minute_returns(
            inputs.load_minute_candles(spark, data_dir, clean_table)
        )
    )


def correlation_clusters(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Cluster symbols that are linked by correlated returns, directly or transitively."""
    return correlations.find_correlation_clusters(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )
