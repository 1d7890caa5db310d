"""OHLCV candles and market summaries built from cleaned trades."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    isnotnull,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from tickweave.functions.aggregates import closing_price, opening_price
from tickweave.functions.numbers import clamped_log
from tickweave.functions.times import DAY, HOUR, MINUTE, shift, utc_day
from tickweave.operators.blocks import forward_fill, with_range_window
from tickweave.operators.windows import aggregate_by_window


def build_candles(trades: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Aggregate cleaned trades into OHLCV, turnover, VWAP and trade count per symbol and window."""
    volume = F.sum("quantity")
    turnover = F.sum(col("price") * col("quantity"))
    return aggregate_by_window(
        trades,
        "event_time",
        width,
        ["symbol"],
        open_price=opening_price(),
        high_price=F.max("price"),
        low_price=F.min("price"),
        close_price=closing_price(),
        volume=volume,
        turnover=turnover,
        vwap=turnover / volume,
        trade_count=F.count("*"),
    ).select(
        "symbol",
        "window_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "turnover",
        "vwap",
        "trade_count",
    )


def get_daily_closes(trades: DataFrame) -> DataFrame:
    """Return each symbol's closing price for every day on which it traded."""
    return build_candles(trades, DAY).select(
        "symbol", utc_day("window_start").alias("day"), "close_price"
    )


def price_change() -> Column:
    """Return the fractional change from a candle's open to its close."""
    return col("close_price") / col("open_price") - 1


def with_log_return(candles: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the previous minute's close, or null if that minute has no candle."""

    def log_return_columns(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = lag("window_start").over(window) == shift(
            "window_start", -MINUTE
        )
        ratio = col("close_price") / lag("close_price").over(window)
        return {"log_return": when(is_consecutive, clamped_log(ratio))}

    return with_range_window(candles, log_return_columns, back=1)


def compute_minute_returns(candles: DataFrame) -> DataFrame:
    """Return the non-null one-minute log returns by symbol and minute."""
    returns = with_log_return(candles).select("symbol", "window_start", "log_return")
    return returns.where(isnotnull("log_return"))


def fill_candle_gaps(candles: DataFrame, limit: int = 60) -> DataFrame:
    """Forward-fill closes onto a minute grid for less than ``limit`` minutes. Filled rows have zero volume."""
    grid = forward_fill(
        candles.select("symbol", "window_start", "close_price", "volume"), limit
    )
    return grid.withColumn(
        "volume", when(col("age_minutes") == 0, col("volume")).otherwise(0.0)
    )


def find_top_movers(trades: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` gainers and losers per hour, excluding symbols whose price is unchanged."""
    change = col("price_change")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        build_candles(trades, HOUR)
        .withColumns(
            {"hour_start": col("window_start"), "price_change": price_change()}
        )
        .where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= count)
        .select("hour_start", "side", "place", "symbol", "price_change", "turnover")
    )


def compute_sector_turnover(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up daily trade count, turnover and market share at the symbol, sector and market levels."""
    level = when(grouping("sector") == 1, "market").when(
        grouping("symbol") == 1, "sector"
    )
    market_total = F.max(when(col("level") == "market", col("turnover"))).over(
        Window.partitionBy("day")
    )
    keys = ["day", "sector", "symbol"]
    return (
        build_candles(trades, DAY)
        .join(instruments.select("symbol", "sector"), "symbol", "left")
        .withColumns(
            {
                "day": utc_day("window_start"),
                "sector": coalesce("sector", lit("unknown")),
            }
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("symbol").alias("level"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("turnover").alias("turnover"),
        )
        .select("day", "level", "sector", "symbol", "trade_count", "turnover")
        .withColumn("market_share", try_divide("turnover", market_total))
    )
