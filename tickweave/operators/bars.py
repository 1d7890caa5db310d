"""Price, volume and volatility bars aggregated from raw trades, without deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from tickweave.functions.numbers import finite_or_null
from tickweave.functions.times import DAY, HOUR, MINUTE, shift, window_start
from tickweave.operators.windows import aggregate_by_window
from tickweave.sources.schemas import BAR_SCHEMA

ROLLUP_WIDTHS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def volatility(mean: Column, stddev: Column) -> Column:
    """Return the coefficient of variation of prices: 0 without a positive mean, otherwise null for a single price."""
    return when(mean > 0, stddev / mean).otherwise(0.0)


def with_volatility(bars: DataFrame) -> DataFrame:
    """Add ``volatility``, computed from ``avg_price`` and ``price_stddev``."""
    return bars.withColumn(
        "volatility", volatility(col("avg_price"), col("price_stddev"))
    )


def _bar_aggregates() -> dict[str, Column]:
    price = finite_or_null("price")
    return {
        "avg_price": avg(price),
        "min_price": F.min(price),
        "max_price": F.max(price),
        "total_quantity": F.sum(finite_or_null("quantity")),
        "trade_count": count("*"),
        "price_stddev": stddev_samp(price),
    }


def trade_bars(
    trades: DataFrame,
    width: timedelta = MINUTE,
    time: str = "event_time",
    **further: Column,
) -> DataFrame:
    """Aggregate trades into one bar per symbol and non-empty window, plus any extra aggregates in ``further``.

    Symbols are grouped by exact match, and null forms its own group. Every row counts as a trade, but non-finite
    prices and quantities are ignored.
    """
    bars = aggregate_by_window(
        trades, time, width, ["symbol"], **_bar_aggregates(), **further
    )
    return with_volatility(bars).select(*BAR_SCHEMA.names, "price_stddev", *further)


def build_bar_rollups(
    trades: DataFrame, widths: Mapping[str, timedelta] = ROLLUP_WIDTHS
) -> DataFrame:
    """Build bars for several named window widths with a single scan and a single shuffle of partial aggregates."""
    windows = []
    for name, width in widths.items():
        start = window_start("event_time", width)
        bounds = start.alias("window_start"), shift(start, width).alias("window_end")
        windows.append(struct(lit(name).alias("width"), *bounds))
    bars = (
        trades.where(isnotnull("event_time"))
        .select("symbol", "price", "quantity", inline(array(*windows)))
        .groupBy("width", "window_start", "window_end", "symbol")
        .agg(*(aggregate.alias(name) for name, aggregate in _bar_aggregates().items()))
    )
    return with_volatility(bars).select("width", *BAR_SCHEMA.names)
