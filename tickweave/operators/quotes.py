"""Join order book quotes to trades and bars. The as-of join uses a sorted union to avoid a pairwise range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickweave.functions.numbers import is_positive
from tickweave.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    shift,
    window_index,
)
from tickweave.operators.slices import with_preceding_aggregates

STALE_AFTER = 10 * MINUTE


def _deduplicate_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Drop invalid quotes and keep the latest update for each symbol and timestamp."""
    is_valid = (
        is_positive("bid_price")
        & is_positive("ask_price")
        & (col("bid_price") <= col("ask_price"))
    )
    dedup_window = Window.partitionBy("quote_time", "symbol").orderBy(desc("update_id"))
    return (
        quotes.where(is_valid)
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .select("symbol", "quote_time", "bid_price", "ask_price")
    )


def join_trades_to_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    stale_after: timedelta = STALE_AFTER,
    archive: DataFrame | None = None,
) -> DataFrame:
    """As-of join cleaned trades to the prevailing quote and add ``side``: buy at the ask, sell at the bid, or inside.

    Pass the raw trades as ``archive`` to avoid running the cleaning step just to estimate the timestamp distribution.
    """
    trade_columns = ["symbol", "trade_id", "event_time", "price"]
    # Shift quotes back one microsecond so that they also match trades with the same timestamp.
    effective_time = shift("quote_time", -MICROSECOND).alias("event_time")
    quote_struct = struct("quote_time", "bid_price", "ask_price").alias("quote")
    quote_events = _deduplicate_valid_quotes(quotes).select(
        "symbol", effective_time, quote_struct
    )
    events = trades.select(*trade_columns).unionByName(
        quote_events, allowMissingColumns=True
    )
    event_times = (
        (archive or trades)
        .select("event_time")
        .unionByName(quotes.select(effective_time))
    )

    price = col("price")
    is_fresh = col("quote.quote_time") >= shift("event_time", -stale_after)
    side = (
        when(price >= col("quote.ask_price"), "buy")
        .when(price <= col("quote.bid_price"), "sell")
        .when(isnotnull("quote"), "inside")
    )
    return (
        with_preceding_aggregates(
            events,
            "symbol",
            unix_micros("event_time"),
            {"quote": F.max},
            ["trade_id"],
            event_times,
        )
        .where(isnotnull("trade_id"))
        .withColumn("quote", when(is_fresh, col("quote")))
        .select(*trade_columns, "quote.*", side.alias("side"))
    )


def compute_minute_spreads(
    quotes: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Compute the quoted duration and time-weighted spread in basis points per symbol and minute."""
    valid_quotes = _deduplicate_valid_quotes(quotes).withColumn(
        "replaced_at", col("quote_time")
    )
    descending_time = -unix_micros("quote_time")
    valid_until = least("replaced_at", shift("quote_time", stale_after))
    minute_indices = sequence(
        window_index("quote_time", MINUTE),
        window_index(shift(valid_until, -MICROSECOND), MINUTE),
    )
    overlap_start = greatest("quote_time", "window_start")
    overlap_end = least(valid_until, shift("window_start", MINUTE))
    duration_micros = unix_micros(overlap_end) - unix_micros(overlap_start)
    bid, ask = col("bid_price"), col("ask_price")
    spread_bps = 10_000 * (ask - bid) / ((ask + bid) / 2)
    return (
        with_preceding_aggregates(
            valid_quotes,
            "symbol",
            descending_time,
            {"replaced_at": F.min},
            ["symbol"],
            quotes,
        )
        .withColumn("minute", explode(minute_indices))
        .withColumn("window_start", timestamp_micros(col("minute") * to_micros(MINUTE)))
        .groupBy("window_start", "symbol")
        .agg(
            (F.sum(duration_micros) / to_micros(SECOND)).alias("quoted_seconds"),
            (F.sum(spread_bps * duration_micros) / F.sum(duration_micros)).alias(
                "spread_bps"
            ),
        )
    )


def join_bars_to_spreads(
    bars: DataFrame, quotes: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Left join each one-minute bar's volatility to the spread and quoted duration for that minute."""
    return (
        bars.select("symbol", "window_start", "volatility")
        .join(
            compute_minute_spreads(quotes, stale_after),
            ["symbol", "window_start"],
            "left",
        )
        .fillna({"quoted_seconds": 0.0})
    )
