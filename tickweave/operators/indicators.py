"""Technical indicators over each symbol's minute candles, partitioned into time blocks (see `blocks`)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    stddev_samp,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickweave.functions.numbers import floor_div
from tickweave.operators.blocks import (
    BLOCK_MINUTES,
    epoch_minute,
    with_range_window,
    with_rows_window,
    with_running_aggregate,
)
from tickweave.scratch import materialize
from tickweave.settings import SettingsError

# Within a block, inputs are scaled by decay ** -position. Block length is capped so the factor never exceeds this.
_MAX_SCALE = 1e100


def _materialize_closes(candles: DataFrame) -> DataFrame:
    """Materialize the close prices, because both the blocks and their summaries read them."""
    return materialize(
        candles.select("symbol", "window_start", "close_price"), "closes"
    )


def compute_price_bands(
    candles: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over the last ``length`` closes. ``breakout`` is 1 above, -1 below and 0 within them."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "oldest": lag("close_price", length - 1).over(window),
            "mean": avg("close_price").over(frame),
            "deviation": stddev_samp("close_price").over(frame),
        }

    close = col("close_price")
    stddev = col("deviation")
    # The mean of identical closes can be off by a rounding error, which would cause a false breakout.
    mean = when(stddev == 0, close).otherwise(col("mean"))
    upper = mean + deviations * stddev
    lower = mean - deviations * stddev
    return (
        with_rows_window(_materialize_closes(candles), rolling_stats, length - 1)
        .where(isnotnull("oldest"))
        .select(
            "symbol",
            "window_start",
            "close_price",
            mean.alias("moving_average"),
            upper.alias("upper_band"),
            lower.alias("lower_band"),
            when(close > upper, 1)
            .when(close < lower, -1)
            .otherwise(0)
            .alias("breakout"),
        )
    )


def _compute_decayed_sums(df: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each column ``x`` in ``decays`` with ``y[i] = x[i] + decay * y[i - 1]``, per symbol in time order.

    The recurrence is linear, so each block solves it in closed form starting from zero. One prefix scan of the
    blocks' final values then gives each block's carry-in, which is multiplied by ``decay`` at every row.
    """
    block_minutes = max(
        1,
        min(BLOCK_MINUTES, int(math.log(_MAX_SCALE) / -math.log(min(decays.values())))),
    )
    block_window = Window.partitionBy("block", "symbol").orderBy("window_start")

    def apply_decay(name: str, value: Column, steps: Column) -> Column:
        return value * F.pow(lit(decays[name]), steps)

    step = col("step")
    partial_sums = (
        df.withColumn("block", floor_div(epoch_minute(), block_minutes))
        .withColumn("step", row_number().over(block_window))
        .withColumns(
            {
                x: apply_decay(
                    x, F.sum(apply_decay(x, col(x), -step)).over(block_window), step
                )
                for x in decays
            }
        )
    )

    def compute_carry_ins(block_ends: pa.Table) -> pa.Table:
        block_ends = block_ends.sort_by("block")
        arrays = []
        for name, decay in decays.items():
            blocks = zip(
                decay ** block_ends["step"].to_numpy(),
                block_ends[name].to_numpy(),
                strict=True,
            )
            prefix_sums = accumulate(
                blocks, lambda acc, block: acc * block[0] + block[1], initial=0.0
            )
            arrays.append(pa.array(list(prefix_sums)[:-1], pa.float64()))
        return block_ends.select(["block", "symbol"]).append_column(
            "inherited", pa.StructArray.from_arrays(arrays, names)
        )

    names = list(decays)
    carry_ins = (
        partial_sums.groupBy("block", "symbol")
        .agg(F.max(struct("step", *names)).alias("end"))
        .select("block", "symbol", "end.*")
        .groupBy("symbol")
        .applyInArrow(
            compute_carry_ins,
            f"block bigint, symbol string, inherited struct<{' double, '.join(names)} double>",
        )
    )
    return (
        partial_sums.join(carry_ins, ["block", "symbol"])
        .withColumns(
            {x: col(x) + apply_decay(x, col("inherited")[x], step) for x in decays}
        )
        .select(*df.columns)
    )


def compute_momentum(
    candles: DataFrame, fast: int = 12, slow: int = 26, rsi_period: int = 14
) -> DataFrame:
    """Compute fast and slow EMAs and the relative strength index (RSI), exact over the full history."""
    if min(fast, slow, rsi_period) < 2:
        raise SettingsError("smoothing needs periods of at least two candles")
    weights = {
        "ema_fast": 2 / (fast + 1),
        "ema_slow": 2 / (slow + 1),
        "gain": 1 / rsi_period,
        "loss": 1 / rsi_period,
    }
    close = col("close_price")

    def weighted_inputs(window: WindowSpec) -> dict[str, Column]:
        row_index = row_number().over(window) - 1
        delta = close - lag(close).over(window)

        def apply_weight(name: str, value: Column, seed_index: int) -> Column:
            # The first input seeds the smoothed series, so it gets full weight.
            return when(row_index == seed_index, value).otherwise(weights[name] * value)

        return {
            "ema_fast": apply_weight("ema_fast", close, seed_index=0),
            "ema_slow": apply_weight("ema_slow", close, seed_index=0),
            "gain": apply_weight("gain", greatest(delta, lit(0.0)), seed_index=1),
            "loss": apply_weight("loss", greatest(-delta, lit(0.0)), seed_index=1),
            "warmed_up": row_index >= rsi_period,
        }

    inputs = materialize(
        with_rows_window(_materialize_closes(candles), weighted_inputs, rsi_period),
        "momentum",
    )
    smoothed = _compute_decayed_sums(
        inputs, {name: 1 - weight for name, weight in weights.items()}
    )
    rsi = coalesce(100 * try_divide("gain", col("gain") + col("loss")), lit(50.0))
    return smoothed.select(
        "symbol",
        "window_start",
        close,
        "ema_fast",
        "ema_slow",
        when(col("warmed_up"), rsi).alias("rsi"),
    )


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time its close first recovers to the peak price."""
    closes = _materialize_closes(candles)
    close = col("close_price")
    # Negate the timestamp so that max() picks the earliest of tied closes or drawdowns.
    tie_breaker = (-unix_micros("window_start")).alias("earliness")
    peak_candidates = closes.withColumn("mark", struct(close, tie_breaker))
    block = floor_div(epoch_minute(), BLOCK_MINUTES)
    peaks = with_running_aggregate(
        peak_candidates, ["symbol"], "window_start", block, F.max, "mark", "peak"
    )
    drawdown = struct(
        (1 - close / col("peak.close_price")).alias("max_drawdown"),
        tie_breaker,
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        col("peak.close_price").alias("peak_price"),
        col("window_start").alias("trough_time"),
        close.alias("trough_price"),
    )
    max_drawdowns = (
        peaks.groupBy("symbol")
        .agg(F.max(drawdown).alias("fall"))
        .select("symbol", "fall.*")
    )
    is_recovered = (col("window_start") > col("trough_time")) & (
        close >= col("peak_price")
    )
    return (
        closes.join(max_drawdowns, "symbol")
        .groupBy(*(name for name in max_drawdowns.columns if name != "earliness"))
        .agg(F.min(when(is_recovered, col("window_start"))).alias("recovery_time"))
    )


def find_volume_spikes(
    candles: DataFrame, lookback: int = 60, min_history: int = 5, factor: float = 5.0
) -> DataFrame:
    """Return the candles whose turnover is at least ``factor`` times the symbol's trailing mean."""

    def trailing_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-lookback, -1)
        return {
            "baseline": avg("turnover").over(frame),
            "history_count": count("*").over(frame),
        }

    turnover = col("turnover")
    baseline = col("baseline")
    return (
        with_range_window(
            candles.select("symbol", "window_start", "turnover"),
            trailing_stats,
            back=lookback,
        )
        .where((col("history_count") >= min_history) & (turnover >= factor * baseline))
        .withColumn("ratio", try_divide(turnover, baseline))
    )
