"""Bars with outlier prices removed by iterative sigma clipping, so that bad ticks don't inflate volatility."""

from __future__ import annotations

import itertools
from contextlib import ExitStack
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from tickweave.functions.times import MINUTE, window_start
from tickweave.scratch import materialize, temporary
from tickweave.settings import SettingsError

_BAR_KEYS = ["window_start", "symbol"]


def _compute_bar_statistics(ticks: DataFrame) -> DataFrame:
    statistics = ticks.groupBy(*_BAR_KEYS).agg(
        count("*").alias("kept"),
        avg("price").alias("mean"),
        stddev_samp("price").alias("deviation"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return materialize(statistics, "bar-statistics")


def build_sigma_clipped_bars(
    trades: DataFrame, width: timedelta = 5 * MINUTE, sigmas: float = 3.0
) -> DataFrame:
    """Build bars, iteratively removing prices more than ``sigmas`` standard deviations from the bar's mean.

    Each iteration runs one aggregation, which finalizes the bars without outliers, and filters the remaining bars'
    prices. A bar's prices are never collected into one task, and each iteration reads fewer rows than the last.
    """
    if sigmas < 2:
        raise SettingsError("clipping at under two deviations can empty a bar")

    def is_outlier(price_col: str) -> Column:
        return F.abs(col(price_col) - col("mean")) > sigmas * col("deviation")

    has_outliers = (
        (col("low") < col("high"))
        & (col("deviation") > 0)
        & (is_outlier("low") | is_outlier("high"))
    )
    ticks = trades.select(
        window_start("event_time", width).alias("window_start"), "symbol", "price"
    )
    converged = []
    with ExitStack() as stack:
        for iteration in itertools.count():
            ticks = stack.enter_context(temporary(ticks, "ticks"))
            stats = _compute_bar_statistics(ticks)
            if not iteration:
                trade_counts = stats.select(
                    *_BAR_KEYS, col("kept").alias("trade_count")
                )
            converged.append(
                stats.where(~has_outliers).withColumn("passes", lit(iteration))
            )
            if stats.where(has_outliers).isEmpty():
                break
            ticks = (
                ticks.join(stats.where(has_outliers), _BAR_KEYS)
                .where(~is_outlier("price"))
                .select(*_BAR_KEYS, "price")
            )

    return trade_counts.join(
        reduce(DataFrame.unionByName, converged), _BAR_KEYS
    ).select(
        "symbol",
        "window_start",
        "trade_count",
        (col("trade_count") - col("kept")).alias("removed_count"),
        col("passes").alias("rounds"),
        col("mean").alias("avg_price"),
        (col("deviation") / col("mean")).alias("volatility"),
    )
