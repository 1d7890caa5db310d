"""Return correlations between symbols, and between returns and news sentiment."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickweave.functions.aggregates import varies
from tickweave.functions.numbers import floor_div
from tickweave.functions.times import MINUTE, shift
from tickweave.operators.blocks import epoch_minute
from tickweave.operators.candles import compute_minute_returns
from tickweave.operators.graph import connected_components
from tickweave.operators.windows import aggregate_by_window
from tickweave.scratch import materialize
from tickweave.settings import WindowDurations

STRIP_MINUTES = 4096
TILE_SYMBOLS = 256

# Below this ratio of scatter (centered sum of squares) to raw sum of squares, cancellation loses too much precision.
_MIN_SCATTER_RATIO = 1e-3
_MOMENT_COLUMNS = ("mean_a", "mean_b", "scatter_aa", "scatter_bb", "scatter_ab")
_PAIR_MOMENTS_SCHEMA = (
    "symbol_a string, symbol_b string, minute_count bigint, "
    + " double, ".join(_MOMENT_COLUMNS)
    + " double"
)


def _pack_return_strips(returns: DataFrame) -> DataFrame:
    """Pack minute returns into one row per symbol and time bucket (``strip``), with minute offsets in ``slots``."""
    cell = struct(
        pmod(epoch_minute(), STRIP_MINUTES).cast("int").alias("slot"), "log_return"
    )
    return (
        returns.groupBy(
            floor_div(epoch_minute(), STRIP_MINUTES).alias("strip"), "symbol"
        )
        .agg(collect_list(cell).alias("cells"))
        .select(
            "strip",
            "symbol",
            col("cells.slot").alias("slots"),
            col("cells.log_return").alias("returns"),
        )
    )


def _strips_to_matrix(strips: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert one strip's rows to a symbols-by-minutes return matrix (0 where missing) and a 0/1 validity mask."""
    row_indices = np.repeat(
        np.arange(len(strips)), pc.list_value_length(strips["slots"]).to_numpy()
    )
    slots = pc.list_flatten(strips["slots"]).to_numpy()
    returns, mask = np.zeros((2, len(strips), STRIP_MINUTES))
    returns[row_indices, slots] = pc.list_flatten(strips["returns"]).to_numpy()
    mask[row_indices, slots] = 1.0
    return returns, mask


def _center_rows(
    returns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations where ``mask`` is set. A constant row's deviations are exactly zero."""
    origin = np.take_along_axis(returns, mask.argmax(axis=1, keepdims=True), axis=1)
    offsets = (returns - origin) * mask
    mean = offsets.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    return (origin + mean)[:, 0], (offsets - mean) * mask


def _compute_moments(
    x: np.ndarray, x_mask: np.ndarray, y: np.ndarray, y_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows from x and y, return the overlapping minute count and `_MOMENT_COLUMNS` over the overlap.

    Matrix products cover all pairs. The few with near-constant returns are then centered and recomputed for precision.
    """
    counts = x_mask @ y_mask.T
    mean_x = x @ y_mask.T / np.maximum(counts, 1)
    mean_y = x_mask @ y.T / np.maximum(counts, 1)
    raw_sums = np.stack([x**2 @ y_mask.T, x_mask @ (y**2).T, x @ y.T])
    scatters = (
        raw_sums - counts * np.stack([mean_x**2, mean_y**2, mean_x * mean_y])
    ) * (counts > 1)
    moments = np.stack([mean_x, mean_y, *scatters])
    ill_conditioned = (scatters[:2] < _MIN_SCATTER_RATIO * raw_sums[:2]).any(axis=0) & (
        counts > 1
    )
    for row in np.flatnonzero(ill_conditioned.any(axis=1)):
        y_rows = ill_conditioned[row]
        x_valid = x_mask[row] > 0
        overlap = y_mask[y_rows][:, x_valid]
        (mean_a, a), (mean_b, b) = _center_rows(
            x[row, x_valid][None], overlap
        ), _center_rows(y[y_rows][:, x_valid], overlap)
        moments[:, row, y_rows] = (
            mean_a,
            mean_b,
            (a * a).sum(axis=1),
            (b * b).sum(axis=1),
            (a * b).sum(axis=1),
        )
    return counts, moments


def _compute_pair_moments(strips: pa.Table) -> pa.Table:
    """Compute the means and centered sums for every symbol pair across two tiles within one strip."""
    strips = strips.sort_by("symbol")
    tile_ids = strips["tile"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(tile_ids == strips[name][0].as_py())
        for name in ("low_tile", "high_tile")
    )
    counts, moments = _compute_moments(
        *_strips_to_matrix(strips.take(low_idx)),
        *_strips_to_matrix(strips.take(high_idx)),
    )
    is_ordered = low_idx[:, None] < high_idx
    pair_mask = (counts > 0) & (
        is_ordered | (strips["low_tile"][0] != strips["high_tile"][0])
    )
    return pa.table(
        {
            "symbol_a": strips["symbol"].take(
                np.minimum(low_idx[:, None], high_idx)[pair_mask]
            ),
            "symbol_b": strips["symbol"].take(
                np.maximum(low_idx[:, None], high_idx)[pair_mask]
            ),
            "minute_count": counts[pair_mask].astype(np.int64),
            **dict(
                zip(
                    _MOMENT_COLUMNS,
                    np.where(is_ordered, moments, moments[[1, 0, 3, 2, 4]])[
                        :, pair_mask
                    ],
                    strict=True,
                )
            ),
        }
    )


def return_correlations(
    returns: DataFrame, min_minutes: int = 10, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Compute correlation and beta for every symbol pair, over the minutes in which both have a return.

    A self-join on the minute would emit O(symbols^2) rows per minute. Instead, symbols are bucketed into
    tiles and time into strips; each task multiplies two tiles of one strip and emits only the moments. Both
    metrics are null if either symbol's returns are constant over the overlapping minutes.
    """
    strips = materialize(_pack_return_strips(returns), "return-strips")
    # Filter early: a symbol with fewer than min_minutes returns cannot reach that overlap with any other.
    totals = strips.groupBy("symbol").agg(F.sum(size("slots")).alias("minutes"))
    eligible = totals.where(col("minutes") >= min_minutes)
    num_tiles = max(1, math.ceil(eligible.count() / tile_symbols))

    count = col("minute_count")
    pair_window = Window.partitionBy("symbol_a", "symbol_b")

    def merge_scatter(left: str, right: str) -> Column:
        """Sum the within-strip scatter and the between-strip scatter of the means."""
        left_mean = col(f"mean_{left}")
        right_mean = col(f"mean_{right}")
        between = F.sum(count * left_mean * right_mean) - F.sum(
            count * left_mean
        ) * F.sum(count * right_mean) / F.sum(count)
        return (F.sum(f"scatter_{left}{right}") + between).alias(
            f"scatter_{left}{right}"
        )

    pair_sums = (
        strips.join(eligible, "symbol", "left_semi")
        .withColumn("tile", pmod(F.hash("symbol"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .groupBy("strip", "low_tile", "high_tile")
        .applyInArrow(_compute_pair_moments, _PAIR_MOMENTS_SCHEMA)
        # Shift each pair's strip means by their minimum to preserve precision.
        .withColumns(
            {
                name: col(name) - F.min(name).over(pair_window)
                for name in ("mean_a", "mean_b")
            }
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(count).alias("minute_count"),
            *(merge_scatter(*sides) for sides in ("aa", "bb", "ab")),
        )
    )
    pearson = try_divide("scatter_ab", sqrt("scatter_aa") * sqrt("scatter_bb"))
    return pair_sums.where(col("minute_count") >= min_minutes).select(
        "symbol_a",
        "symbol_b",
        "minute_count",
        when(F.abs(pearson) > 1, signum(pearson))
        .otherwise(pearson)
        .alias("correlation"),
        when(col("scatter_bb") > 0, try_divide("scatter_ab", "scatter_aa")).alias(
            "beta"
        ),
    )


def find_correlation_clusters(candles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cluster symbols into connected components of correlated pairs, using the smallest symbol as the cluster ID."""
    closes = materialize(
        candles.select("symbol", "window_start", "close_price"), "closes"
    )
    correlated = return_correlations(compute_minute_returns(closes)).where(
        col("correlation") >= threshold
    )
    edges = materialize(correlated.select("symbol_a", "symbol_b"), "links")
    endpoints = edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
    return (
        closes.select("symbol")
        .distinct()
        .join(connected_components(edges).toDF("symbol", "root"), "symbol", "left")
        .join(endpoints.groupBy("symbol").count(), "symbol", "left")
        .withColumn("cluster_id", coalesce("root", "symbol"))
        .select(
            "symbol",
            "cluster_id",
            F.count("*").over(Window.partitionBy("cluster_id")).alias("cluster_size"),
            coalesce("count", lit(0)).alias("link_count"),
        )
    )


def compute_sentiment_lead_lag(
    returns: DataFrame,
    news: DataFrame,
    lags: Sequence[int] = range(-30, 31, 5),
    min_pairs: int = 5,
) -> DataFrame:
    """Correlate each symbol's five-minute returns with the news window sentiment ``lag_minutes`` earlier."""
    resampled = aggregate_by_window(
        returns,
        "window_start",
        WindowDurations().news,
        ["symbol"],
        log_return=F.sum("log_return"),
    )
    lagged = news.withColumn("lag_minutes", explode(lit(list(lags)))).select(
        shift("window_start", MINUTE, col("lag_minutes")).alias("window_start"),
        "lag_minutes",
        "sentiment_score",
    )
    columns = ("log_return", "sentiment_score")
    pearson = try_divide(
        covar_pop(*columns), stddev_pop(columns[0]) * stddev_pop(columns[1])
    )
    return (
        resampled.join(lagged, "window_start")
        .groupBy("symbol", "lag_minutes")
        .agg(
            F.count("*").alias("pair_count"),
            when(varies(columns[0]) & varies(columns[1]), pearson).alias("correlation"),
        )
        .where(col("pair_count") >= min_pairs)
    )
