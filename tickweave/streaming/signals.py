"""Standalone streaming queries for individual signals. Each appends a window once, on close, and evicts its state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    session_window,
    stddev_samp,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.numbers import finite_or_null, is_positive
from tickweave.functions.times import MINUTE, to_interval_string
from tickweave.operators.bars import trade_bars, volatility
from tickweave.operators.macro import macro_snapshots
from tickweave.operators.news import news_windows
from tickweave.operators.windows import window_bounds
from tickweave.settings import AlertRule, AllowedLateness, WindowDurations
from tickweave.sources.schemas import BAR_SCHEMA
from tickweave.streaming.runs import (
    EventTimeConfig,
    RunConfig,
    start_windowed_query,
    to_parquet,
)


@dataclass(frozen=True)
class WindowedSignal:
    """An aggregation of ``columns`` over windows of ``width`` on the ``time`` column, with watermark delay ``lateness``."""

    aggregate: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    time: str
    width: timedelta
    lateness: timedelta
    slide: timedelta | None = None

    def start(
        self, events: DataFrame, path: str, run_config: RunConfig
    ) -> StreamingQuery:
        """Append closed windows to a Parquet table. Late events for a closed window are dropped."""
        time_config = EventTimeConfig(
            self.time, self.lateness, self.slide or self.width
        )
        events = events.select(self.time, *self.columns)
        return start_windowed_query(
            events,
            time_config,
            self.width,
            self.aggregate,
            partial(to_parquet, path=path),
            run_config,
        )


def build_bar_signal(
    width: timedelta = WindowDurations().bar,
    lateness: timedelta = AllowedLateness().trades,
) -> WindowedSignal:
    """Build a signal that aggregates decoded trades into bars."""

    def aggregate(trades: DataFrame) -> DataFrame:
        return trade_bars(trades, width, "event_ts").select(*BAR_SCHEMA.names)

    return WindowedSignal(
        aggregate, ["symbol", "price", "quantity"], "event_ts", width, lateness
    )


def build_news_signal(
    width: timedelta = WindowDurations().news,
    lateness: timedelta = AllowedLateness().news,
) -> WindowedSignal:
    """Build a signal that aggregates decoded news into market-wide sentiment windows."""
    aggregate = partial(news_windows, width=width, time="event_ts")
    return WindowedSignal(
        aggregate, ["title", "description"], "event_ts", width, lateness
    )


def build_macro_signal(
    width: timedelta = WindowDurations().macro,
    lateness: timedelta = AllowedLateness().macro,
) -> WindowedSignal:
    """Build a signal that computes daily snapshots from decoded macro messages using two chained aggregations."""
    aggregate = partial(macro_snapshots, width=width, time="event_ts")
    return WindowedSignal(
        aggregate, ["series_id", "date", "value"], "event_ts", width, lateness
    )


def build_sliding_volatility_signal(
    width: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    threshold: float = AlertRule().volatility,
    lateness: timedelta = AllowedLateness().trades,
    time: str = "event_time",
) -> WindowedSignal:
    """Build a signal of sliding windows whose volatility reaches ``threshold``, to catch moves that span two bars."""

    def aggregate(trades: DataFrame) -> DataFrame:
        return (
            trades.where(isnotnull("symbol") & is_positive("price"))
            .groupBy(
                window(time, to_interval_string(width), to_interval_string(slide)),
                "symbol",
            )
            .agg(
                count("*").alias("trade_count"),
                avg("price").alias("avg_price"),
                volatility(avg("price"), stddev_samp("price")).alias("volatility"),
            )
            .where(col("volatility") >= threshold)
            .select(
                "symbol", *window_bounds(), "trade_count", "avg_price", "volatility"
            )
        )

    return WindowedSignal(aggregate, ["symbol", "price"], time, width, lateness, slide)


def build_session_signal(
    gap_duration: timedelta = 5 * MINUTE,
    lateness: timedelta = AllowedLateness().trades,
    time: str = "event_time",
) -> WindowedSignal:
    """Build a signal of per-symbol session windows. A gap longer than ``gap_duration`` ends a session and marks an outage."""

    def aggregate(trades: DataFrame) -> DataFrame:
        return (
            trades.where(isnotnull("symbol"))
            .groupBy("symbol", session_window(time, to_interval_string(gap_duration)))
            .agg(
                F.min(time).alias("first_trade"),
                F.max(time).alias("last_trade"),
                count("*").alias("trade_count"),
                F.sum(finite_or_null("quantity")).alias("total_quantity"),
            )
            .drop("session_window")
        )

    return WindowedSignal(
        aggregate, ["symbol", "quantity"], time, gap_duration, lateness
    )
