"""Enrich bars with the matching news window and macro snapshot.

News windows and snapshots are epoch-aligned tumbling windows, so a bar is matched by an equi-join on its
truncated start time instead of a range join. Both are already aggregated to one row per window; Spark
broadcasts them when their runtime size allows, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickweave.functions.times import window_start
from tickweave.operators.bars import trade_bars
from tickweave.operators.macro import macro_snapshots
from tickweave.operators.news import news_windows
from tickweave.settings import Lexicon, WindowDurations
from tickweave.sources.schemas import ENRICHED_SCHEMA, NEWS_SIGNAL_SCHEMA


def _join_context(
    bars: DataFrame, context: DataFrame, width: timedelta, columns: list[str]
) -> DataFrame:
    context = context.select(col("window_start").alias("context_start"), *columns)
    keyed_bars = bars.withColumn("context_start", window_start("window_start", width))
    return keyed_bars.join(context, "context_start", "left").drop("context_start")


def join_news(
    bars: DataFrame, news: DataFrame, width: timedelta = WindowDurations().news
) -> DataFrame:
    """Left-join the news window containing each bar's start. All three news columns are null if there is none.

    This looks ahead: the 12:00 bar includes articles up to 12:04:59. For backtests, use
    `features.build_point_in_time_features`.
    """
    return _join_context(bars, news, width, NEWS_SIGNAL_SCHEMA.names)


def join_macro(
    bars: DataFrame, snapshots: DataFrame, width: timedelta = WindowDurations().macro
) -> DataFrame:
    """Left-join the macro snapshot for each bar's day. It is null if no macro data was fetched that day."""
    return _join_context(bars, snapshots, width, ["macro_snapshot"])


def enrich_bars(
    bars: DataFrame,
    news: DataFrame,
    snapshots: DataFrame,
    durations: WindowDurations = WindowDurations(),
) -> DataFrame:
    """Join news windows and macro snapshots to the bars, returning exactly one row per bar."""
    bars_with_news = join_news(bars, news, durations.news)
    return join_macro(bars_with_news, snapshots, durations.macro).select(
        *ENRICHED_SCHEMA.names
    )


def enrich(
    trades: DataFrame,
    articles: DataFrame,
    observations: DataFrame,
    durations: WindowDurations = WindowDurations(),
    lexicon: Lexicon = Lexicon(),
    macro_pick: str = "earliest",
) -> DataFrame:
    """Combine the archived trade, news and macro feeds into one enriched row per symbol and minute."""
    return enrich_bars(
        trade_bars(trades, durations.bar),
        news_windows(articles, durations.news, lexicon=lexicon),
        macro_snapshots(observations, durations.macro, pick=macro_pick),
        durations,
    )
