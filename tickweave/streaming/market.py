"""The main job: reads three topics and writes one enriched row per symbol and minute to every sink.

The feeds update at very different rates. A single query uses the minimum watermark of its inputs, so a macro feed
fetched daily would delay every bar by a day or two. Each feed therefore has its own query and allowed lateness:
the news and macro queries maintain context tables, and the trade query finalizes bars and joins each micro-batch
with the context available at that point. A bounded run completes the context first, which makes its rows final.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweave.operators.bars import trade_bars
from tickweave.operators.enrichment import enrich_bars
from tickweave.operators.macro import (
    aggregate_macro_daily,
    snapshot_aggregates,
    value_column,
)
from tickweave.operators.messages import decode_macro, decode_news, decode_trades
from tickweave.operators.news import news_windows
from tickweave.settings import (
    AllowedLateness,
    Lexicon,
    SettingsError,
    Topics,
    WindowDurations,
    require_settings,
)
from tickweave.sinks.batch import Sink
from tickweave.sources.topics import TopicSource
from tickweave.streaming.context import ContextTable
from tickweave.streaming.delivery import FanOut
from tickweave.streaming.runs import (
    EventTimeConfig,
    RunMode,
    RunConfig,
    await_all,
    start_windowed_query,
)


def _await_context_queries(queries: Sequence[StreamingQuery], mode: RunMode) -> None:
    """Wait for the context queries to finish or, in a live run, to process their initial backlog.

    A failed query's exception is re-raised here so that no bar is written with stale context.
    """
    for query in queries:
        while query.isActive and not (mode is RunMode.LIVE and query.lastProgress):
            query.awaitTermination(timeout=1)
        if error := query.exception():
            raise error


@dataclass(frozen=True)
class MarketJob:
    """Configures and starts the main job. Typical sinks are the lake, the database, the alerts topic and the cache."""

    source: TopicSource
    sinks: Sequence[Sink]
    topics: Topics = Topics()
    widths: WindowDurations = WindowDurations()
    lateness: AllowedLateness = AllowedLateness()
    lexicon: Lexicon = Lexicon()
    macro_pick: str = "earliest"
    fold_every: int = ContextTable.fold_every

    def __post_init__(self) -> None:
        require_settings("the market job", source=self.source)
        if not self.sinks:
            raise SettingsError("the market job needs at least one sink")
        value_column(self.macro_pick)

    def _news_context(self, spark: SparkSession, run_config: RunConfig) -> ContextTable:
        articles = decode_news(self.source.subscribe(spark, self.topics.news))
        time_config = EventTimeConfig("event_ts", self.lateness.news, self.widths.news)
        windows = news_windows(
            time_config.watermarked(articles),
            self.widths.news,
            "event_ts",
            self.lexicon,
        )
        return ContextTable(
            time_config.restored(windows),
            ["window_start"],
            self.widths.news,
            run_config,
            self.fold_every,
        )

    def _macro_context(
        self, spark: SparkSession, run_config: RunConfig
    ) -> ContextTable:
        observations = decode_macro(self.source.subscribe(spark, self.topics.macro))
        time_config = EventTimeConfig(
            "event_ts", self.lateness.macro, self.widths.macro
        )
        daily_df = time_config.restored(
            aggregate_macro_daily(
                time_config.watermarked(observations), self.widths.macro, "event_ts"
            )
        )
        return ContextTable(
            daily_df,
            ["window_start", "series_id"],
            self.widths.macro,
            run_config,
            self.fold_every,
        )

    def start(self, spark: SparkSession, run_config: RunConfig) -> list[StreamingQuery]:
        """Start the news, macro and trade queries. Blocks until they finish unless the run is live."""
        news_context = self._news_context(spark, run_config.part("news"))
        macro_context = self._macro_context(spark, run_config.part("macro"))
        trades = decode_trades(self.source.subscribe(spark, self.topics.trades))
        context_queries: list[StreamingQuery] = []

        def enrich(bars: DataFrame, days: Sequence[date]) -> DataFrame:
            _await_context_queries(context_queries, run_config.mode)
            daily_df = macro_context.read(bars.sparkSession, days)
            snapshots = daily_df.groupBy("window_start").agg(
                *snapshot_aggregates(value_column(self.macro_pick))
            )
            return enrich_bars(
                bars, news_context.read(bars.sparkSession, days), snapshots, self.widths
            )

        def build_writer(bars: DataFrame) -> DataStreamWriter:
            return bars.writeStream.outputMode("append").foreachBatch(
                FanOut(enrich, self.sinks)
            )

        with ExitStack() as on_failure:
            for table in (news_context, macro_context):
                context_queries.append(table.start())
                on_failure.callback(context_queries[-1].stop)
            time_config = EventTimeConfig(
                "event_ts", self.lateness.trades, self.widths.bar
            )
            to_bars = partial(trade_bars, width=self.widths.bar, time="event_ts")
            bar_query = start_windowed_query(
                trades,
                time_config,
                self.widths.bar,
                to_bars,
                build_writer,
                run_config.part("trades"),
            )
            on_failure.pop_all()
        queries = [*context_queries, bar_query]
        if run_config.mode is not RunMode.LIVE:
            await_all(queries)
        return queries
