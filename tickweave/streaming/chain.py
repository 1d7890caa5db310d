"""End-to-end pipeline from landed vendor payloads, through the three topics, to the market job's sinks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.selection import FeedChoice, configured_series
from tickweave.settings import SettingsError, require_settings
from tickweave.sources.tables import read_table, stream_table
from tickweave.sources.topics import KafkaBroker
from tickweave.streaming.market import MarketJob
from tickweave.streaming.publishers import (
    PublishDestination,
    Transform,
    publish_macro_stream,
    publish_news,
    publish_trades,
)
from tickweave.streaming.runs import RunMode, RunConfig, await_all


@dataclass(frozen=True)
class LandingPipeline:
    """Publishes the payloads landed in ``data_dir`` to the job's broker, then runs the job on them.

    Only messages matching ``choice`` are published, and macro series must also be in the catalog. All rejected payloads,
    regardless of ``choice``, go to one table per topic under ``quarantine``. Runs are incremental: reusing a checkpoint
    processes only the files that have landed since the previous run.
    """

    data_dir: str
    quarantine: str
    job: MarketJob
    run: RunConfig
    choice: FeedChoice = FeedChoice()

    def __post_init__(self) -> None:
        require_settings(
            "the chain", data_dir=self.data_dir, quarantine=self.quarantine
        )
        if self.run.mode is RunMode.LIVE:
            raise SettingsError(
                "the chain works through a backlog; to go live, run its four jobs apart"
            )
        if (
            isinstance(self.job.source, KafkaBroker)
            and self.job.source.starting_position == "latest"
        ):
            raise SettingsError(
                "starting at the latest offsets would skip what the chain has just published"
            )

    def macro_choice(self, catalog: DataFrame) -> Transform:
        """Return a transform that filters macro messages to series that are in the catalog and match ``choice``."""
        return lambda messages: self.choice.macro(configured_series(messages, catalog))

    def _start_publishers(self, spark: SparkSession) -> Iterator[StreamingQuery]:
        def build_destination(topic: str, row_filter: Transform) -> PublishDestination:
            return PublishDestination(
                self.job.source, topic, f"{self.quarantine}/{topic}", row_filter
            )

        topics = self.job.topics
        catalog = read_table(spark, self.data_dir, "series_catalog")
        frames = stream_table(spark, self.data_dir, "trade_frames")
        yield publish_trades(
            frames,
            build_destination(topics.trades, self.choice.trades),
            self.run.part("publish-trades"),
        )
        polls = stream_table(spark, self.data_dir, "news_polls")
        yield publish_news(
            polls,
            build_destination(topics.news, self.choice.news),
            self.run.part("publish-news"),
        )
        fetches = stream_table(spark, self.data_dir, "macro_fetches")
        macro_filter = self.macro_choice(catalog)
        yield publish_macro_stream(
            fetches,
            catalog,
            build_destination(topics.macro, macro_filter),
            self.run.part("publish-macro"),
        )

    def execute(self, spark: SparkSession) -> None:
        """Run the publishers concurrently, then run the market job once they have finished."""
        await_all(self._start_publishers(spark))
        self.job.start(spark, self.run.part("market"))
