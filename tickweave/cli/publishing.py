"""Commands that publish vendor payloads from the landing zone to the feed topics."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from tickweave.cli import options as opt
from tickweave.settings import require_settings
from tickweave.sources.tables import read_table, stream_table
from tickweave.streaming import publishers


def _build_destination(
    options: Namespace, topic: str, feed_filter: publishers.Transform
) -> publishers.PublishDestination:
    require_settings("the publisher", data_dir=options.data_dir)
    return publishers.PublishDestination(
        opt.build_broker(options), topic, options.quarantine, feed_filter
    )


def publish_trades(options: Namespace) -> opt.Job:
    """Stream exchange frames from the landing zone to the trades topic."""
    feed_filter = opt.build_feed_filter(options).trades
    destination = _build_destination(
        options, opt.build_topics(options).trades, feed_filter
    )
    run_config = opt.build_run_config(options)

    def job(spark: SparkSession) -> None:
        frames_df = stream_table(
            spark, options.data_dir, "trade_frames", options.files_per_batch
        )
        publishers.publish_trades(frames_df, destination, run_config).awaitTermination()

    return job


def publish_news(options: Namespace) -> opt.Job:
    """Stream news responses from the landing zone to the news topic."""
    feed_filter = opt.build_feed_filter(options).news
    destination = _build_destination(
        options, opt.build_topics(options).news, feed_filter
    )
    run_config = opt.build_run_config(options)

    def job(spark: SparkSession) -> None:
        polls_df = stream_table(
            spark, options.data_dir, "news_polls", options.files_per_batch
        )
        publishers.publish_news(polls_df, destination, run_config).awaitTermination()

    return job


def _add_day_option(parser: ArgumentParser) -> None:
    opt.add_option(
        parser,
        "day",
        "publish the fetches of this UTC date; all if unset",
        type=date.fromisoformat,
    )


def publish_macro(options: Namespace) -> opt.Job:
    """Publish macro series histories from the landing zone to the macro topic. Intended to be scheduled daily."""
    destination = _build_destination(
        options, opt.build_topics(options).macro, opt.build_feed_filter(options).macro
    )

    def job(spark: SparkSession) -> None:
        fetches_df = read_table(spark, options.data_dir, "macro_fetches")
        publishers.publish_macro_batch(
            fetches_df,
            read_table(spark, options.data_dir, "series_catalog"),
            destination,
            options.day,
        )

    return job


def _add_rate_limit_option(parser: ArgumentParser) -> None:
    opt.add_option(
        parser,
        "files-per-batch",
        "most landed files that one batch reads; all if unset",
        type=int,
    )


_PUBLISH_OPTIONS = (opt.add_data_dir, opt.add_quarantine, opt.add_broker)

COMMANDS = {
    "publish-trades": (
        publish_trades,
        [*_PUBLISH_OPTIONS, opt.add_run, _add_rate_limit_option, opt.add_trade_choice],
    ),
    "publish-news": (
        publish_news,
        [*_PUBLISH_OPTIONS, opt.add_run, _add_rate_limit_option, opt.add_news_choice],
    ),
    "publish-macro": (
        publish_macro,
        [*_PUBLISH_OPTIONS, _add_day_option, opt.add_macro_choice],
    ),
}
