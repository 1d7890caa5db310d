"""Commands that consume the topics as streams."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import SparkSession

from tickweave.cli import options as opt
from tickweave.operators.messages import decode_macro, decode_news, decode_trades
from tickweave.settings import require_settings
from tickweave.sources.topics import TopicSource
from tickweave.streaming import archive, distinct, notifications, signals
from tickweave.streaming.chain import LandingPipeline
from tickweave.streaming.market import MarketJob
from tickweave.streaming.replay import replay_raw_zone
from tickweave.streaming.runs import RunMode, await_all


def _build_market_job(options: Namespace, source: TopicSource) -> MarketJob:
    sinks = opt.build_sinks(options)
    topics = opt.build_topics(options)
    lateness = opt.build_lateness(options)
    return MarketJob(
        source, sinks, topics, lateness=lateness, **opt.build_signal_kwargs(options)
    )


def stream(options: Namespace) -> opt.Job:
    """Run the main job: enrich the three feed topics and write to the lake, database, alerts topic and cache."""
    job = _build_market_job(options, opt.build_source(options))
    run_config = opt.build_run_config(options)
    return lambda spark: await_all(job.start(spark, run_config))


def chain(options: Namespace) -> opt.Job:
    """Run the three publishers and then the main job on the data in the landing zone."""
    job = _build_market_job(options, opt.build_broker(options))
    return LandingPipeline(
        options.data_dir,
        options.quarantine,
        job,
        opt.build_run_config(options),
        opt.build_feed_filter(options),
    ).execute


def replay_raw(options: Namespace) -> opt.Job:
    """Rebuild the lake's daily data from the raw zone given by --recording, without re-emitting alerts."""
    require_settings("the replay", recording=options.recording)
    lake = opt.build_lake(options)
    topics = opt.build_topics(options)
    signal_kwargs = opt.build_signal_kwargs(options)
    return lambda spark: replay_raw_zone(
        spark, options.recording, lake, topics=topics, **signal_kwargs
    )


def _add_output_option(parser: ArgumentParser) -> None:
    opt.add_option(parser, "output", "folder of the Parquet table that is written")


def archive_raw(options: Namespace) -> opt.Job:
    """Archive every record from the three feed topics to the raw zone, unmodified."""
    require_settings("the raw archive", output=options.output)
    broker = opt.build_broker(options)
    topics = opt.build_topics(options)
    run_config = opt.build_run_config(options)

    def job(spark: SparkSession) -> None:
        records_df = broker.subscribe(spark, topics.trades, topics.news, topics.macro)
        archive.write_raw_archive(
            records_df, options.output, run_config
        ).awaitTermination()

    return job


def archive_feeds(options: Namespace) -> opt.Job:
    """Decode the three feed topics into the trades, articles and observations tables in the data directory."""
    require_settings("the feed archive", data_dir=options.data_dir)
    source = opt.build_source(options)
    topics = opt.build_topics(options)
    run_config = opt.build_run_config(options)
    return lambda spark: await_all(
        archive.start_feed_ingestion(
            spark, source, options.data_dir, run_config, topics
        )
    )


def _add_signal_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "kind", choices=["bars", "news", "macro", "sliding-volatility", "sessions"]
    )


def signal(options: Namespace) -> opt.Job:
    """Append the closed windows of a single signal to a table."""
    require_settings("the signal", output=options.output)
    source = opt.build_source(options)
    topics = opt.build_topics(options)
    run_config = opt.build_run_config(options)
    lateness = opt.build_lateness(options)
    threshold = opt.build_alert_rule(options).volatility
    sliding_signal = signals.build_sliding_volatility_signal(
        threshold=threshold, lateness=lateness.trades, time="event_ts"
    )
    topic, decode, windowed_signal = {
        "bars": (
            topics.trades,
            decode_trades,
            signals.build_bar_signal(lateness=lateness.trades),
        ),
        "news": (
            topics.news,
            decode_news,
            signals.build_news_signal(lateness=lateness.news),
        ),
        "macro": (
            topics.macro,
            decode_macro,
            signals.build_macro_signal(lateness=lateness.macro),
        ),
        "sliding-volatility": (topics.trades, decode_trades, sliding_signal),
        "sessions": (
            topics.trades,
            decode_trades,
            signals.build_session_signal(lateness=lateness.trades, time="event_ts"),
        ),
    }[options.kind]
    return lambda spark: windowed_signal.start(
        decode(source.subscribe(spark, topic)), options.output, run_config
    ).awaitTermination()


def _add_state_ttl_option(parser: ArgumentParser) -> None:
    opt.add_option(
        parser,
        "remember",
        "seconds until an article is forgotten",
        distinct.DEDUP_RETENTION,
        type=opt.seconds,
    )


def distinct_news(options: Namespace) -> opt.Job:
    """Deduplicate the news topic, appending each article version to a table once."""
    require_settings("the distinct news", output=options.output)
    source = opt.build_source(options)
    topics = opt.build_topics(options)
    run_config = opt.build_run_config(options)

    def job(spark: SparkSession) -> None:
        deduplicated_df = distinct.deduplicate_news(
            decode_news(source.subscribe(spark, topics.news)), options.remember
        )
        distinct.write_deduplicated_events(
            deduplicated_df, options.output, run_config
        ).awaitTermination()

    return job


def _add_cooldown_option(parser: ArgumentParser) -> None:
    help_text = "least seconds between two notifications of a symbol"
    opt.add_option(
        parser, "cooldown", help_text, notifications.COOLDOWN, type=opt.seconds
    )


def notify(options: Namespace) -> opt.Job:
    """Throttle alerts from the alerts topic per symbol and write them to a notifications table."""
    require_settings("the notifications", output=options.output)
    source = opt.build_source(options)
    topics = opt.build_topics(options)
    run_config = opt.build_run_config(options)
    rule = opt.build_alert_rule(options)

    def job(spark: SparkSession) -> None:
        alerts_df = notifications.decode_alerts(
            source.subscribe(spark, topics.alerts), rule
        )
        notifications.write_notifications(
            alerts_df, options.output, run_config, options.cooldown
        ).awaitTermination()

    return job


_ENRICHMENT_OPTIONS = (opt.add_sinks, opt.add_signals, opt.add_lateness)
_RAW_FEED_OPTIONS = (
    opt.add_data_dir,
    opt.add_quarantine,
    opt.add_trade_choice,
    opt.add_news_choice,
    opt.add_macro_choice,
)
_TABLE_STREAM_OPTIONS = (opt.add_source, opt.add_run, _add_output_option)

COMMANDS = {
    "stream": (stream, [opt.add_source, opt.add_run, *_ENRICHMENT_OPTIONS]),
    "chain": (
        chain,
        [
            *_RAW_FEED_OPTIONS,
            opt.add_broker,
            partial(opt.add_run, mode=RunMode.DRAIN),
            *_ENRICHMENT_OPTIONS,
        ],
    ),
    "archive-raw": (archive_raw, [opt.add_broker, opt.add_run, _add_output_option]),
    "replay": (replay_raw, [opt.add_source, opt.add_lake, opt.add_signals]),
    "archive-feeds": (archive_feeds, [opt.add_source, opt.add_run, opt.add_data_dir]),
    "signal": (
        signal,
        [_add_signal_options, *_TABLE_STREAM_OPTIONS, opt.add_lateness, opt.add_rule],
    ),
    "distinct-news": (distinct_news, [*_TABLE_STREAM_OPTIONS, _add_state_ttl_option]),
    "notify": (notify, [*_TABLE_STREAM_OPTIONS, opt.add_rule, _add_cooldown_option]),
}
