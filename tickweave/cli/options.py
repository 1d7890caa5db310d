"""Command-line option groups and the functions that build validated settings from them."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict
from datetime import date, timedelta
from typing import Any

from pyspark.sql import SparkSession

from tickweave.jobs.compaction import MERGE_EVERY, Compactor
from tickweave.operators.macro import value_column
from tickweave.operators.selection import FeedChoice
from tickweave.session import build_session
from tickweave.settings import (
    AlertRule,
    AllowedLateness,
    Lexicon,
    SettingsError,
    Topics,
    WindowDurations,
    split_list,
)
from tickweave.sinks.alerts import AlertTopic
from tickweave.sinks.batch import Sink
from tickweave.sinks.cache import Cache, CacheKeys, FolderCache, RedisCache, RedisServer
from tickweave.sinks.database import (
    DEFAULT_TABLE,
    Database,
    FolderDatabase,
    optional_database,
)
from tickweave.sinks.lake import PERIODS, Lake
from tickweave.sources.topics import (
    Broker,
    FolderBroker,
    KafkaBroker,
    ArchiveReplaySource,
    TopicSource,
)
from tickweave.streaming.runs import RunMode, RunConfig

# The callable that a command returns after validating its options.
Job = Callable[[SparkSession], object]


def get_env_setting(name: str) -> str | None:
    """Read a setting from the environment. Passwords are only read this way, to keep them out of process lists."""
    return os.environ.get(f"TICKWEAVE_{name.upper().replace('-', '_')}") or None


def add_option(
    parser: ArgumentParser,
    name: str,
    help_text: str,
    default: Any = None,
    **kwargs: Any,
) -> None:
    """Add an option that falls back to its environment variable, then to its default."""
    display_default = (
        f"{default.total_seconds():g}" if isinstance(default, timedelta) else default
    )
    help_text += "" if default is None else f" (default: {display_default})"
    parser.add_argument(
        f"--{name}", help=help_text, default=get_env_setting(name) or default, **kwargs
    )


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def add_session(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "shuffle-partitions",
        "Spark's shuffle width; a stream keeps the one it began with",
    )
    add_option(parser, "log-level", "Spark's log level, such as WARN")


def session_from(options: Namespace) -> SparkSession:
    shuffle_config = (
        {"spark.sql.shuffle.partitions": options.shuffle_partitions}
        if options.shuffle_partitions
        else {}
    )
    spark = build_session(config=shuffle_config)
    if options.log_level:
        spark.sparkContext.setLogLevel(options.log_level)
    return spark


def add_data_dir(parser: ArgumentParser) -> None:
    add_option(parser, "data-dir", "folder that holds the input tables as NAME.parquet")


def add_quarantine(parser: ArgumentParser) -> None:
    add_option(
        parser, "quarantine", "folder for the input that is refused, with the reasons"
    )


def add_trade_choice(parser: ArgumentParser) -> None:
    add_option(parser, "symbols", "comma-separated symbols to publish; all if unset")


def add_news_choice(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "terms",
        "word groups that must all match, like bitcoin,ethereum;price,market",
    )
    add_option(
        parser,
        "outlets",
        "comma-separated outlets to publish; all if unset",
        type=split_list,
    )


def add_macro_choice(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "series",
        "comma-separated series to publish; all if unset",
        type=split_list,
    )
    add_option(
        parser,
        "periods-from",
        "leave out earlier periods, YYYY-MM-DD",
        type=date.fromisoformat,
    )


def build_feed_filter(options: Namespace) -> FeedChoice:
    """Build the feed filter from whichever filter options the command defines."""
    get_option = vars(options).get
    term_groups = (
        [split_list(group) for group in get_option("terms").split(";")]
        if get_option("terms")
        else []
    )
    return FeedChoice(
        get_option("symbols"),
        term_groups,
        get_option("outlets"),
        get_option("series"),
        get_option("periods_from"),
    )


def add_lake(parser: ArgumentParser) -> None:
    add_option(parser, "lake", "folder of the enriched Parquet lake")
    add_option(
        parser,
        "lake-period",
        f"how new rows are filed below their symbol: {' or '.join(PERIODS)}",
        Lake.period,
    )


def build_lake(options: Namespace) -> Lake:
    return Lake(options.lake, options.lake_period)


def add_days(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "first-day",
        "first UTC date, YYYY-MM-DD; open if unset",
        type=date.fromisoformat,
    )
    add_option(
        parser,
        "last-day",
        "last UTC date, included; open if unset",
        type=date.fromisoformat,
    )


def add_broker(parser: ArgumentParser) -> None:
    add_option(parser, "kafka-servers", "Kafka bootstrap servers")
    add_option(
        parser,
        "kafka-user",
        "SASL user; the password is read from TICKWEAVE_KAFKA_PASSWORD",
    )
    add_option(parser, "kafka-protocol", "security protocol", KafkaBroker.protocol)
    add_option(parser, "kafka-mechanism", "SASL mechanism", KafkaBroker.mechanism)
    add_option(
        parser,
        "starting-position",
        "where a new stream starts on Kafka",
        KafkaBroker.starting_position,
    )
    add_option(
        parser, "records-per-batch", "most Kafka records that one batch reads", type=int
    )
    add_option(parser, "topic-dir", "folder that stands in for Kafka")
    for feed, name in asdict(Topics()).items():
        add_option(parser, f"{feed}-topic", f"name of the {feed} topic", name)


def build_topics(options: Namespace) -> Topics:
    return Topics(
        options.trades_topic,
        options.news_topic,
        options.macro_topic,
        options.alerts_topic,
    )


def build_broker(options: Namespace) -> Broker:
    if bool(options.kafka_servers) == bool(options.topic_dir):
        raise SettingsError("set either --kafka-servers or --topic-dir")
    if options.topic_dir:
        return FolderBroker(options.topic_dir)
    return KafkaBroker(
        options.kafka_servers,
        options.kafka_user,
        get_env_setting("kafka-password"),
        options.kafka_protocol,
        options.kafka_mechanism,
        options.starting_position,
        options.records_per_batch,
    )


def add_source(parser: ArgumentParser) -> None:
    add_broker(parser)
    add_option(
        parser,
        "recording",
        "replay this table of records, such as the raw archive, as the input",
    )


def build_source(options: Namespace) -> TopicSource:
    return (
        ArchiveReplaySource(options.recording)
        if options.recording
        else build_broker(options)
    )


def add_run(parser: ArgumentParser, mode: RunMode = RunMode.LIVE) -> None:
    add_option(parser, "checkpoint", "folder where the stream saves its progress")
    add_option(
        parser,
        "mode",
        ", ".join(choice.value for choice in RunMode),
        mode.value,
        type=RunMode,
    )
    add_option(
        parser,
        "interval",
        "seconds between the batches of a live run",
        RunConfig.interval,
        type=seconds,
    )


def build_run_config(options: Namespace) -> RunConfig:
    return RunConfig(options.checkpoint, options.mode, options.interval)


def add_signals(parser: ArgumentParser) -> None:
    for kind, duration in asdict(WindowDurations()).items():
        add_option(
            parser,
            f"{kind}-width",
            f"seconds in a {kind} window",
            duration,
            type=seconds,
        )
    for polarity, terms in asdict(Lexicon()).items():
        add_option(
            parser,
            f"{polarity}-terms",
            f"{polarity} terms of the score",
            ",".join(terms),
            type=split_list,
        )
    add_option(
        parser,
        "macro-pick",
        "period that a snapshot shows: earliest or latest",
        "earliest",
    )


def build_signal_kwargs(options: Namespace) -> dict[str, Any]:
    """Build the keyword arguments shared by the streaming and backfill jobs."""
    value_column(options.macro_pick)
    return {
        "widths": WindowDurations(
            options.bar_width, options.news_width, options.macro_width
        ),
        "lexicon": Lexicon(
            tuple(options.positive_terms), tuple(options.negative_terms)
        ),
        "macro_pick": options.macro_pick,
    }


def add_lateness(parser: ArgumentParser) -> None:
    for feed, lateness in asdict(AllowedLateness()).items():
        add_option(
            parser,
            f"{feed}-lateness",
            f"seconds that {feed} may be late",
            lateness,
            type=seconds,
        )


def build_lateness(options: Namespace) -> AllowedLateness:
    return AllowedLateness(
        options.trades_lateness, options.news_lateness, options.macro_lateness
    )


def add_rule(parser: ArgumentParser) -> None:
    for metric, threshold in asdict(AlertRule()).items():
        add_option(
            parser,
            f"{metric}-threshold",
            f"{metric} from which a bar alerts",
            threshold,
            type=float,
        )


def build_alert_rule(options: Namespace) -> AlertRule:
    return AlertRule(options.volatility_threshold, options.sentiment_threshold)


def add_cache(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "redis-host",
        "Redis host; a password is read from TICKWEAVE_REDIS_PASSWORD",
    )
    add_option(parser, "redis-port", "Redis port", RedisServer.port, type=int)
    add_option(parser, "cache-dir", "folder that stands in for Redis")
    add_option(
        parser, "cache-prefix", "first part of every cache key", CacheKeys.prefix
    )
    add_option(
        parser,
        "cache-ttl",
        "seconds until a cache entry expires",
        CacheKeys.ttl_seconds,
        type=int,
    )


def build_cache(options: Namespace) -> Cache:
    if bool(options.redis_host) == bool(options.cache_dir):
        raise SettingsError("set either --redis-host or --cache-dir")
    keys = CacheKeys(options.cache_prefix, options.cache_ttl)
    if options.cache_dir:
        return FolderCache(options.cache_dir, keys)
    return RedisCache(
        RedisServer(
            options.redis_host, options.redis_port, get_env_setting("redis-password")
        ),
        keys,
    )


def add_database(parser: ArgumentParser) -> None:
    add_option(
        parser, "database-url", "JDBC address of the relational table, if there is one"
    )
    add_option(
        parser,
        "database-user",
        "its user; the password is read from TICKWEAVE_DATABASE_PASSWORD",
    )
    add_option(parser, "database-table", "its table", DEFAULT_TABLE)
    add_option(parser, "database-class", "its JDBC class, unless it is PostgreSQL")
    add_option(parser, "database-dir", "folder that stands in for the database")


def build_database(options: Namespace) -> Database | FolderDatabase | None:
    if options.database_url and options.database_dir:
        raise SettingsError("set at most one of --database-url and --database-dir")
    if options.database_dir:
        return FolderDatabase(options.database_dir)
    credentials = options.database_user, get_env_setting("database-password")
    return optional_database(
        options.database_url,
        *credentials,
        options.database_table,
        options.database_class,
    )


def add_sinks(parser: ArgumentParser) -> None:
    add_lake(parser)
    add_option(
        parser,
        "merge-every",
        "batches after which the lake's new files are merged",
        MERGE_EVERY,
        type=int,
    )
    add_database(parser)
    add_rule(parser)
    add_cache(parser)


def build_sinks(options: Namespace) -> list[Sink]:
    """Build the sinks in order: lake, database (if configured), alerts topic, cache and lake compactor."""
    database = build_database(options)
    alert_sink = AlertTopic(
        build_broker(options), build_topics(options).alerts, build_alert_rule(options)
    )
    lake = build_lake(options)
    return [
        lake,
        *filter(None, [database]),
        alert_sink,
        build_cache(options),
        Compactor(lake, options.merge_every),
    ]
