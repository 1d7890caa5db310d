"""Run the streaming jobs to completion over recorded input, using file-based substitutes for Kafka and Redis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickweave.jobs import endpoints
from tickweave.jobs.backfill import backfill
from tickweave.jobs.compaction import Compactor
from tickweave.jobs.reconciliation import reconcile
from tickweave.jobs.store_sync import sync_stores
from tickweave.operators import messages, selection
from tickweave.operators.alerts import is_alert
from tickweave.operators.joins import join_on_bar_keys
from tickweave.plans import feeds, inputs
from tickweave.scratch import scratch_path
from tickweave.settings import Topics
from tickweave.sinks.alerts import AlertTopic
from tickweave.sinks.batch import Sink
from tickweave.sinks.cache import FolderCache
from tickweave.sinks.database import Database, FolderDatabase, embedded_database
from tickweave.sinks.lake import Lake
from tickweave.sinks.tables import read_deliveries
from tickweave.sources.schemas import DELIVERED_SCHEMA, ENRICHED_SCHEMA
from tickweave.sources.tables import stream_table
from tickweave.sources.topics import FolderBroker
from tickweave.streaming import distinct, signals
from tickweave.streaming.archive import write_raw_archive
from tickweave.streaming.chain import LandingPipeline
from tickweave.streaming.market import MarketJob
from tickweave.streaming.replay import replay_raw_zone
from tickweave.streaming.runs import RunConfig

DEFAULT_FEED_SELECTION = selection.FeedChoice(
    symbols=selection.DEFAULT_SYMBOLS,
    term_groups=selection.DEFAULT_TERM_GROUPS,
    outlets=feeds.FOLLOWED_OUTLETS,
    periods_from=selection.DEFAULT_SERIES_START,
)

_SUMMARY_COLUMNS = [
    "symbol",
    "window_start",
    "avg_price",
    "trade_count",
    "volatility",
    "sentiment_score",
]


class FolderOutputs:
    """The market job's lake, topics and cache under one directory, with the sinks that write to them."""

    def __init__(
        self, output_dir: str, database: Database | FolderDatabase | None = None
    ):
        self.lake = Lake(f"{output_dir}/lake", period="month")
        self.broker = FolderBroker(f"{output_dir}/topics")
        self.cache = FolderCache(f"{output_dir}/cache")
        stores = [self.lake, database] if database else [self.lake]
        self.sinks: list[Sink] = [
            *stores,
            AlertTopic(self.broker),
            self.cache,
            Compactor(self.lake),
        ]


def _run_market_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    database: Database | FolderDatabase | None = None,
) -> FolderOutputs:
    output = output or scratch_path(spark, "market")
    outputs = FolderOutputs(output, database)
    run_config = inputs.create_backlog_run(
        spark, data_dir, "topic_records", "appended_at", output
    )
    MarketJob(inputs.recording(data_dir), outputs.sinks).start(spark, run_config)
    return outputs


def market_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the market job over the recorded topics and return the lake's rows."""
    return _run_market_job(spark, data_dir, output).lake.read(spark)


def market_stream_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the market job and return the alert messages with their main fields parsed."""
    records = _run_market_job(spark, data_dir, output).broker.read(
        spark, Topics().alerts
    )
    return messages.with_json_fields(records, DELIVERED_SCHEMA).select(
        "msg_key", "msg_value", *_SUMMARY_COLUMNS, "sample_headline", "macro_snapshot"
    )


def market_stream_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the market job and return the cache entries with their main fields parsed."""
    entries = _run_market_job(spark, data_dir, output).cache.read(
        spark, include_expired=True
    )
    parsed_df = messages.with_json_fields(entries, DELIVERED_SCHEMA, "cache_value")
    return parsed_df.select(*entries.columns, *_SUMMARY_COLUMNS, "macro_snapshot")


def market_stream_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the market job with its database sink and return the table's rows.

    The default database is embedded in this process, so tasks can only reach it in local mode.
    """
    database = database or embedded_database(spark)
    _run_market_job(spark, data_dir, output, database)
    return database.read(spark)


def sink_endpoints(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    symbol: str = "BTCUSDT",
    count: int = 100,
    database: Database | None = None,
) -> DataFrame:
    """Run the market job, then serve the latest, history, alerts and macro endpoints using only its sinks."""
    outputs = _run_market_job(spark, data_dir, output, database)
    responses = {
        "latest": endpoints.latest(spark, outputs.cache, symbol, include_expired=True),
        "history": endpoints.history(spark, database or outputs.lake, symbol, count),
        "alerts": endpoints.alerts(spark, outputs.broker, count),
        "macro": endpoints.macro(spark, outputs.lake),
    }
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("endpoint"), "*") for name, df in responses.items()),
    )


def serving_store_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the market job, backfill the lake, and sync the table and cache.

    Return the table with each row's sync action and whether it is cached.
    """
    output = output or scratch_path(spark, "store-sync")
    table = FolderDatabase(f"{output}/table")
    outputs = _run_market_job(spark, data_dir, output, table)
    backfill(*inputs.load_feeds(spark, data_dir), outputs.lake)
    changes = sync_stores(spark, outputs.lake, table, outputs.cache)
    entries = messages.with_json_fields(
        outputs.cache.read(spark, include_expired=True), ENRICHED_SCHEMA, "cache_value"
    )
    cached_keys = entries.select("symbol", "window_start", lit(True).alias("is_cached"))
    synced_df = join_on_bar_keys(
        table.read(spark).select(*ENRICHED_SCHEMA.names), changes, "left"
    )
    return join_on_bar_keys(synced_df, cached_keys, "left").fillna(
        {"action": "kept", "is_cached": False}
    )


def raw_archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the recorded topics to a raw zone, rebuild the lake from that zone only, and return the lake's rows."""
    output = output or scratch_path(spark, "replay")
    records = stream_table(spark, data_dir, "topic_records")
    lake = FolderOutputs(output).lake
    write_raw_archive(
        records, f"{output}/raw", RunConfig(f"{output}/checkpoint")
    ).awaitTermination()
    replay_raw_zone(spark, f"{output}/raw", lake)
    return lake.read(spark)


def _run_chain(
    spark: SparkSession, data_dir: str, output: str | None, choice: selection.FeedChoice
) -> tuple[LandingPipeline, Lake]:
    output = output or scratch_path(spark, "chain")
    outputs = FolderOutputs(output)
    run = inputs.create_backlog_run(
        spark, data_dir, "trade_frames", "received_at", output
    )
    pipeline = LandingPipeline(
        data_dir,
        f"{output}/quarantine",
        MarketJob(outputs.broker, outputs.sinks),
        run,
        choice,
    )
    pipeline.execute(spark)
    return pipeline, outputs.lake


def vendor_feeds_to_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the publishers and the market job end to end, and return the lake's rows with an alert flag."""
    _, lake = _run_chain(spark, data_dir, output, selection.FeedChoice())
    return lake.read(spark).select(*ENRICHED_SCHEMA.names, is_alert().alias("is_alert"))


def feed_chain_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    choice: selection.FeedChoice = DEFAULT_FEED_SELECTION,
) -> DataFrame:
    """Run the pipeline for the selected symbols, news and periods, and return record outcomes per feed and day."""
    return reconcile(spark, *_run_chain(spark, data_dir, output, choice))


def _run_backlog(
    signal: signals.WindowedSignal,
    events: DataFrame,
    data_dir: str,
    clock: tuple[str, str],
    output: str | None,
) -> DataFrame:
    spark = events.sparkSession
    output = output or scratch_path(spark, "signal")
    signal.start(
        events,
        f"{output}/windows",
        inputs.create_backlog_run(spark, data_dir, *clock, output),
    )
    return spark.read.schema(signal.aggregate(events).schema).parquet(
        f"{output}/windows"
    )


def stream_news_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the news topic into five-minute sentiment windows, emitting each once."""
    articles = messages.decode_news(
        inputs.recording(data_dir).subscribe(spark, Topics().news)
    )
    return _run_backlog(
        signals.build_news_signal(),
        articles,
        data_dir,
        ("topic_records", "appended_at"),
        output,
    )


def stream_macro_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the macro topic into daily snapshots, emitting each once."""
    observations = messages.decode_macro(
        inputs.recording(data_dir).subscribe(spark, Topics().macro)
    )
    return _run_backlog(
        signals.build_macro_signal(),
        observations,
        data_dir,
        ("topic_records", "appended_at"),
        output,
    )


def stream_sliding_volatility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five-minute windows, sliding by one minute, in which a symbol was volatile."""
    trades = stream_table(spark, data_dir, "trades")
    return _run_backlog(
        signals.build_sliding_volatility_signal(),
        trades,
        data_dir,
        ("trades", "event_time"),
        output,
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the session windows of continuous trading for each symbol."""
    trades = stream_table(spark, data_dir, "trades")
    return _run_backlog(
        signals.build_session_signal(),
        trades,
        data_dir,
        ("trades", "event_time"),
        output,
    )


def stream_distinct_news(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the news topic to one row per article version."""
    output = output or scratch_path(spark, "distinct-news")
    articles = messages.decode_news(
        inputs.recording(data_dir).subscribe(spark, Topics().news)
    )
    versions = distinct.deduplicate_news(articles)
    distinct.write_deduplicated_events(
        versions, f"{output}/versions", RunConfig(f"{output}/checkpoint")
    ).awaitTermination()
    return read_deliveries(spark, f"{output}/versions", versions.schema)
