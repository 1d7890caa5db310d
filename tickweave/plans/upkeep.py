"""Data maintenance and quality jobs: cleaning, merging, repair and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.jobs.bar_repair import BarTable
from tickweave.jobs.macro_history import MacroHistory
from tickweave.jobs.trade_table import TradeTable
from tickweave.operators import cleaning, messages, payloads, polling, quality
from tickweave.plans import inputs
from tickweave.scratch import materialize, scratch_path
from tickweave.settings import Topics
from tickweave.sources.schemas import CLEAN_TRADE_SCHEMA
from tickweave.sources.tables import read_table
from tickweave.streaming.archive import start_feed_ingestion
from tickweave.streaming.runs import RunConfig, await_all


def clean_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store deduplicated valid trades, quarantine the invalid ones, and return the clean table."""
    output = output or scratch_path(spark, "clean-trades")
    table = TradeTable(f"{output}/trades")
    table.load(read_table(spark, data_dir, "trades"), quarantine=f"{output}/quarantine")
    return table.read(spark).select(*CLEAN_TRADE_SCHEMA.names)


def distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scored row per article, deduplicated across polls."""
    return inputs.distinct(spark, data_dir)


def trade_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the clean trade table, merge the trades topic into it, and return counts per symbol and day."""
    table = TradeTable(output or scratch_path(spark, "clean-trades"))
    if not table.exists(spark):
        table.load(read_table(spark, data_dir, "trades"))
    decoded = messages.decode_trades(inputs.topic(spark, data_dir, Topics().trades))
    increment = materialize(
        cleaning.clean_trades(messages.to_archive_schema(decoded, "trades")),
        "increment",
    )
    table.merge(increment, load=Topics().trades)
    return table.merge_report(increment, load=Topics().trades)


def macro_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the current macro values from the archive, upsert the new fetches, and return the table."""
    history = MacroHistory(output or scratch_path(spark, "macro-history"))
    history.upsert(read_table(spark, data_dir, "observations"))
    history.upsert(
        payloads.parse_fetched_observations(
            read_table(spark, data_dir, "macro_fetches")
        )
    )
    return history.read(spark)


def late_bar_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the on-time bars, correct them with late-arriving trades, and return the corrected bars."""
    table = BarTable(output or scratch_path(spark, "bars"))
    trades = read_table(spark, data_dir, "trades")
    table.load_on_time(trades)
    return table.repair(trades)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each basic data quality rule, per feed and ingestion date."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("trades", "articles", "observations")
    )
    return quality.build_quality_report(*feeds)


def topic_feed_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topics into typed feed tables for the batch jobs and return a quality report on those tables."""
    output = output or scratch_path(spark, "feed-archive")
    await_all(
        start_feed_ingestion(
            spark, inputs.recording(data_dir), output, RunConfig(f"{output}/checkpoint")
        )
    )
    return feed_quality_report(spark, output)


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types observed on each topic with the documented schema."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "topic_records"))


def trade_id_gaps(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Find the ranges of missing trade IDs that can be refetched."""
    return cleaning.find_id_gaps(
        inputs.load_clean_trades(spark, data_dir, clean_table),
        archive=read_table(spark, data_dir, "trades"),
    )


def news_poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hour, the news polls that returned no new articles and those that may have missed some."""
    return polling.compute_poll_yield(read_table(spark, data_dir, "news_polls"))


def macro_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive days on which no value was received for a configured series."""
    return polling.find_fetch_gaps(
        read_table(spark, data_dir, "observations"), inputs.catalog(spark, data_dir)
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and articles that arrived out of order, and those that exceed the allowed lateness."""
    return quality.count_late_arrivals(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "articles")
    )


def ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between event time and ingestion time."""
    return quality.compute_ingestion_lags(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "articles")
    )
