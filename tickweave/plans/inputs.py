"""Loaders for the derived inputs shared by many queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickweave.jobs.trade_table import TradeTable
from tickweave.operators.alerts import alerts
from tickweave.operators.bars import trade_bars
from tickweave.operators.candles import build_candles
from tickweave.operators.cleaning import clean_trades
from tickweave.operators.enrichment import join_news
from tickweave.operators.news import distinct_articles, news_windows
from tickweave.operators.selection import configured_series
from tickweave.settings import SettingsError
from tickweave.sources.tables import read_table, table_path
from tickweave.sources.topics import ArchiveReplaySource
from tickweave.streaming.runs import RunMode, RunConfig


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from the raw trades."""
    return trade_bars(read_table(spark, data_dir, "trades"))


def load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars joined to their news windows."""
    return join_news(
        bars(spark, data_dir), news_windows(read_table(spark, data_dir, "articles"))
    )


def load_alerted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that match the default alert rule."""
    return alerts(load_signals(spark, data_dir))


def load_clean_trades(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Return one row per valid trade, from the `TradeTable` at ``clean_table`` if given or by cleaning the archive."""
    if clean_table is None:
        return clean_trades(read_table(spark, data_dir, "trades"))
    if not TradeTable(clean_table).exists(spark):
        raise SettingsError(f"there is no trade table at {clean_table}; load it first")
    return TradeTable(clean_table).read(spark).drop("load", "day")


def load_minute_candles(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Build one-minute candles from the cleaned trades."""
    return build_candles(load_clean_trades(spark, data_dir, clean_table))


def distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated articles with their sentiment scores."""
    return distinct_articles(read_table(spark, data_dir, "articles"))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of configured macro series."""
    return read_table(spark, data_dir, "series_catalog")


def load_configured_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations for the configured series."""
    return configured_series(
        read_table(spark, data_dir, "observations"), catalog(spark, data_dir)
    )


def load_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the enrichment inputs: archived trades, articles and configured observations."""
    trades = read_table(spark, data_dir, "trades")
    articles = read_table(spark, data_dir, "articles")
    return trades, articles, load_configured_observations(spark, data_dir)


def topic(spark: SparkSession, data_dir: str, topic_name: str) -> DataFrame:
    """Read the archived records for one topic."""
    return read_table(spark, data_dir, "topic_records").where(
        col("topic") == topic_name
    )


def recording(data_dir: str) -> ArchiveReplaySource:
    """Create a source that replays the archived topics as streams."""
    return ArchiveReplaySource(table_path(data_dir, "topic_records"))


def create_backlog_run(
    spark: SparkSession, data_dir: str, table_name: str, time: str, output: str
) -> RunConfig:
    """Configure a run that drains a table as one backlog, treated as complete through its maximum ``time``."""
    max_timestamp = (
        read_table(spark, data_dir, table_name)
        .agg(F.max(time).cast("string"))
        .first()[0]
    )
    return RunConfig(
        f"{output}/checkpoint", RunMode.DRAIN, complete_through=max_timestamp
    )
