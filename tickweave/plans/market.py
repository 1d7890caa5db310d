"""Batch plans over the archive for market signals, the enriched dataset and the serving endpoints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickweave.functions.times import utc_day
from tickweave.jobs.backfill import backfill
from tickweave.operators import enrichment, macro, news, payloads, serving
from tickweave.plans import inputs
from tickweave.scratch import scratch_path
from tickweave.sinks.lake import Lake
from tickweave.sources.schemas import ENRICHED_SCHEMA
from tickweave.sources.tables import read_table


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, volume and volatility per symbol and minute."""
    return inputs.bars(spark, data_dir)


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword sentiment score of every delivered article."""
    scored_articles = news.with_sentiment(read_table(spark, data_dir, "articles"))
    return scored_articles.select(
        "url", "title", "published_at", "ingestion_time", "sentiment_score"
    )


def news_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide sentiment, article count and a sample headline per five-minute window."""
    return news.news_windows(read_table(spark, data_dir, "articles"))


def macro_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest value of each series per ingestion day."""
    daily_values = macro.aggregate_macro_daily(
        read_table(spark, data_dir, "observations")
    )
    return daily_values.select(
        utc_day("window_start").alias("day"),
        *daily_values.drop("window_start", "window_end").columns,
    )


def macro_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON snapshot of the configured series per ingestion day."""
    return macro.macro_snapshots(inputs.load_configured_observations(spark, data_dir))


def market_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the matching news window and macro snapshot, without writing any output."""
    return enrichment.enrich(*inputs.load_feeds(spark, data_dir))


def trusted_market_intelligence(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Build enriched rows from cleaned trades, deduplicated articles and the latest period of each series."""
    trades = inputs.load_clean_trades(spark, data_dir, clean_table)
    articles = inputs.distinct(spark, data_dir)
    observations = inputs.load_configured_observations(spark, data_dir)
    return enrichment.enrich(trades, articles, observations, macro_pick="latest")


def market_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the enriched lake from the archive for a date range (all days by default) and return the lake's rows."""
    lake = Lake(output or scratch_path(spark, "lake"), period="month")
    backfill(*inputs.load_feeds(spark, data_dir), lake, first_day, last_day)
    return lake.read(spark).select(*ENRICHED_SCHEMA.names)


def market_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical symbol-minute that matches the alert rule, with its cause."""
    bar_columns = ["symbol", "window_start", "avg_price", "trade_count", "volatility"]
    return inputs.load_alerted_bars(spark, data_dir).select(
        *bar_columns, "sentiment_score", "sample_headline", "cause"
    )


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest enriched row for each symbol."""
    latest_bars = serving.latest_per_symbol(trade_bars(spark, data_dir))
    return enrichment.enrich_bars(
        latest_bars, news_windows(spark, data_dir), macro_snapshots(spark, data_dir)
    )


def symbol_history(
    spark: SparkSession, data_dir: str, symbol: str = "BTCUSDT"
) -> DataFrame:
    """Return a symbol's latest 100 one-minute bars for charting."""
    return serving.get_symbol_history(inputs.load_signals(spark, data_dir), symbol)


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent alerts across all symbols."""
    return serving.get_recent_alerts(inputs.load_alerted_bars(spark, data_dir))


def newest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently published articles."""
    return serving.get_latest_articles(inputs.distinct(spark, data_dir))


def macro_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the combined macro table, in catalog order."""
    catalog = inputs.catalog(spark, data_dir)
    macro_table = payloads.build_macro_table(
        read_table(spark, data_dir, "macro_fetches"), catalog
    )
    return serving.get_macro_preview(macro_table, catalog)


def latest_macro_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest macro snapshot."""
    return serving.get_latest_snapshot(macro_snapshots(spark, data_dir))
