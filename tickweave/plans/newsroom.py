"""News analytics: price impact, outlet metrics and term analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import correlations, coverage, mentions, sketches
from tickweave.operators.candles import compute_minute_returns
from tickweave.operators.news import news_windows
from tickweave.plans import inputs
from tickweave.scratch import scratch_path
from tickweave.sinks.tables import replace_partitions
from tickweave.sources.tables import read_table


def sentiment_lead_lag(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Measure whether market-wide sentiment leads or lags each symbol's returns."""
    returns = compute_minute_returns(
        inputs.load_minute_candles(spark, data_dir, clean_table)
    )
    return correlations.compute_sentiment_lead_lag(
        returns, news_windows(read_table(spark, data_dir, "articles"))
    )


def news_price_impact(
    spark: SparkSession, data_dir: str, clean_table: str | None = None
) -> DataFrame:
    """Measure the change in each mentioned asset's price and trading activity around each article."""
    asset_mentions = mentions.find_asset_mentions(
        inputs.distinct(spark, data_dir), read_table(spark, data_dir, "instruments")
    )
    trades = inputs.load_clean_trades(spark, data_dir, clean_table)
    return mentions.compute_price_impact(
        asset_mentions, trades, archive=read_table(spark, data_dir, "trades")
    )


def repeated_news_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates from repeated polling bias each sentiment window and trigger or suppress alerts."""
    return coverage.measure_duplicate_bias(read_table(spark, data_dir, "articles"))


def outlet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each outlet's volume, sentiment, delay and rate of duplicating other outlets."""
    return coverage.build_outlet_scorecard(inputs.distinct(spark, data_dir))


def sentiment_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that match each lexicon term, including false positives."""
    return coverage.audit_lexicon_terms(inputs.distinct(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten trending headline terms per day."""
    return coverage.find_trending_terms(inputs.distinct(spark, data_dir))


def distinct_article_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily URL sketches per outlet and return estimated daily and weekly distinct article counts."""
    daily_sketches = sketches.build_daily_url_sketches(
        read_table(spark, data_dir, "articles")
    )
    return sketches.estimate_article_counts(
        replace_partitions(
            daily_sketches, output or scratch_path(spark, "sketches"), "day"
        )
    )
