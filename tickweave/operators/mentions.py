"""Link market-wide news articles to the assets they mention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    unix_micros,
    when,
)

from tickweave.functions.text import article_text, words
from tickweave.functions.times import MINUTE, shift, utc_day
from tickweave.operators.news import filter_published
from tickweave.operators.slices import with_preceding_aggregates
from tickweave.scratch import materialize


def find_asset_mentions(
    unique_articles: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return one row per published article and instrument whose name or ticker appears in it as a word."""
    aliases = array(lower("asset_name"), lower("base_asset"))
    asset_keywords = instruments.select("symbol", explode(aliases).alias("word"))
    article_cols = ["url", "source", "published_at", "sentiment_score"]
    tokens = filter_published(unique_articles).select(
        *article_cols, explode(words(article_text())).alias("word")
    )
    return (
        tokens.join(asset_keywords, "word").select("symbol", *article_cols).distinct()
    )


def aggregate_asset_sentiment(mentions: DataFrame) -> DataFrame:
    """Aggregate article counts, outlet counts and sentiment per instrument and day."""
    score = col("sentiment_score")
    return mentions.groupBy("symbol", utc_day("published_at").alias("day")).agg(
        F.count("*").alias("article_count"),
        avg(score).alias("avg_sentiment"),
        count_if(score > 0).alias("positive_count"),
        count_if(score < 0).alias("negative_count"),
        count_distinct("source").alias("outlet_count"),
    )


def compute_price_impact(
    mentions: DataFrame,
    clean_trades: DataFrame,
    horizon: timedelta = 5 * MINUTE,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Run an event study of each mentioned asset's last price and trade count before and after publication.

    To avoid joining trades to articles, each publication time gets three probe rows (``edge`` -1, 0 and 1), one
    ``horizon`` apart. Each probe receives the symbol's cumulative trade count and last trade before it. The
    trade count of an interval is the difference between the counts at its two edges.

    Pass the raw trade ``archive`` to avoid running the cleaning step just to estimate the event time distribution.
    """
    mentions = materialize(mentions.drop("source"), "mentions")
    edges = (
        mentions.select("symbol", "published_at")
        .distinct()
        .withColumn("edge", explode(lit([-1, 0, 1])))
    )
    probes = edges.withColumn("event_time", shift("published_at", horizon, col("edge")))
    trade_struct = struct("event_time", "trade_id", "price")
    trades = clean_trades.select(
        "symbol", "event_time", lit(1).alias("trades"), trade_struct.alias("last")
    )
    timeline = trades.unionByName(probes, allowMissingColumns=True)
    event_times = (
        (archive or clean_trades)
        .select("event_time")
        .unionByName(probes.select("event_time"))
    )

    def value_at_edge(edge: int, col_name: str) -> Column:
        return F.max(when(col("edge") == edge, col(col_name)))

    def interval_aggregates(suffix: str, end_edge: int) -> list[Column]:
        count = coalesce(value_at_edge(end_edge, "trades"), lit(0)) - coalesce(
            value_at_edge(end_edge - 1, "trades"), lit(0)
        )
        return [
            count.alias(f"trades_{suffix}"),
            when(count > 0, value_at_edge(end_edge, "last.price")).alias(
                f"price_{suffix}"
            ),
        ]

    trade_stats = (
        with_preceding_aggregates(
            timeline,
            "symbol",
            unix_micros("event_time"),
            {"trades": F.sum, "last": F.max},
            ["last"],
            event_times,
        )
        .where(isnotnull("edge"))
        .groupBy("symbol", "published_at")
        .agg(*interval_aggregates("before", 0), *interval_aggregates("after", 1))
    )
    return mentions.join(trade_stats, ["symbol", "published_at"]).select(
        "url",
        "symbol",
        "published_at",
        "sentiment_score",
        "price_before",
        "price_after",
        (col("price_after") / col("price_before") - 1).alias("price_change"),
        "trades_before",
        "trades_after",
    )
