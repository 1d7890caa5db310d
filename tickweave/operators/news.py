"""Sentiment scoring, market-wide window aggregation and deduplication for news articles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull

from tickweave.functions.aggregates import first_row
from tickweave.functions.text import article_text, keyword_score
from tickweave.operators.windows import aggregate_by_window
from tickweave.settings import Lexicon, WindowDurations


def with_sentiment(articles: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``sentiment_score``, the keyword score of the title and description, or 0 if there is no text."""
    with_text = articles.withColumn("scored_text", article_text())
    score = keyword_score(col("scored_text"), lexicon)
    return with_text.withColumn("sentiment_score", score).drop("scored_text")


def news_windows(
    articles: DataFrame,
    width: timedelta = WindowDurations().news,
    time: str = "published_at",
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    """Compute the mean sentiment, row count and earliest headline for each non-empty window.

    Duplicate deliveries are counted. Apply `distinct_articles` first to count each article once.
    """
    return aggregate_by_window(
        with_sentiment(articles, lexicon),
        time,
        width,
        sentiment_score=avg("sentiment_score"),
        news_count=count("*"),
        sample_headline=first_row(time, "title", where=isnotnull("title"))["title"],
    )


def distinct_articles(articles: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep the first delivery of each URL, with its sentiment score and delivery count. Later edits are ignored."""
    first_delivery = first_row(
        "ingestion_time", "published_at", "title", "description", "source"
    )
    content_cols = ["title", "description", "source", "published_at", "ingestion_time"]
    unique_articles = (
        articles.where(isnotnull("url"))
        .groupBy("url")
        .agg(first_delivery.alias("first"), count("*").alias("deliveries"))
        .select("url", *(f"first.{name}" for name in content_cols), "deliveries")
    )
    return with_sentiment(unique_articles, lexicon).select(
        "url", *content_cols, "sentiment_score", "deliveries"
    )


def filter_published(unique_articles: DataFrame) -> DataFrame:
    """Keep articles that have a publication time."""
    return unique_articles.where(isnotnull("published_at"))
