"""Serving queries for dashboards and endpoints. Inputs can be computed on the fly or read from the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from tickweave.operators.news import filter_published


def top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in sort order, ranked in ``place``. Each task keeps only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_number.alias("place"), "*")


def latest_per_symbol(enriched: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return the latest row for each symbol, including the null symbol, or only for ``symbol`` if given."""
    if symbol is not None:
        enriched = enriched.where(col("symbol") == symbol)
    # Spark also applies the rank limit before the shuffle, so each task shuffles one row per symbol.
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(desc("window_start"))
    )
    return enriched.withColumn("age", recency_rank).where(col("age") == 1).drop("age")


def get_symbol_history(signals: DataFrame, symbol: str, count: int = 100) -> DataFrame:
    """Return the latest rows for one symbol with the columns needed for charting."""
    history = signals.where(col("symbol") == symbol).select(
        "symbol",
        "window_start",
        "avg_price",
        "volatility",
        "sentiment_score",
        "sample_headline",
    )
    return top_n(history, count, desc("window_start"))


def get_recent_alerts(alerts: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recent alerts across all symbols."""
    projected = alerts.select(
        "symbol",
        "window_start",
        "avg_price",
        "volatility",
        "sentiment_score",
        "sample_headline",
        "cause",
    )
    return top_n(projected, count, desc("window_start"), asc_nulls_last("symbol"))


def get_latest_articles(articles: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recently published articles. The input must already be deduplicated."""
    published = filter_published(articles).select(
        "url", "title", "description", "source", "published_at"
    )
    return top_n(published, count, desc("published_at"), "url")


def get_macro_preview(
    macro_table: DataFrame, catalog: DataFrame, count: int = 20
) -> DataFrame:
    """Return the first rows of the macro table, with series in catalog order and unlisted series last."""
    joined = macro_table.join(
        catalog.select("series_id", "list_order"), "series_id", "left"
    )
    order_by = map(asc_nulls_last, ("list_order", "series_id", "date", "value"))
    return top_n(joined, count, *order_by).drop("list_order")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest macro snapshot, or an empty DataFrame if there is none."""
    return snapshots.orderBy(desc("window_start")).limit(1)
