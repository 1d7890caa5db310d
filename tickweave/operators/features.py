"""Point-in-time features for research that must avoid look-ahead bias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
)

from tickweave.functions.times import DAY, MINUTE, day_end, shift, window_start
from tickweave.operators.blocks import value_at_offset, with_range_window
from tickweave.operators.candles import get_daily_closes
from tickweave.operators.macro import get_values_as_of
from tickweave.scratch import materialize


def aggregate_recent_news(
    scored_articles: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Compute the count and mean sentiment of articles ingested in the lookback before each whole-minute ``cutoff``.

    Articles are pre-aggregated per minute, so only the partial sums are exploded across cutoffs.
    """
    return (
        scored_articles.where(isnotnull("ingestion_time"))
        .groupBy(window_start("ingestion_time", MINUTE).alias("minute"))
        .agg(count("*").alias("articles"), F.sum("sentiment_score").alias("score"))
        .withColumn("age", explode(sequence(lit(1), lit(lookback_minutes))))
        .groupBy(shift("minute", MINUTE, col("age")).alias("cutoff"))
        .agg(
            F.sum("articles").alias("news_count"),
            (F.sum("score") / F.sum("articles")).alias("sentiment_score"),
        )
    )


def build_point_in_time_features(
    bars: DataFrame,
    deduped_articles: DataFrame,
    observations: DataFrame,
    catalog: DataFrame,
    news_minutes: int = 30,
) -> DataFrame:
    """Join each one-minute bar to the news and macro values available as of the end of the bar.

    ``macro_values`` is in catalog order. ``next_volatility``, the training target, is the only
    forward-looking column.
    """

    def target_columns(window: WindowSpec) -> dict[str, Column]:
        return {"next_volatility": value_at_offset("volatility", 1, window)}

    bar_columns = ["symbol", "window_start", "avg_price", "volatility"]
    bars = materialize(
        bars.select(*bar_columns, col("window_end").alias("cutoff")), "bars"
    )
    sorted_series = sort_array(
        collect_list(struct("list_order", "series_id", "macro_value"))
    )
    macro_features = (
        get_values_as_of(bars, observations, catalog, MINUTE)
        .groupBy("cutoff")
        .agg(sorted_series["macro_value"].alias("macro_values"))
    )
    return (
        with_range_window(bars, target_columns, ahead=1)
        .join(aggregate_recent_news(deduped_articles, news_minutes), "cutoff", "left")
        .join(macro_features, "cutoff", "left")
        .select(
            *bar_columns,
            coalesce("news_count", lit(0)).alias("news_count"),
            "sentiment_score",
            coalesce("macro_values", array()).alias("macro_values"),
            "next_volatility",
        )
    )


def enrich_prices_with_macro(
    trades: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join each daily close to the latest value of every catalog series known as of the end of that day."""
    closes = materialize(get_daily_closes(trades), "closes").withColumn(
        "cutoff", day_end("day")
    )
    as_of_values = get_values_as_of(closes, observations, catalog, DAY)
    return closes.join(as_of_values, "cutoff").select(
        "symbol", "day", "series_id", "close_price", "observation_date", "macro_value"
    )
