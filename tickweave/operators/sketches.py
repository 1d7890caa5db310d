"""Approximate percentiles and distinct counts, from summaries of bounded size that merge across tasks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from tickweave.functions.text import outlet_name
from tickweave.functions.times import utc_day
from tickweave.scratch import materialize, temporary

# A percentile's rank is off by at most the group's size divided by this.
QUANTILE_ACCURACY = 2000

# A theta sketch keeps the 2**14 smallest hashes: exact up to that many urls, then within 0.8% typically.
_SKETCH_BITS = 14


def quantiles(value: Column | str, *percents: int) -> list[Column]:
    """Aggregates named ``p50``, ``p99`` and so on that share one summary. Each is a value of the group."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)]


def compute_large_trade_thresholds(clean: DataFrame) -> DataFrame:
    """Percentiles of each symbol's trade sizes, and the exact count and share of those from ``p99`` up."""
    large = when(col("size") >= col("p99"), col("size"))
    figures = [
        count("*").alias("trade_count"),
        F.sum("size").alias("turnover"),
        *(F.max(name).alias(name) for name in ("p50", "p90", "p99")),
        count(large).alias("large_count"),
        try_divide(F.sum(large), F.sum("size")).alias("large_share"),
    ]
    with temporary(
        clean.select("symbol", (col("price") * col("quantity")).alias("size")), "sizes"
    ) as sizes:
        # Once stored, the thresholds have a known size, so the trades need not be shuffled to meet them.
        thresholds = materialize(
            sizes.groupBy("symbol").agg(*quantiles("size", 50, 90, 99)), "thresholds"
        )
        return materialize(
            sizes.join(thresholds, "symbol").groupBy("symbol").agg(*figures),
            "large-trades",
        )


def build_daily_url_sketches(articles: DataFrame) -> DataFrame:
    """Per outlet and day of ingestion: the deliveries, and a sketch of their distinct urls."""
    return (
        articles.where(isnotnull("url") & isnotnull("ingestion_time"))
        .groupBy(
            outlet_name("source").alias("outlet"),
            utc_day("ingestion_time").alias("day"),
        )
        .agg(
            count("*").alias("delivery_count"),
            # The sketch would skip an empty url, but not its hash.
            theta_sketch_agg(xxhash64("url"), _SKETCH_BITS).alias("urls"),
        )
    )


def _estimate_distinct_urls(sketches: Column | str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_BITS))


def estimate_articles_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Each outlet's estimated distinct articles over an inclusive range of days, from the sketches alone."""
    chosen = sketches.where(col("day").between(first_day, last_day))
    return chosen.groupBy("outlet").agg(
        _estimate_distinct_urls("urls").alias("articles")
    )


def estimate_article_counts(sketches: DataFrame) -> DataFrame:
    """For each outlet-day, the estimated distinct articles of that day and of the week ending with it."""
    is_own_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("outlet", date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(is_own_day, col("delivery_count"))).alias("delivery_count"),
            _estimate_distinct_urls(when(is_own_day, col("urls"))).alias(
                "day_articles"
            ),
            _estimate_distinct_urls("urls").alias("week_articles"),
        )
        .where(isnotnull("delivery_count"))
    )
