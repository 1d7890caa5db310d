"""Tests that approximate percentiles and distinct counts stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.helpers import utc_time, collect_dicts, run_sql, values
from tickweave.functions.times import DAY, shift
from tickweave.operators import sketches
from tickweave.plans import prices, sql, upkeep

RANK_ERROR = 0.002


def assert_percentiles(
    row: dict, sorted_values: list[float], *percentiles: int
) -> None:
    for percentile in percentiles:
        lower_rank = bisect_left(sorted_values, row[f"p{percentile}"])
        upper_rank = bisect_right(sorted_values, row[f"p{percentile}"])
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + RANK_ERROR) * len(sorted_values)
        assert upper_rank >= (percentile / 100 - RANK_ERROR) * len(sorted_values)


def pair_with_exact_rows(
    spark, query, data_dir: str, *key_cols: str
) -> list[tuple[dict, dict]]:
    """Pair each query result row with the reference SQL row that has the same key."""
    result_sets = (
        collect_dicts(query(spark, data_dir)),
        run_sql(sql.build_statement(query.__name__), data_dir).to_pylist(),
    )
    estimated, exact = (
        {tuple(row[name] for name in key_cols): row for row in rows}
        for rows in result_sets
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_lag_percentiles(spark, data_dir):
    for row, exact in pair_with_exact_rows(
        spark, upkeep.ingestion_lag_quantiles, data_dir, "feed", "hour_start"
    ):
        assert (row["row_count"], row["max_lag"]) == (
            exact["row_count"],
            exact["max_lag"],
        )
        assert_percentiles(row, exact["sorted_values"], 50, 95, 99)


def test_trade_size_percentiles_and_exact_large_trade_share(spark, data_dir):
    for row, exact in pair_with_exact_rows(
        spark, prices.large_trade_thresholds, data_dir, "symbol"
    ):
        assert_percentiles(row, exact["sorted_values"], 50, 90, 99)
        large_sizes = [size for size in exact["sorted_values"] if size >= row["p99"]]
        assert (row["trade_count"], row["large_count"]) == (
            exact["trade_count"],
            len(large_sizes),
        )
        assert row["turnover"] == pytest.approx(exact["turnover"])
        assert row["large_share"] == pytest.approx(sum(large_sizes) / exact["turnover"])


def test_percentiles_stay_accurate_when_merged_across_many_partitions(spark):
    row_count = 500_000
    (row,) = collect_dicts(
        spark.range(row_count, numPartitions=50).agg(
            *sketches.quantiles("id", 50, 95, 99)
        )
    )
    assert_percentiles(row, range(row_count), 50, 95, 99)


def test_distinct_url_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    days_df = spark.range(100_000).withColumn("day", explode(lit([0, 1, 1])))
    articles_df = days_df.select(
        (col("id") + 50_000 * col("day")).cast("string").alias("url"),
        lit("Wire").alias("source"),
        shift(lit(utc_time("12:00")), DAY, col("day")).alias("ingestion_time"),
    )
    daily_sketches_df = sketches.build_daily_url_sketches(articles_df)
    first_day, second_day = values(
        sketches.estimate_article_counts(daily_sketches_df),
        "delivery_count",
        "day_articles",
        "week_articles",
    )
    assert first_day == pytest.approx((100_000, 100_000, 100_000), rel=0.05)
    assert second_day == pytest.approx((200_000, 100_000, 150_000), rel=0.05)
    assert values(
        sketches.estimate_articles_between(
            daily_sketches_df, date(2026, 5, 1), date(2026, 5, 31)
        )
    ) == [("Wire", second_day[2])]
    deduplicated_counts_df = sketches.estimate_article_counts(
        sketches.build_daily_url_sketches(articles_df.distinct())
    )
    assert {first_day[1:], second_day[1:]} == set(
        values(deduplicated_counts_df, "day_articles", "week_articles")
    )
