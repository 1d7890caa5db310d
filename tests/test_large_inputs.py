"""Tests for large-input code paths, forced with low thresholds and compared with reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.examples import make_observation, trade
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    utc_time,
    create_df,
    get_physical_plan,
    values,
    write_tables,
)
from tickweave.operators.candles import compute_minute_returns
from tickweave.operators.cleaning import find_id_gaps
from tickweave.operators.clipping import build_sigma_clipped_bars
from tickweave.operators.correlations import return_correlations
from tickweave.operators.graph import connected_components
from tickweave.operators.indicators import compute_momentum
from tickweave.operators.joins import balanced_join, salted_join
from tickweave.operators.macro import find_revisions
from tickweave.operators.slices import with_preceding_aggregates
from tickweave.plans import inputs, sql
from tickweave.sources.tables import read_table


def test_sigma_clipping_iterates_until_convergence(spark):
    prices = [100.0] * 30 + [200.0, 1e4, 1e6, 1e8]
    trades_df = create_df(
        spark, "trades", [trade("A", utc_time("12:00"), price) for price in prices]
    )
    assert values(build_sigma_clipped_bars(trades_df)) == [
        ("A", utc_time("12:00"), 34, 4, 4, 100.0, 0.0)
    ]


def test_correlations_of_near_constant_returns_are_numerically_stable_across_time_buckets(
    spark,
):
    noise = np.random.default_rng(1).normal(size=(2, 60))
    returns_a = 0.001 + 1e-11 * noise[0]
    returns_b = 0.001 + 1e-11 * noise.sum(axis=0)
    minutes = [utc_time("12:00") + timedelta(minutes=300 * step) for step in range(60)]
    rows = [
        (symbol, *point)
        for symbol, returns in {"A": returns_a, "B": returns_b}.items()
        for point in zip(minutes, returns.tolist())
    ]
    schema = "symbol string, window_start timestamp, log_return double"
    actual = values(
        return_correlations(
            spark.createDataFrame([*rows, ("A", utc_time("12:01"), -0.5)], schema)
        )
    )
    beta = np.cov(returns_a, returns_b)[0, 1] / np.var(returns_a, ddof=1)
    assert_rows(
        actual,
        [("A", "B", 60, np.corrcoef(returns_a, returns_b)[0, 1], beta)],
        tolerance=1e-6,
    )


def test_ema_carries_state_across_blocks_over_multiple_years(spark):
    closes = pd.Series(np.random.default_rng(2).uniform(1, 2, 3000))
    rows = [
        ("A", utc_time("12:00") + timedelta(days=day), close)
        for day, close in closes.items()
    ]
    candles_df = spark.createDataFrame(
        rows, "symbol string, window_start timestamp, close_price double"
    )
    ema_values = [
        value
        for _, value in values(compute_momentum(candles_df), "window_start", "ema_slow")
    ]
    assert ema_values == pytest.approx(
        closes.ewm(span=26, adjust=False).mean().tolist()
    )


def test_tiled_correlations_match_reference_sql(spark, sample_dir):
    correlations_df = return_correlations(
        compute_minute_returns(inputs.load_minute_candles(spark, sample_dir)),
        tile_symbols=7,
    )
    assert_matches_sql(
        correlations_df, sql.build_statement("return_correlations"), sample_dir
    )


def test_lookup_above_broadcast_threshold_uses_salted_join(spark):
    skewed_df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 5) AS key")
    lookup_df = spark.range(8).selectExpr("id % 4 AS key", "id AS entry")
    joined_df = balanced_join(skewed_df, lookup_df, "key", ["id"], broadcast_rows=7)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert values(joined_df, "id", "key", "entry") == values(
        skewed_df.join(lookup_df, "key"), "id", "key", "entry"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "if(id < 200, 0, nullif(id % 6, 5)) AS key"
    )
    lookup_df = spark.range(8).selectExpr("id % 4 AS key", "id AS entry")
    assert values(salted_join(skewed_df, lookup_df, ["key"], ["id"], how)) == values(
        skewed_df.join(lookup_df, "key", how)
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]
    assert (
        values(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_finds_id_gaps_across_full_int64_range(spark):
    boundaries = [
        3 - 2**63,
        -(2**62),
        -(2**22),
        0,
        2**22,
        2**43,
        2**53,
        2**62,
        2**63 - 3,
    ]
    rng = random.Random(5)
    ids = {
        symbol: sorted(
            rng.sample(
                [boundary + n for boundary in boundaries for n in range(-3, 3)], 25
            )
        )
        for symbol in "ABC"
    }
    trades_df = create_df(
        spark,
        "trades",
        [
            trade(symbol, utc_time("12:00"), trade_id=n)
            for symbol in ids
            for n in ids[symbol]
        ],
    )
    adjacent_ids = [
        (symbol, *pair) for symbol in ids for pair in itertools.pairwise(ids[symbol])
    ]
    expected = [
        (symbol, low + 1, high - 1, high - low - 1)
        for symbol, low, high in adjacent_ids
        if high - low > 1
    ]
    assert (
        values(
            find_id_gaps(trades_df),
            "symbol",
            "first_missing",
            "last_missing",
            "missing_count",
        )
        == expected
    )


@pytest.fixture
def refetched_dir(tmp_path) -> str:
    """Synthetic observations skewed to one period, with ties, duplicates, reverted values, unchanged runs and invalid rows."""
    rng, rows = random.Random(6), []
    for series_id, count in {
        "HOT": 9000,
        "hot": 300,
        "": 300,
        "ONCE": 1,
        None: 50,
    }.items():
        for minute in rng.choices(range(3000), k=count):
            value = (
                1.0
                if minute // 150 % 2
                else rng.choice([1.0, 1.0, 2.0, -3.0, None, np.nan, np.inf])
            )
            rows.append(
                make_observation(
                    series_id,
                    "2026-01-01",
                    value,
                    utc_time("00:00") + timedelta(minutes=minute),
                )
            )
    rows += [
        make_observation("HOT", period, 5.0, utc_time("01:00"))
        for period in ("2026-02-01", None)
    ]
    rows += [
        make_observation(series_id, "2026-01-01", 5.0, None)
        for series_id in ("HOT", "hot")
    ]
    return write_tables(tmp_path, observations=rows + rows[::5])


def test_revisions_match_reference_sql_for_skewed_and_unskewed_periods(
    spark, refetched_dir
):
    revisions_df = find_revisions(read_table(spark, refetched_dir, "observations"))
    assert_matches_sql(
        revisions_df, sql.build_statement("macro_revisions"), refetched_dir
    )


def test_skewed_period_is_distributed_across_partitions(
    spark, configure, refetched_dir
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    revisions_df = find_revisions(read_table(spark, refetched_dir, "observations"))
    hot_key_pdf = (
        revisions_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("series_id == 'HOT'")
    )
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 2


@pytest.fixture
def crowded(spark):
    """A skewed DataFrame where most rows share one key: a third at one position and another third in a narrow range."""
    position_expr = "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN 400 + id % 200 ELSE hash(id) END AS position"
    return spark.range(6000).selectExpr(
        "id", "if(id % 10 = 0, NULL, 'hot') AS key", position_expr, "id AS amount"
    )


@pytest.mark.parametrize(
    "guided_by",
    ["true", "position > 600", "false"],
    ids=["all rows", "some rows", "no rows"],
)
def test_preceding_aggregates_match_window_function_for_any_split_points(
    crowded, guided_by
):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_preceding_aggregates(
        crowded,
        "key",
        col("position"),
        {"amount": F.sum},
        ["id"],
        crowded.where(guided_by),
    )
    assert values(result_df) == values(
        crowded.withColumn("amount", F.sum("amount").over(preceding_window))
    )


def test_skewed_position_is_distributed_across_partitions(configure, crowded):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = with_preceding_aggregates(
        crowded, "key", col("position"), {"amount": F.sum}, ["id"]
    )
    result_pdf = result_df.withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 4
