"""Tests for the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

import pytest

from tests.examples import bar
from tests.helpers import utc_time, get_physical_plan
from tickweave.functions.times import is_in_date_range
from tickweave.jobs.trade_table import prune_by_id_buckets
from tickweave.operators import macro
from tickweave.operators.bars import trade_bars
from tickweave.operators.cleaning import clean_trades
from tickweave.plans import market, newsroom, prices, risk, upkeep
from tickweave.sources.tables import read_table

NATIVE_QUERIES = [
    market.market_intelligence,
    market.market_alerts,
    market.latest_per_symbol,
    prices.trades_with_quotes,
    prices.bars_with_spreads,
    prices.gap_filled_prices,
    risk.alert_threshold_sweep,
    risk.alert_outcomes,
    newsroom.sentiment_lead_lag,
    upkeep.late_arrival_audit,
]


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, sample_dir, query):
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian",
        " ".join(get_plan_operators(query(spark, sample_dir))),
    )


def test_bars_prune_columns_and_shuffle_only_partial_aggregates(spark, sample_dir):
    bars_df = market.trade_bars(spark, sample_dir)
    assert (
        "struct<symbol:string,price:double,quantity:double,event_time:timestamp>"
        in get_physical_plan(bars_df)
    )
    operators = get_plan_operators(bars_df)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_unskewed_revisions_use_one_shuffle_and_one_sort(spark, sample_dir):
    operators = get_plan_operators(
        macro.find_revisions(read_table(spark, sample_dir, "observations"))
    )
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (1, 1, 1)


def test_trade_deduplication_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    operators = get_plan_operators(
        clean_trades(read_table(spark, sample_dir, "trades"))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "SortAggregate"


def test_building_candles_plan_triggers_no_spark_job(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "building")
    prices.minute_candles(spark, sample_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("building")


def test_stored_keys_are_pruned_to_increment_buckets_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = spark.range(1_000_000).selectExpr("'A' AS symbol", "id AS trade_id")
    pruned_df = prune_by_id_buckets(
        stored_df, stored_df.where("trade_id IN (5, 900000)")
    )
    assert "Exchange" not in get_plan_operators(pruned_df)
    assert pruned_df.count() < 10_000


def test_latest_bars_are_selected_before_enrichment_joins(spark, sample_dir):
    operators = get_plan_operators(market.latest_per_symbol(spark, sample_dir))
    assert operators.index("Window") < min(
        i for i, operator in enumerate(operators) if operator.endswith("Join")
    )


def test_symbol_and_date_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(symbol,BTCUSDT)" in get_physical_plan(
        market.symbol_history(spark, sample_dir)
    )
    day = utc_time("12:00").date()
    plan = get_physical_plan(
        read_table(spark, sample_dir, "trades").where(
            is_in_date_range("event_time", day, day)
        )
    )
    assert "GreaterThanOrEqual(event_time" in plan
    assert "LessThan(event_time" in plan
