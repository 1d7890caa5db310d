"""Test bars, news windows, macro snapshots, the enrichment join and the alert rule against hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest

from tests import examples
from tests.examples import make_article, bar, make_observation, trade
from tests.helpers import assert_rows, utc_time, create_df, values
from tickweave.operators import alerts, serving
from tickweave.operators.bars import trade_bars
from tickweave.operators.enrichment import enrich, join_news
from tickweave.operators.macro import macro_snapshots
from tickweave.operators.news import distinct_articles, news_windows
from tickweave.plans import inputs
from tickweave.settings import AlertRule
from tickweave.sources.schemas import ENRICHED_SCHEMA


@pytest.fixture
def enriched(spark, example_dir):
    return enrich(*inputs.load_feeds(spark, example_dir))


def test_enrich_returns_expected_columns_and_rows(enriched):
    assert enriched.columns == ENRICHED_SCHEMA.names
    assert_rows(values(enriched), examples.ENRICHED_ROWS)


def test_alert_messages_are_keyed_and_omit_null_fields(enriched):
    messages_by_key = dict(values(alerts.build_alert_messages(enriched)))
    assert list(messages_by_key) == examples.ALERT_KEYS
    message = json.loads(messages_by_key["ETHUSDT-2026-05-19 12:05:00"])
    assert set(message) == set(ENRICHED_SCHEMA.names) - {"volatility"}
    assert message["window_start"] == "2026-05-19T12:05:00.000Z"
    assert message["macro_snapshot"] == examples.SNAPSHOT


def test_alert_thresholds_are_inclusive_and_ignore_nulls(spark):
    metrics_by_symbol = {
        "a": (0.015, None),
        "b": (None, -2.0),
        "c": (0.02, 2.0),
        "d": (0.0149, 1.99),
        "e": (None, None),
    }
    rows = [
        bar(symbol, utc_time("12:00"), volatility=v, sentiment_score=s)
        for symbol, (v, s) in metrics_by_symbol.items()
    ]
    signals = create_df(spark, ENRICHED_SCHEMA, rows)
    assert values(alerts.alerts(signals), "symbol", "cause") == [
        ("a", "volatility"),
        ("b", "sentiment"),
        ("c", "both"),
    ]
    assert [
        flag for _, flag in values(signals.select("symbol", alerts.is_alert()))
    ] == [True, True, True, False, False]
    assert values(alerts.alerts(signals, AlertRule(0.02, 3.0)), "symbol", "cause") == [
        ("c", "volatility")
    ]


def test_bars_count_all_rows_but_aggregate_only_finite_values(spark):
    rows = [
        trade(None, utc_time("12:00"), price, quantity=price)
        for price in (math.nan, math.inf, None)
    ]
    rows += [
        trade("A", utc_time("12:00"), -1.0),
        trade("A", utc_time("12:00"), -3.0),
        trade("A", None),
    ]
    bars = trade_bars(create_df(spark, "trades", rows))
    assert values(
        bars, "symbol", "trade_count", "avg_price", "total_quantity", "volatility"
    ) == [
        ("A", 2, -2.0, 2.0, 0.0),
        (None, 3, None, None, 0.0),
    ]


def test_news_windows_use_earliest_title_and_count_duplicates_unless_deduplicated(
    spark,
):
    rows = [
        make_article(None, utc_time("12:00"), url="u1"),
        make_article("b gains", utc_time("12:01"), url="u2"),
    ]
    articles = create_df(
        spark,
        "articles",
        [*rows, rows[1], make_article("a", utc_time("12:01"), url="u3")],
    )
    columns = ("news_count", "sentiment_score", "sample_headline")
    assert values(news_windows(articles), *columns) == [(4, 1.0, "a")]
    assert values(news_windows(distinct_articles(articles)), *columns) == [
        (3, 2 / 3, "a")
    ]


@pytest.mark.parametrize(
    ("pick", "prices"), [("earliest", "319.5"), ("latest", "320.1")]
)
def test_snapshot_uses_selected_period_and_null_for_missing_values(spark, pick, prices):
    edge_case_rows = [
        make_observation("GAP", "2026-01-01", math.nan, utc_time("09:00")),
        make_observation(None, "2026-01-01", 1.0, utc_time("09:00")),
    ]
    rows = [
        *examples.OBSERVATIONS,
        *edge_case_rows,
        make_observation("PRICES", None, 5.0, utc_time("09:00")),
    ]
    snapshots = macro_snapshots(create_df(spark, "observations", rows), pick=pick)
    expected = f'{{"GAP":null,"JOBS":"158627.0","PRICES":"{prices}"}}'
    assert values(snapshots) == [
        (utc_time("00:00"), utc_time("00:00", examples.NEXT_DAY), expected, 3)
    ]


@pytest.mark.parametrize("minutes", [5, 7])
def test_equi_join_on_floored_window_start_matches_range_join(
    spark, awkward_dir, minutes
):
    trades, articles, _ = inputs.load_feeds(spark, awkward_dir)
    bars = trade_bars(trades)
    window_duration = timedelta(minutes=minutes)
    windows = values(
        news_windows(articles, window_duration),
        "window_start",
        "window_end",
        "news_count",
    )
    expected = [
        (
            symbol,
            bar_start,
            next(
                (
                    count
                    for news_start, news_end, count in windows
                    if news_start <= bar_start < news_end
                ),
                None,
            ),
        )
        for symbol, bar_start in values(bars, "symbol", "window_start")
    ]
    joined = join_news(bars, news_windows(articles, window_duration), window_duration)
    assert_rows(values(joined, "symbol", "window_start", "news_count"), expected)


def test_enrich_is_independent_of_input_partitioning(spark, awkward_dir):
    feeds = inputs.load_feeds(spark, awkward_dir)
    assert_rows(
        values(enrich(*(feed.repartition(5) for feed in feeds))), values(enrich(*feeds))
    )


def test_serving_queries_return_latest_rows_first(enriched):
    assert values(serving.latest_per_symbol(enriched, "BTCUSDT"), "window_start") == [
        (utc_time("12:01"),)
    ]
    history = serving.get_symbol_history(enriched, "BTCUSDT")
    assert values(history, "place", "window_start") == [
        (1, utc_time("12:01")),
        (2, utc_time("12:00")),
    ]
    assert values(
        serving.get_recent_alerts(alerts.alerts(enriched), 1), "symbol", "cause"
    ) == [("ETHUSDT", "sentiment")]
