"""Tests for operators and jobs with non-default parameters, compared with pandas or hand-computed results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.examples import NEXT_DAY, make_article, trade
from tests.helpers import utc_time, create_df, values
from tickweave.functions.times import MINUTE, SECOND
from tickweave.operators import candles, indicators, mentions, quotes


@pytest.fixture(scope="module")
def closes() -> pd.DataFrame:
    """Close prices for three days of gap-free minute candles, followed by weeks of roughly one candle per day."""
    rng = np.random.default_rng(8)
    step_minutes = np.concatenate([np.ones(3 * 1440), rng.integers(1, 3000, 40)])
    window_starts = utc_time("00:00") + pd.to_timedelta(
        step_minutes.cumsum(), unit="min"
    )
    prices = 100 * np.exp(rng.normal(0, 0.01, len(step_minutes)).cumsum())
    return pd.DataFrame(
        {
            "symbol": "A",
            "window_start": window_starts,
            "close_price": prices,
            "volume": 1.0,
        }
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values("window_start", ignore_index=True)


@pytest.mark.parametrize(("fast", "slow", "strength"), [(2, 3, 2), (200, 5000, 30)])
def test_ema_and_rsi_match_pandas_for_short_and_long_spans(
    spark, closes, fast, slow, strength
):
    momentum = to_sorted_pandas(
        indicators.compute_momentum(spark.createDataFrame(closes), fast, slow, strength)
    )
    for column, span in {"ema_fast": fast, "ema_slow": slow}.items():
        np.testing.assert_allclose(
            momentum[column], closes.close_price.ewm(span=span, adjust=False).mean()
        )
    deltas = closes.close_price.diff()
    avg_gain, avg_abs_change = (
        series.ewm(alpha=1 / strength, adjust=False).mean()
        for series in (deltas.clip(lower=0), deltas.abs())
    )
    np.testing.assert_allclose(
        momentum.rsi, (100 * avg_gain / avg_abs_change).where(closes.index >= strength)
    )


def test_price_band_lookback_spans_multiple_sparse_days(spark, closes):
    bands = to_sorted_pandas(
        indicators.compute_price_bands(
            spark.createDataFrame(closes), length=7, deviations=1.5
        )
    )
    rolling = closes.close_price.rolling(7)
    np.testing.assert_allclose(
        bands.upper_band, (rolling.mean() + 1.5 * rolling.std()).dropna()
    )


@pytest.mark.parametrize("limit", [2, 2000])
def test_close_prices_are_forward_filled_up_to_limit(spark, closes, limit):
    filled = to_sorted_pandas(
        candles.fill_candle_gaps(spark.createDataFrame(closes), limit)
    )
    minute_index = pd.date_range(
        closes.window_start.min(),
        closes.window_start.max() + limit * MINUTE,
        freq="min",
    )
    expected = (
        closes.set_index("window_start")
        .close_price.reindex(minute_index)
        .ffill(limit=limit - 1)
        .dropna()
    )
    assert filled.close_price.tolist() == expected.tolist()


def test_quotes_expire_after_sub_minute_max_age(spark):
    quote = {
        "symbol": "A",
        "update_id": 1,
        "quote_time": utc_time("12:00:50"),
        "bid_price": 99.0,
        "ask_price": 101.0,
    }
    quotes_df = create_df(spark, "book_quotes", [quote])
    trade_times = ["12:00:49.999999", "12:00:50", "12:01:20", "12:01:20.000001"]
    trades_df = create_df(
        spark,
        "trades",
        [
            trade("A", utc_time(time_str), 101.0, trade_id=n)
            for n, time_str in enumerate(trade_times)
        ],
    )
    sides = values(
        quotes.join_trades_to_quotes(trades_df, quotes_df, 30 * SECOND),
        "trade_id",
        "side",
    )
    assert sides == [(0, None), (1, "buy"), (2, "buy"), (3, None)]
    spreads = values(quotes.compute_minute_spreads(quotes_df, 30 * SECOND))
    assert spreads == [
        (utc_time("12:00"), "A", 10.0, 200.0),
        (utc_time("12:01"), "A", 20.0, 200.0),
    ]


def test_price_impact_windows_include_start_and_exclude_end(spark):
    trade_times = ["11:59:49", "11:59:50", "12:00:00", "12:00:09", "12:00:10"]
    trades_df = create_df(
        spark,
        "trades",
        [
            trade("A", utc_time(time_str), n + 1.0, trade_id=n)
            for n, time_str in enumerate(trade_times)
        ],
    )
    schema = "url string, symbol string, published_at timestamp, sentiment_score double"
    mentions_df = spark.createDataFrame(
        [("u", symbol, utc_time("12:00"), 1.0) for symbol in "AB"], schema
    )
    impact = [
        row[4:]
        for row in values(
            mentions.compute_price_impact(mentions_df, trades_df, 10 * SECOND)
        )
    ]
    assert impact == [(2.0, 4.0, 1.0, 1, 2), (None, None, None, 0, 0)]
