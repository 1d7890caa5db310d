"""Query edge cases on small synthetic inputs with hand-computed results: midnight, ties, interval bounds and nulls."""

from __future__ import annotations

import json
import math
from datetime import date

import pytest

from tests.examples import CATALOG, NEXT_DAY, make_article, make_observation, trade
from tests.helpers import assert_rows, utc_time, values, write_tables
from tickweave.plans import market, marts, newsroom, prices, risk, upkeep

FIRST = date(2026, 5, 19)
SECOND = date(2026, 5, 20)
MIDNIGHT = utc_time("00:00", NEXT_DAY)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        tables["trades"] = [
            {"trade_id": trade_id, **row}
            for trade_id, row in enumerate(tables.get("trades", []))
        ]
        assert_rows(values(query(spark, write_tables(tmp_path, **tables))), expected)

    return assert_query_result


def make_lot(
    portfolio_id, symbol, quantity, opened=utc_time("00:00"), closed=None
) -> dict:
    return {
        "portfolio_id": portfolio_id,
        "symbol": symbol,
        "quantity": quantity,
        "opened_at": opened,
        "closed_at": closed,
    }


def make_volatile_trades(symbol, minute, spread=10.0) -> list[dict]:
    """Return three trades priced around 100 with a volatility of ``spread / 100``."""
    return [trade(symbol, minute, 100 + step * spread) for step in (-1, 0, 1)]


def test_valuation_uses_last_known_price_for_lots_held_at_midnight(check):
    trades = [
        trade("A", utc_time("23:59"), 10.0),
        trade("A", utc_time("23:59"), 20.0),
        trade("B", MIDNIGHT, 5.0),
    ]
    holdings = [
        *(
            make_lot(1, "A", 2.0, closed=MIDNIGHT),
            make_lot(1, "A", -1.0),
            make_lot(1, "B", 4.0),
            make_lot(1, "A", math.nan),
        ),
        *(
            make_lot(2, "A", 1.0, opened=MIDNIGHT),
            make_lot(2, "A", 9.0, closed=utc_time("23:59:59.999999")),
            make_lot(3, "a", 1.0),
        ),
    ]
    expected = [
        (1, FIRST, 3, 1, 20.0, 60.0),
        (1, SECOND, 2, 0, 0.0, 40.0),
        (2, SECOND, 1, 0, 20.0, 20.0),
    ]
    expected += [(3, day, 1, 1, 0.0, 0.0) for day in (FIRST, SECOND)]
    check(risk.portfolio_valuation, expected, trades=trades, holdings=holdings)


def test_value_at_risk_over_twenty_hours_is_second_worst_loss(check):
    trades = [trade("B", utc_time(f"{hour:02}:00"), 1.0) for hour in range(20)]
    for hour, close in {1: 80.0, 2: 90.0, 3: 125.0}.items():
        trades += [
            trade("A", utc_time(f"0{hour}:00")),
            trade("A", utc_time(f"0{hour}:59:59"), close),
        ]
    holdings = [
        make_lot(1, "A", 8.0),
        make_lot(1, "A", 5.0, closed=MIDNIGHT),
        make_lot(2, "A", -8.0),
        make_lot(3, "UNTRADED", 1.0),
    ]
    expected = [
        (1, 1000.0, 100.0, 150.0, 200.0, 20),
        (2, -1000.0, 0.0, 125.0, 250.0, 20),
    ]
    check(risk.portfolio_value_at_risk, expected, trades=trades, holdings=holdings)


def test_alert_exposure_includes_lot_open_time_and_excludes_close_time(check):
    much_later = utc_time("12:00", "2027-01-07")
    trades = [
        *make_volatile_trades("A", utc_time("23:58")),
        *make_volatile_trades("A", utc_time("23:59"), 20.0),
        *make_volatile_trades("A", MIDNIGHT),
        *make_volatile_trades("A", much_later),
    ]
    holdings = [
        *(
            make_lot(1, "A", None, utc_time("23:58"), MIDNIGHT),
            make_lot(1, "A", 1.0, utc_time("23:59"), MIDNIGHT),
        ),
        *(
            make_lot(2, "A", 1.0, utc_time("23:59:00.000001")),
            make_lot(3, "A", 1.0, utc_time("23:58:01"), utc_time("23:59")),
        ),
    ]
    expected = [
        (1, FIRST, 2, 1, utc_time("23:58"), 0.2),
        (2, SECOND, 1, 1, MIDNIGHT, 0.1),
    ]
    expected += [(2, much_later.date(), 1, 1, much_later, 0.1)]
    check(risk.portfolio_alert_exposure, expected, trades=trades, holdings=holdings)


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(check):
    closes = {
        utc_time("23:56"): 100.0,
        utc_time("23:57"): 100.0,
        utc_time("23:59"): 50.0,
        MIDNIGHT: 50.0,
        utc_time("00:07", NEXT_DAY): 100.0,
    }
    trades = [trade("A", *close) for close in closes.items()] + [
        trade("UP", utc_time("12:00"), 1.0)
    ]
    expected = [
        (
            "A",
            0.5,
            utc_time("23:56"),
            100.0,
            utc_time("23:59"),
            50.0,
            utc_time("00:07", NEXT_DAY),
        )
    ]
    check(
        prices.max_drawdowns,
        [*expected, ("UP", 0.0, utc_time("12:00"), 1.0, utc_time("12:00"), 1.0, None)],
        trades=trades,
    )


def test_alert_episode_spans_midnight_but_splits_on_missing_minute(check):
    trades = [
        *make_volatile_trades("A", utc_time("23:59")),
        trade("A", MIDNIGHT),
        trade("A", utc_time("00:02", NEXT_DAY)),
        *make_volatile_trades(None, MIDNIGHT),
    ]
    expected = [
        ("A", utc_time("23:59"), utc_time("00:01", NEXT_DAY), 2, 4, 0.1, "both"),
        (
            "A",
            utc_time("00:02", NEXT_DAY),
            utc_time("00:03", NEXT_DAY),
            1,
            1,
            None,
            "sentiment",
        ),
    ]
    check(
        risk.alert_episodes,
        expected,
        trades=trades,
        articles=[make_article("crash risk", MIDNIGHT)],
    )


def test_alert_outcome_requires_candle_exactly_one_horizon_later(check):
    trades = [
        *make_volatile_trades("A", utc_time("23:59")),
        trade("A", MIDNIGHT, 110.0),
        trade("A", utc_time("00:04", NEXT_DAY), 55.0),
    ]
    trades.append(trade("A", utc_time("00:15", NEXT_DAY), 220.0))
    doubling_log_return = math.log(2)
    expected = [
        ("volatility", 1, 1, 0.0, 0.0, 0.0),
        ("volatility", 5, 1, -doubling_log_return, doubling_log_return, 0.0),
    ]
    check(
        risk.alert_outcomes,
        [*expected, ("none", 15, 1, doubling_log_return, doubling_log_return, 1.0)],
        trades=trades,
    )


def test_follower_publishes_strictly_after_another_outlet_within_one_day(check):
    articles = [
        make_article(
            "Big rally!",
            utc_time("12:00"),
            url="1",
            source="Wire",
            ingestion_time=utc_time("12:00:01"),
        ),
        make_article(
            "edited",
            utc_time("12:00"),
            url="1",
            source="Wire",
            ingestion_time=utc_time("13:00"),
        ),
        make_article(
            "big rally",
            utc_time("12:00"),
            url="2",
            source="Wire",
            ingestion_time=utc_time("12:00:04"),
        ),
        make_article("BIG  RALLY", utc_time("12:00"), url="3", source="Post"),
        make_article("big, rally", utc_time("12:00", NEXT_DAY), url="4", source=""),
        make_article("big rally", utc_time("12:00:00.000001", NEXT_DAY), url="5"),
        make_article("big rally", None, url="6", source="Undated"),
    ]
    expected = [
        ("Wire", 2, 3, 1.0, 2.5, 0),
        ("Post", 1, 1, 1.0, None, 0),
        ("unknown", 2, 2, 1.0, None, 1),
    ]
    check(newsroom.outlet_scorecard, expected, articles=articles)


def test_features_use_only_data_ingested_before_bar_end(check):
    ingestion_times = {"rally": utc_time("11:31"), "crash": utc_time("12:01")}
    fetches = [
        ("2026-02-01", 1.0, utc_time("08:00")),
        ("2026-01-01", 9.0, utc_time("09:00")),
        ("2026-02-01", 2.0, utc_time("12:01")),
    ]
    expected = [
        (None, utc_time("12:00"), 100.0, None, 1, 1.0, [None, 1.0], 0.1),
        (None, utc_time("12:01"), 100.0, 0.1, 1, -1.0, [None, 2.0], None),
    ]
    check(
        marts.point_in_time_features,
        expected,
        trades=[
            trade(None, utc_time("12:00")),
            *make_volatile_trades(None, utc_time("12:01")),
        ],
        articles=[
            make_article(title, None, url=title, ingestion_time=time)
            for title, time in ingestion_times.items()
        ],
        observations=[make_observation("JOBS", *fetch) for fetch in fetches],
        series_catalog=CATALOG,
    )


def test_macro_revisions_collapse_consecutive_equal_values_within_and_across_hours(
    check,
):
    fetches = [
        ("08:00", 1.0),
        ("08:10", 1.0),
        ("08:20", 2.0),
        ("08:20", 0.0),
        ("08:59", 1.0),
        ("09:00", 1.0),
    ]
    fetches += [
        ("10:00", None),
        ("11:00", 1.0),
        ("11:30", 3.0),
        ("12:00", 4.0),
        ("13:00", 4.0),
    ]
    versions = [(1.0, "08:00", None), (2.0, "08:20", 1.0), (1.0, "08:59", -1.0)]
    versions += [(3.0, "11:30", 2.0), (4.0, "12:00", 1.0)]
    end_times = [*(utc_time(start) for _, start, _ in versions[1:]), None]
    expected = [
        ("S", date(2026, 1, 1), version, value, utc_time(start), end, change)
        for version, ((value, start, change), end) in enumerate(
            zip(versions, end_times), 1
        )
    ]
    rows = [
        make_observation("S", "2026-01-01", value, utc_time(time))
        for time, value in fetches
    ]
    check(marts.macro_revisions, expected, observations=rows)


def test_late_arrival_audit_counts_trade_as_dropped_once_watermark_reaches_window_end(
    check,
):
    arrivals = [
        ("12:03", "13:00"),
        ("11:00", "13:00"),
        ("12:00:59.5", "13:01"),
        ("12:01", "13:01"),
        ("12:03", "13:01"),
    ]
    trades = [
        trade("A", utc_time(event_time), ingestion_time=utc_time(arrival_time))
        for event_time, arrival_time in arrivals
    ] + [trade("A", utc_time("23:00"))]
    check(upkeep.late_arrival_audit, [("trades", FIRST, 5, 2, 1, 120.5)], trades=trades)


def test_news_poll_yield_counts_only_first_seen_articles(check):
    responses = [
        ("12:00", "ok", "abcde"),
        ("12:00", "ok", "abcde"),
        ("12:59:59", "error", "f"),
        ("13:00", "ok", "eff"),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "received_at": utc_time(time),
            "payload": json.dumps({"status": status, "articles": articles}),
        }
        for poll_id, (time, status, urls) in enumerate(responses)
        for articles in [[{"url": url} for url in urls]]
    ]
    check(
        upkeep.news_poll_yield,
        [(utc_time("12:00"), 3, 5, 2, 1), (utc_time("13:00"), 1, 1, 0, 0)],
        news_polls=polls,
    )


def test_macro_fetch_gaps_cover_every_recorded_day_without_a_value(check):
    fetches = [
        ("JOBS", 1.0, utc_time("23:59:59")),
        ("JOBS", None, MIDNIGHT),
        ("OTHER", 1.0, utc_time("00:00", "2026-05-21")),
    ]
    rows = [
        make_observation(series_id, None, value, time)
        for series_id, value, time in fetches
    ]
    last_day = date(2026, 5, 21)
    expected = [("JOBS", SECOND, last_day, 2), ("PRICES", FIRST, last_day, 3)]
    check(upkeep.macro_fetch_gaps, expected, observations=rows, series_catalog=CATALOG)


def test_latest_row_is_enriched_from_news_window_containing_its_minute(check):
    expected_row = (
        utc_time("12:05"),
        utc_time("12:06"),
        None,
        7.0,
        7.0,
        7.0,
        1.0,
        1,
        None,
        -1.0,
        1,
        "crash",
        None,
    )
    articles = [
        make_article("rally", utc_time("12:04:59")),
        make_article("crash", utc_time("12:09:59")),
    ]
    trades = [trade(None, utc_time("12:04")), trade(None, utc_time("12:05"), 7.0)]
    check(market.latest_per_symbol, [expected_row], trades=trades, articles=articles)
