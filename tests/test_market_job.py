"""Tests for the main streaming job: late records, stops, failures and live mode."""

from __future__ import annotations

import json
import time
from contextlib import contextmanager
from datetime import timedelta

import pytest

from tests import examples
from tests.examples import make_article, make_observation, make_topic_records, trade
from tests.helpers import assert_rows, utc_time, values, write_tables
from tickweave.plans import market, streams
from tickweave.plans.streams import FolderOutputs
from tickweave.streaming.market import MarketJob
from tickweave.streaming.runs import RunMode, RunConfig


class FailingSink:
    """A sink that raises ConnectionError on every delivery."""

    def deliver(self, rows, batch):
        raise ConnectionError("sink is down")


class RecordingSink:
    """A sink that records the metadata of each delivered batch."""

    def __init__(self):
        self.batches, self.stamps = [], []

    def deliver(self, rows, batch):
        self.batches.append((batch.id, batch.may_be_retry))
        self.stamps += values(rows, "batch_id", "processed_at")


@contextmanager
def running_live(spark, job, folder):
    queries = job.start(
        spark,
        RunConfig(str(folder / "saved"), RunMode.LIVE, timedelta(milliseconds=50)),
    )
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def test_live_bar_is_emitted_once_with_context_as_of_window_close(
    spark, tape, tmp_path
):
    lake = FolderOutputs(str(tmp_path)).lake

    def ingest_and_read_bars(**feeds):
        tape.add(**feeds)
        for query in queries:
            query.processAllAvailable()
        return values(lake.read(spark), "window_start", "trade_count", "news_count")

    with running_live(spark, MarketJob(tape.source, [lake]), tmp_path) as queries:
        assert (
            ingest_and_read_bars(
                trades=[trade("A", utc_time("12:00:10"))],
                news=[make_article("first", utc_time("12:00"))],
            )
            == []
        )
        on_time_trades = [
            trade("A", utc_time("12:03")),
            trade("A", utc_time("12:00:20")),
        ]
        assert ingest_and_read_bars(trades=on_time_trades) == [
            (utc_time("12:00"), 2, 1)
        ]
        late_records = {
            "trades": [trade("A", utc_time("12:00:30"))],
            "news": [make_article("second", utc_time("12:01"))],
        }
        assert ingest_and_read_bars(**late_records) == [(utc_time("12:00"), 2, 1)]
        assert ingest_and_read_bars(trades=[trade("A", utc_time("12:06"))]) == [
            (utc_time("12:00"), 2, 1),
            (utc_time("12:03"), 1, 2),
        ]
        assert all(query.isActive for query in queries)


def test_backlog_processing_keeps_rows_with_extreme_timestamps(spark, tmp_path):
    timestamps = [
        utc_time("00:00", "0001-01-01"),
        utc_time("23:59:30", "1969-12-31"),
        utc_time("12:00"),
        utc_time("12:00", "9999-12-30"),
    ]
    feeds = {
        "trades": [
            trade("A", ts, price) for ts in timestamps for price in (90.0, 110.0)
        ],
        "articles": [make_article("rally", ts) for ts in timestamps],
        "observations": [
            make_observation("JOBS", "2026-01-01", 1.0, ts) for ts in timestamps
        ],
    }
    topics = zip(("trades_topic", "news_topic", "fred_topic"), feeds.values())
    records = [
        record for topic, rows in topics for record in make_topic_records(topic, rows)
    ]
    data_dir = write_tables(
        tmp_path, **feeds, topic_records=records, series_catalog=examples.CATALOG
    )
    for stream_query, batch_query in [
        (streams.market_stream, market.market_intelligence),
        (streams.stream_news_windows, market.news_windows),
        (streams.stream_macro_snapshots, market.macro_snapshots),
    ]:
        expected_df = batch_query(spark, data_dir)
        assert expected_df.count() == len(timestamps)
        assert_rows(
            values(stream_query(spark, data_dir), *expected_df.columns),
            values(expected_df),
        )
    assert values(streams.stream_feed_sessions(spark, data_dir), "first_trade") == [
        (ts,) for ts in timestamps
    ]
    assert streams.stream_sliding_volatility(spark, data_dir).count() == 5 * len(
        timestamps
    )
