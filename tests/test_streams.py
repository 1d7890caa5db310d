"""Stop and restart tests for the auxiliary streams. Each run starts a new query from the same checkpoint."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.examples import (
    CATALOG,
    NEXT_DAY,
    make_article,
    frame_of,
    make_observation,
    trade,
)
from tests.helpers import utc_time, create_df, append_parquet_file, values
from tickweave.operators.messages import decode_macro, decode_news, decode_trades
from tickweave.settings import SettingsError, Topics
from tickweave.sinks.tables import read_deliveries
from tickweave.sources.schemas import INSTANT, RECORD_SCHEMA, TEXT, schema
from tickweave.sources.tables import stream_parquet, stream_table
from tickweave.sources.topics import FolderBroker, ArchiveReplaySource
from tickweave.streaming import archive, distinct, notifications, publishers, signals
from tickweave.streaming.runs import RunMode, RunConfig, start, to_parquet

TOPICS = Topics()
MACRO_PAYLOAD = json.dumps({"observations": [{"date": "2026-01-01", "value": "1.5"}]})
FETCHES = [
    {
        "fetch_id": 1,
        "series_id": "JOBS",
        "received_at": utc_time("23:59"),
        "payload": MACRO_PAYLOAD,
    },
    {
        "fetch_id": 2,
        "series_id": "PRICES",
        "received_at": utc_time("00:00", NEXT_DAY),
        "payload": MACRO_PAYLOAD,
    },
]


@pytest.fixture
def run(tmp_path):
    return RunConfig(str(tmp_path / "saved"), RunMode.CATCH_UP)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def emit(spark, run, output):
    """Run a signal on the available input and return the selected columns of all rows emitted so far."""

    def run_once(signal, events_df, *columns, mode=RunMode.CATCH_UP):
        signal.start(events_df, output, replace(run, mode=mode)).awaitTermination()
        return values(spark.read.parquet(output), *columns)

    return run_once


def test_closed_bar_drops_late_trades_and_evicts_state(spark, tape, emit, run, output):
    trades_df = decode_trades(tape.source.subscribe(spark, TOPICS.trades))
    signal = signals.build_bar_signal()
    tape.add([trade("A", utc_time("12:00:10")), trade("B", utc_time("12:03:00"))])
    assert emit(signal, trades_df, "window_start", "trade_count") == [
        (utc_time("12:00"), 1)
    ]
    tape.add(
        [
            trade("A", utc_time("12:00:59")),
            trade("A", utc_time("11:00")),
            trade("A", utc_time("12:01")),
            trade("B", utc_time("12:03:01")),
        ]
    )
    drain_query = signal.start(trades_df, output, replace(run, mode=RunMode.DRAIN))
    bars = values(spark.read.parquet(output), "window_start", "trade_count")
    assert bars == [
        (utc_time("12:00"), 1),
        (utc_time("12:01"), 1),
        (utc_time("12:03"), 2),
    ]
    assert drain_query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_drain_emits_events_after_complete_through_and_can_resume(
    spark, tape, emit, run, output
):
    trades_df = decode_trades(tape.source.subscribe(spark, TOPICS.trades))
    signal = signals.build_bar_signal()
    tape.add([trade("A", utc_time("12:00")), trade("A", utc_time("18:00"))])
    signal.start(
        trades_df,
        output,
        replace(run, mode=RunMode.DRAIN, complete_through="2026-05-19T12:30:00Z"),
    )
    assert values(spark.read.parquet(output), "window_start") == [
        (utc_time("12:00"),),
        (utc_time("18:00"),),
    ]
    tape.add([trade("A", utc_time("18:01"))])
    assert emit(signal, trades_df, "window_start", mode=RunMode.DRAIN) == [
        (utc_time("12:00"),),
        (utc_time("18:00"),),
        (utc_time("18:01"),),
    ]


def test_news_watermark_delay_is_ten_minutes(spark, tape, emit):
    news_df = decode_news(tape.source.subscribe(spark, TOPICS.news))
    signal = signals.build_news_signal()
    tape.add(
        news=[
            make_article("gains", utc_time("12:01")),
            make_article("later", utc_time("12:14:59")),
        ]
    )
    assert emit(signal, news_df) == []
    tape.add(
        news=[
            make_article("calm", utc_time("12:00")),
            make_article("later still", utc_time("12:15")),
        ]
    )
    assert emit(signal, news_df) == [
        (utc_time("12:00"), utc_time("12:05"), 1.0, 2, "calm")
    ]


def test_macro_watermark_delay_is_one_day(spark, tape, emit):
    macro_df = decode_macro(tape.source.subscribe(spark, TOPICS.macro))
    signal = signals.build_macro_signal()
    tape.add(
        macro=[
            make_observation("JOBS", "2026-01-01", 1.0, time)
            for time in (utc_time("06:00"), utc_time("23:00", NEXT_DAY))
        ]
    )
    assert emit(signal, macro_df) == []
    tape.add(
        macro=[
            make_observation("RATE", None, 2.0, time)
            for time in (utc_time("07:00"), utc_time("00:00", "2026-05-21"))
        ]
    )
    assert emit(signal, macro_df, "window_start", "macro_snapshot") == [
        (utc_time("00:00"), '{"JOBS":"1.0","RATE":"2.0"}')
    ]


def test_sliding_windows_detect_price_move_across_bar_boundary(spark, tmp_path, emit):
    append_parquet_file(
        tmp_path / "trades.parquet", "trades", [trade("A", utc_time("12:00:59"), 100.0)]
    )
    trades_df = stream_table(spark, str(tmp_path), "trades")
    signal = signals.build_sliding_volatility_signal()
    assert emit(signal, trades_df) == []
    append_parquet_file(
        tmp_path / "trades.parquet", "trades", [trade("A", utc_time("12:01:00"), 110.0)]
    )
    volatile_windows = emit(
        signal, trades_df, "window_start", "trade_count", mode=RunMode.DRAIN
    )
    assert volatile_windows == [
        (utc_time(time), 2) for time in ("11:57", "11:58", "11:59", "12:00")
    ]


def test_session_continues_across_restart_and_gap_of_exactly_five_minutes(
    spark, tmp_path, emit
):
    append_parquet_file(
        tmp_path / "trades.parquet", "trades", [trade("A", utc_time("12:00"))]
    )
    trades_df = stream_table(spark, str(tmp_path), "trades")
    signal = signals.build_session_signal()
    assert emit(signal, trades_df) == []
    after_gap = utc_time("12:10:00.000001")
    append_parquet_file(
        tmp_path / "trades.parquet",
        "trades",
        [trade("A", utc_time("12:05")), trade("A", after_gap)],
    )
    sessions = emit(
        signal,
        trades_df,
        "first_trade",
        "last_trade",
        "trade_count",
        mode=RunMode.DRAIN,
    )
    assert sessions == [
        (utc_time("12:00"), utc_time("12:05"), 2),
        (after_gap, after_gap, 1),
    ]


def test_news_deduplication_emits_each_version_once_without_delay_and_evicts_state(
    spark, tape, run, output
):
    deduplicated_df = distinct.deduplicate_news(
        decode_news(tape.source.subscribe(spark, TOPICS.news)), timedelta(hours=1)
    )

    def process_articles(*articles):
        tape.add(news=articles)
        query = distinct.write_deduplicated_events(deduplicated_df, output, run)
        query.awaitTermination()
        titles = values(read_deliveries(spark, output, deduplicated_df.schema), "title")
        return [title for (title,) in titles], query.lastProgress.stateOperators[
            0
        ].numRowsTotal

    article = make_article("story", utc_time("12:00"), url="u")
    assert process_articles(
        article, article, make_article("no url", utc_time("12:00"))
    ) == (["story"], 1)
    assert process_articles(
        {**article, "source": "Wire"}, {**article, "title": "edit"}
    ) == (["edit", "story"], 2)
    assert process_articles(make_article("news", utc_time("14:00"), url="v")) == (
        ["edit", "news", "story"],
        1,
    )
    assert process_articles(article) == (["edit", "news", "story"], 1)


def test_backlog_deduplication_keeps_articles_dated_at_or_before_epoch(
    spark, tape, run, output
):
    tape.add(
        news=[
            make_article("undated", utc_time("00:00", day), url="u")
            for day in ("1970-01-01", "1900-01-01")
        ]
        * 2
    )
    deduplicated_df = distinct.deduplicate_news(
        decode_news(tape.source.subscribe(spark, TOPICS.news))
    )
    distinct.write_deduplicated_events(deduplicated_df, output, run).awaitTermination()
    assert read_deliveries(spark, output, deduplicated_df.schema).count() == 2


@pytest.mark.parametrize(
    "cuts",
    [[[0, 5, 14, 15, 29, 31]], [[5, 0], [5, 14], [15, 29, 31]]],
    ids=["whole", "cut"],
)
def test_notifications_are_independent_of_batching_and_redelivery(
    spark, tmp_path, run, output, cuts
):
    alert_schema = schema(symbol=TEXT, window_start=INSTANT, cause=TEXT)
    for minutes in cuts:
        alert_rows = [
            {"symbol": symbol, "window_start": utc_time(f"12:{minute:02}")}
            for minute in minutes
            for symbol in ("A", None)
        ]
        append_parquet_file(tmp_path / "alerts", alert_schema, alert_rows)
        notifications.write_notifications(
            stream_parquet(spark, str(tmp_path / "alerts"), alert_schema), output, run
        ).awaitTermination()
    notification_rows = values(
        spark.read.parquet(output), "window_start", "sequence", "suppressed_before"
    )
    assert notification_rows == [
        (utc_time("12:00"), 1, 0),
        (utc_time("12:15"), 2, 2),
        (utc_time("12:31"), 3, 1),
    ]


def test_raw_archive_resumes_and_replays_every_record_once(
    spark, tape, tmp_path, run, output
):
    records_df = tape.source.subscribe(spark, TOPICS.trades, TOPICS.news)
    for feeds in (
        {"trades": [trade("A", utc_time("12:00"))]},
        {"news": [make_article("story", None)]},
        {},
    ):
        tape.add(**feeds)
        archive.write_raw_archive(records_df, output, run).awaitTermination()
    assert (tmp_path / "output/topic=news_topic/day=2026-05-19").is_dir()
    replay_df = ArchiveReplaySource(output).subscribe(spark, TOPICS.trades, TOPICS.news)
    copy_path = str(tmp_path / "copy")
    start(to_parquet(replay_df, copy_path), run.part("replay")).awaitTermination()
    assert values(spark.read.parquet(copy_path), *RECORD_SCHEMA.names) == values(
        spark.read.parquet(str(tape.folder))
    )


def test_missing_replay_archive_raises_settings_error(spark, tmp_path):
    with pytest.raises(SettingsError, match="no recording"):
        ArchiveReplaySource(str(tmp_path / "nothing")).subscribe(spark, TOPICS.trades)


def test_publisher_quarantines_malformed_frames_and_resumes(
    spark, tmp_path, run, caplog
):
    destination = publishers.PublishDestination(
        FolderBroker(str(tmp_path / "topics")), TOPICS.trades, str(tmp_path / "rejects")
    )
    # The truncated payload is synthetic test data.
    truncated_frame = {
        "frame_id": 1,
        "received_at": utc_time("12:00"),
        "payload": '{"data": {"s": "A',
    }
    for frames in (
        [frame_of(trade("A", utc_time("12:00"))), truncated_frame],
        [frame_of(trade("B", utc_time("12:01")))],
    ):
        append_parquet_file(tmp_path / "trade_frames.parquet", "trade_frames", frames)
        publishers.publish_trades(
            stream_table(spark, str(tmp_path), "trade_frames"), destination, run
        ).awaitTermination()
    assert values(destination.broker.read(spark, destination.topic), "msg_key") == [
        ("A",),
        ("B",),
    ]
    rejected_df = spark.read.parquet(destination.quarantine, recursiveFileLookup=True)
    assert values(rejected_df) == [(*truncated_frame.values(), "bad_json")]
    assert "'bad_json': 1" in caplog.text


def test_daily_macro_batch_is_idempotent_and_publishes_only_requested_day(
    spark, tmp_path
):
    destination = publishers.PublishDestination(
        FolderBroker(str(tmp_path / "topics")), TOPICS.macro, str(tmp_path / "rejects")
    )
    fetches_df = create_df(spark, "macro_fetches", FETCHES)
    catalog_df = create_df(spark, "series_catalog", CATALOG)
    for _ in range(2):
        publishers.publish_macro_batch(
            fetches_df, catalog_df, destination, date(2026, 5, 19)
        )
    assert values(destination.broker.read(spark, destination.topic), "msg_key") == [
        ("JOBS",)
    ]
