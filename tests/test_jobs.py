"""Tests that the table maintenance jobs produce correct output and are idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.examples import NEXT_DAY, make_observation, trade
from tests.helpers import (
    assert_rows,
    utc_time,
    list_parquet_files,
    create_df,
    values,
    write_tables,
)
from tickweave.jobs.bar_repair import BarTable
from tickweave.jobs.macro_history import MacroHistory
from tickweave.jobs.trade_table import TradeTable
from tickweave.operators.bars import trade_bars
from tickweave.operators.cleaning import clean_trades
from tickweave.plans import marts, prices
from tickweave.settings import SettingsError
from tickweave.sources.schemas import BAR_SCHEMA
from tickweave.sources.tables import read_table


def test_load_keeps_first_delivery_and_quarantines_invalid_rows(spark, tmp_path):
    rows = [
        trade(" btcusdt", utc_time("12:00"), 1.0, trade_id=1),
        trade(
            "BTCUSDT",
            utc_time("12:00"),
            2.0,
            trade_id=1,
            ingestion_time=utc_time("12:01"),
        ),
        trade("ETHUSDT", utc_time("12:00"), 3.0, trade_id=1),
        trade("  ", utc_time("12:00"), 0.0, trade_id=2),
        trade("BTCUSDT", utc_time("12:00"), 0.0, trade_id=1),
    ]
    table = TradeTable(str(tmp_path / "clean"))
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        table.load(create_df(spark, "trades", rows), quarantine_path)
    assert values(table.read(spark), "symbol", "price", "deliveries") == [
        ("BTCUSDT", 2.0, 2),
        ("ETHUSDT", 3.0, 1),
    ]
    assert values(spark.read.parquet(quarantine_path), "symbol", "reason") == [
        ("  ", "no_symbol"),
        ("BTCUSDT", "bad_price"),
    ]


def test_failed_load_leaves_no_table_to_read_or_merge_into(spark, tmp_path):
    table = TradeTable(str(tmp_path / "clean"))
    trades_df = create_df(spark, "trades", [trade("A", utc_time("12:00"), trade_id=1)])
    with pytest.raises(PySparkException):
        table.load(
            trades_df.repartition(2).withColumn(
                "price", raise_error("interrupted").cast("double")
            )
        )
    assert not table.exists(spark)
    with pytest.raises(SettingsError, match="load it first"):
        table.merge(clean_trades(trades_df), "topic")


def test_second_load_preserves_quarantine_and_deduplicates_across_partitions(
    spark, tmp_path
):
    table = TradeTable(str(tmp_path / "clean"))
    quarantine_path = str(tmp_path / "quarantine")
    last_day = "2026-05-21"
    initial_rows = [
        trade("A", utc_time("12:00"), trade_id=1),
        *(trade("A", utc_time("12:00", NEXT_DAY), trade_id=n) for n in (2, 3)),
    ]
    table.load(
        create_df(
            spark,
            "trades",
            [*initial_rows, trade("A", utc_time("12:00"), 0.0, trade_id=8)],
        ),
        quarantine_path,
    )
    redated_rows = [
        trade("A", utc_time("12:00", last_day), price, trade_id=n)
        for n, price in {1: 1.0, 2: 1.0, 9: 0.0}.items()
    ]
    table.load(create_df(spark, "trades", redated_rows), quarantine_path)
    stored_rows = values(spark.read.parquet(table.path), "trade_id", "day")
    assert [(trade_id, str(day)) for trade_id, day in stored_rows] == [
        (1, last_day),
        (2, last_day),
        (3, NEXT_DAY),
    ]
    assert values(spark.read.parquet(quarantine_path), "trade_id") == [(8,), (9,)]


def test_mart_rebuild_drops_stale_partitions(spark, tmp_path):
    for day in ("2026-05-19", NEXT_DAY):
        data_dir = write_tables(
            tmp_path / day, trades=[trade("A", utc_time("12:00", day))]
        )
        marts.market_risk_signals(spark, data_dir, str(tmp_path / "mart"))
    assert values(spark.read.parquet(str(tmp_path / "mart")), "day") == [
        (date(2026, 5, 20),)
    ]


def test_merge_inserts_only_new_trades(spark, tmp_path):
    table = TradeTable(str(tmp_path / "clean"))
    table.load(
        create_df(spark, "trades", [trade("A", utc_time("12:00"), 1.0, trade_id=1)])
    )
    initial_files = list_parquet_files(tmp_path)
    incoming_rows = [
        trade("a", utc_time("12:00", NEXT_DAY), 9.0, trade_id=1),
        trade("A", utc_time("12:01"), 2.0, trade_id=2),
    ]
    increment_df = clean_trades(create_df(spark, "trades", incoming_rows))
    for _ in range(2):
        table.merge(increment_df, "topic")
        assert values(table.read(spark), "trade_id", "price", "load") == [
            (1, 1.0, "archive"),
            (2, 2.0, "topic"),
        ]
    assert values(table.merge_report(increment_df, "topic")) == [
        ("A", date(2026, 5, 19), 2, 1, 1, 2.0)
    ]
    assert set(initial_files) <= set(list_parquet_files(tmp_path))


def test_queries_read_clean_table_only_when_specified(spark, tmp_path):
    trades = [
        trade("a", utc_time("12:00"), trade_id=1),
        trade("a", utc_time("12:01"), trade_id=2),
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    stale_table_path = str(tmp_path / "clean_trades.parquet")
    TradeTable(stale_table_path).load(create_df(spark, "trades", trades[:1]))
    archive_candles = values(prices.minute_candles(spark, data_dir))
    assert len(archive_candles) == 2
    assert (
        values(prices.minute_candles(spark, data_dir, clean_table=stale_table_path))
        == archive_candles[:1]
    )


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    morning_rows = [
        make_observation("JOBS", "2026-01-01", 5.0, utc_time("08:00")),
        make_observation("JOBS", "2026-02-01", 6.0, utc_time("08:00")),
    ]
    noon_rows = [
        make_observation("JOBS", "2026-01-01", 4.0, utc_time("12:00")),
        make_observation("JOBS", "2026-02-01", None, utc_time("12:00")),
    ]
    for name, batches in {
        "forward": [morning_rows, noon_rows],
        "backward": [noon_rows, morning_rows, morning_rows],
    }.items():
        history = MacroHistory(str(tmp_path / name))
        for rows in batches:
            history.upsert(create_df(spark, "observations", rows))
        assert values(history.read(spark)) == [
            ("JOBS", date(2026, 1, 1), 4.0, utc_time("08:00"), utc_time("12:00")),
            ("JOBS", date(2026, 2, 1), 6.0, utc_time("08:00"), utc_time("08:00")),
        ]


def test_repair_matches_full_recompute(spark, awkward_dir, tmp_path):
    trades_df = read_table(spark, awkward_dir, "trades")
    table = BarTable(str(tmp_path))
    expected = values(trade_bars(trades_df), *BAR_SCHEMA.names)
    table.load_on_time(trades_df)
    assert table.read(spark).count() < len(expected)
    for _ in range(2):
        table.repair(trades_df)
        assert_rows(values(table.read(spark), *BAR_SCHEMA.names), expected)


def test_repair_skips_partitions_without_late_trades(spark, tmp_path):
    on_time_trade = trade("A", utc_time("12:00:30"), ingestion_time=utc_time("12:03"))
    late_trade = trade(
        "A",
        utc_time("12:00:30", NEXT_DAY),
        ingestion_time=utc_time("12:03:00.000001", NEXT_DAY),
    )
    trades_df = create_df(spark, "trades", [on_time_trade, late_trade])
    table = BarTable(str(tmp_path))
    table.load_on_time(trades_df)
    initial_files = list_parquet_files(tmp_path)
    assert values(table.repair(trades_df), "window_start", "action") == [
        (utc_time("12:00", NEXT_DAY), "insert")
    ]
    assert list_parquet_files(tmp_path / "day=2026-05-19") == initial_files
