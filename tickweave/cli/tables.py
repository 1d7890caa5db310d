"""Batch commands that build and maintain stored tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tickweave.cli import options as opt
from tickweave.functions.times import is_in_date_range
from tickweave.jobs import compaction
from tickweave.jobs.backfill import backfill
from tickweave.jobs.bar_repair import BarTable
from tickweave.jobs.macro_history import MacroHistory
from tickweave.jobs.store_sync import sync_stores
from tickweave.jobs.trade_table import TradeTable
from tickweave.operators.cleaning import clean_trades
from tickweave.operators.payloads import parse_fetched_observations
from tickweave.plans import inputs
from tickweave.settings import validate_date_range, require_settings
from tickweave.sinks.lake import Lake
from tickweave.sources.tables import read_table, table_path


def _validate_input(
    options: Namespace, job_name: str, **extra_settings: object
) -> None:
    require_settings(job_name, data_dir=options.data_dir, **extra_settings)
    validate_date_range(options.first_day, options.last_day)


def _read_date_range(
    spark: SparkSession, options: Namespace, table: str, time: str
) -> DataFrame:
    return read_table(spark, options.data_dir, table).where(
        is_in_date_range(time, options.first_day, options.last_day)
    )


def backfill_lake(options: Namespace) -> opt.Job:
    """Backfill the lake from the archived feeds for a date range."""
    _validate_input(options, "the backfill")
    lake = opt.build_lake(options)
    signal_kwargs = opt.build_signal_kwargs(options)

    def job(spark: SparkSession) -> None:
        backfill(
            *inputs.load_feeds(spark, options.data_dir),
            lake,
            options.first_day,
            options.last_day,
            **signal_kwargs,
        )

    return job


def _add_target_option(parser: ArgumentParser) -> None:
    opt.add_option(
        parser,
        "target",
        "new folder for a compacted copy, filed by --lake-period; in place if unset",
    )


def compact(options: Namespace) -> opt.Job:
    """Deduplicate rows and compact small files in a date range of the lake, in place or into a new copy."""
    date_range = options.first_day, options.last_day
    validate_date_range(*date_range)
    source = Lake(options.lake)
    if not options.target:
        return lambda spark: source.merge_files(spark, *date_range)
    target = Lake(options.target, options.lake_period)

    def job(spark: SparkSession) -> None:
        compaction.compact(spark, source, target, *date_range)
        compaction.compaction_report(spark, source, target, *date_range).show()

    return job


def sync(options: Namespace) -> opt.Job:
    """Sync a date range of the database table with the lake and refresh the cache."""
    validate_date_range(options.first_day, options.last_day)
    stores = (
        opt.build_lake(options),
        opt.build_database(options),
        opt.build_cache(options),
    )
    require_settings("the sync", database_url=stores[1])

    def job(spark: SparkSession) -> None:
        sync_stores(spark, *stores, options.first_day, options.last_day).groupBy(
            "action"
        ).count().show()

    return job


def refill_cache(options: Namespace) -> opt.Job:
    """Populate the cache with the latest lake rows in a date range."""
    validate_date_range(options.first_day, options.last_day)
    lake = opt.build_lake(options)
    cache = opt.build_cache(options)
    return lambda spark: cache.deliver(
        lake.read(spark, first_day=options.first_day, last_day=options.last_day)
    )


def _build_trade_table(options: Namespace) -> TradeTable:
    return TradeTable(options.table or table_path(options.data_dir, "clean_trades"))


def load_trades(options: Namespace) -> opt.Job:
    """Clean the archived trades and load them into a table, by default clean_trades in the data directory."""
    require_settings("the trade table", data_dir=options.data_dir)
    return lambda spark: _build_trade_table(options).load(
        read_table(spark, options.data_dir, "trades"), options.quarantine
    )


def merge_trades(options: Namespace) -> opt.Job:
    """Merge the archived trades ingested in a date range into the clean trades table."""
    _validate_input(options, "the merge")
    table = _build_trade_table(options)
    load_id = f"{options.first_day or ''}..{options.last_day or ''}"

    def job(spark: SparkSession) -> None:
        table.merge(
            clean_trades(_read_date_range(spark, options, "trades", "ingestion_time")),
            load_id,
        )

    return job


def _add_table_option(parser: ArgumentParser) -> None:
    opt.add_option(parser, "table", "folder of the maintained table")


def load_bars(options: Namespace) -> opt.Job:
    """Write the bars for a date range as of window close, excluding late trades."""
    _validate_input(options, "the bar table", table=options.table)
    return lambda spark: BarTable(options.table).load_on_time(
        _read_date_range(spark, options, "trades", "event_time")
    )


def repair_bars(options: Namespace) -> opt.Job:
    """Recompute the stored bars in a date range to include late trades."""
    _validate_input(options, "the repair", table=options.table)
    return (
        lambda spark: BarTable(options.table)
        .repair(_read_date_range(spark, options, "trades", "event_time"))
        .show()
    )


def upsert_macro(options: Namespace) -> opt.Job:
    """Upsert the series histories fetched in a date range into the table of current macro values."""
    _validate_input(options, "the macro history", table=options.table)

    def job(spark: SparkSession) -> None:
        fetches = _read_date_range(spark, options, "macro_fetches", "received_at")
        MacroHistory(options.table).upsert(parse_fetched_observations(fetches))

    return job


_INPUT_RANGE_OPTIONS = (opt.add_data_dir, opt.add_days)

COMMANDS = {
    "backfill": (backfill_lake, [*_INPUT_RANGE_OPTIONS, opt.add_lake, opt.add_signals]),
    "compact": (compact, [opt.add_lake, opt.add_days, _add_target_option]),
    "sync": (sync, [opt.add_lake, opt.add_days, opt.add_database, opt.add_cache]),
    "refill-cache": (refill_cache, [opt.add_lake, opt.add_days, opt.add_cache]),
    "load-trades": (
        load_trades,
        [opt.add_data_dir, opt.add_quarantine, _add_table_option],
    ),
    "merge-trades": (merge_trades, [*_INPUT_RANGE_OPTIONS, _add_table_option]),
    "load-bars": (load_bars, [*_INPUT_RANGE_OPTIONS, _add_table_option]),
    "repair-bars": (repair_bars, [*_INPUT_RANGE_OPTIONS, _add_table_option]),
    "upsert-macro": (upsert_macro, [*_INPUT_RANGE_OPTIONS, _add_table_option]),
}
