"""Data marts for analysts. Plans that write a table return its contents after the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.functions.times import utc_day
from tickweave.operators import alerts, features, macro, mentions
from tickweave.plans import inputs
from tickweave.scratch import scratch_path
from tickweave.sinks.tables import SnapshotTable, replace_table
from tickweave.sources.tables import read_table


def _write_partitioned_by_day(mart: DataFrame, output: str | None) -> DataFrame:
    return replace_table(mart, output or scratch_path(mart.sparkSession, "mart"), "day")


def market_risk_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the risk mart: daily volatility, alert activity and rank per symbol."""
    return _write_partitioned_by_day(
        alerts.compute_daily_risk(inputs.load_signals(spark, data_dir)), output
    )


def asset_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sentiment mart: daily news sentiment per mentioned asset."""
    asset_mentions = mentions.find_asset_mentions(
        inputs.distinct(spark, data_dir), read_table(spark, data_dir, "instruments")
    )
    return _write_partitioned_by_day(
        mentions.aggregate_asset_sentiment(asset_mentions), output
    )


def macro_enriched_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clean_table: str | None = None,
) -> DataFrame:
    """Write the macro mart: daily closes joined to the macro values known as of the end of each day."""
    observations = read_table(spark, data_dir, "observations")
    catalog = inputs.catalog(spark, data_dir)
    mart = features.enrich_prices_with_macro(
        inputs.load_clean_trades(spark, data_dir, clean_table), observations, catalog
    )
    return _write_partitioned_by_day(mart, output)


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table: each bar with only the news and macro values ingested by the end of its window."""
    feature_rows = features.build_point_in_time_features(
        inputs.bars(spark, data_dir),
        inputs.distinct(spark, data_dir),
        read_table(spark, data_dir, "observations"),
        inputs.catalog(spark, data_dir),
    )
    return _write_partitioned_by_day(
        feature_rows.withColumn("day", utc_day("window_start")), output
    ).drop("day")


def macro_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the revision history of every macro value."""
    revisions = macro.find_revisions(read_table(spark, data_dir, "observations"))
    table = SnapshotTable(
        output or scratch_path(spark, "macro-revisions"), revisions.schema
    )
    table.write(revisions)
    return table.read(spark)


def macro_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period change of each macro series."""
    return macro.compute_period_changes(read_table(spark, data_dir, "observations"))
