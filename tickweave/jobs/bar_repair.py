"""Repair stored bars with late trades that arrived after their windows closed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, struct, when

from tickweave.functions.times import MINUTE, shift, utc_day, window_start
from tickweave.operators.bars import trade_bars
from tickweave.operators.joins import join_on_bar_keys
from tickweave.scratch import materialize
from tickweave.settings import AllowedLateness
from tickweave.sinks.tables import replace_partitions
from tickweave.sources.schemas import BAR_SCHEMA, DATE, schema
from tickweave.sources.tables import read_existing


def _to_storage_schema(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_SCHEMA.names, utc_day("window_start").alias("day"))


@dataclass(frozen=True)
class BarTable:
    """Table of one-minute bars, partitioned by day.

    A trade is late if it was ingested more than ``lateness`` after the end of its window.
    """

    path: str
    lateness: timedelta = AllowedLateness().trades

    def _is_late(self) -> Column:
        deadline = shift(window_start("event_time", MINUTE), MINUTE + self.lateness)
        return (col("ingestion_time") > deadline).eqNullSafe(True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        return read_existing(spark, schema(BAR_SCHEMA, day=DATE), self.path)

    def load_on_time(self, trades: DataFrame) -> None:
        """Write the bars as a streaming job would have emitted them, excluding late trades."""
        replace_partitions(
            _to_storage_schema(trade_bars(trades.where(~self._is_late()))),
            self.path,
            "day",
        )

    def repair(self, trades: DataFrame) -> DataFrame:
        """Upsert every bar that has a late trade, and return those bars with details of the changes.

        ``trades`` must contain all rows for the minutes it covers, such as the most recent days of the archive.
        Bars are fully recomputed, so the repair is idempotent. Only affected day partitions are rewritten.
        """
        existing_bars = self.read(trades.sparkSession)
        recomputed_bars = trade_bars(
            trades, late_count=count_if(self._is_late())
        ).where(col("late_count") > 0)
        previous_values = existing_bars.select(
            "symbol", "window_start", struct("volatility").alias("before")
        )
        changes = join_on_bar_keys(recomputed_bars, previous_values, "left").select(
            *BAR_SCHEMA.names,
            "late_count",
            when(isnull("before"), "insert").otherwise("update").alias("action"),
            col("before.volatility").alias("volatility_before"),
        )
        changes = materialize(changes, "bar-changes")
        repaired_bars = _to_storage_schema(changes)
        unchanged_bars = join_on_bar_keys(
            existing_bars.join(repaired_bars.select("day").distinct(), "day"),
            changes,
            "left_anti",
        )
        replace_partitions(repaired_bars.unionByName(unchanged_bars), self.path, "day")
        return changes
