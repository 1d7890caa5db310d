"""Maintain the clean trades table with a full load from the archive followed by incremental merges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    shiftright,
    unix_date,
)

from tickweave import files
from tickweave.functions.times import HOUR, utc_day, window_index
from tickweave.operators.cleaning import clean_trades, get_invalid_trades
from tickweave.operators.joins import MAX_BROADCAST_ROWS
from tickweave.scratch import materialize, temporary
from tickweave.settings import SettingsError
from tickweave.sinks.tables import overwrite_partitions
from tickweave.sources.schemas import CLEAN_TRADE_SCHEMA, DATE, TEXT, schema
from tickweave.sources.tables import read_existing

ARCHIVE_LOAD = "archive"

_KEY_COLUMNS = ["trade_id", "symbol"]
_STORAGE_SCHEMA = schema(CLEAN_TRADE_SCHEMA, load=TEXT, day=DATE)
# Each ID bucket covers 2**12 consecutive trade IDs of one symbol.
_ID_BUCKET_BITS = 12


def _to_storage_schema(clean_df: DataFrame, load: str) -> DataFrame:
    return clean_df.withColumns({"load": lit(load), "day": utc_day("event_time")})


def _rebalance_by_hour(stored: DataFrame) -> DataFrame:
    return (
        stored.withColumn("hour", window_index("event_time", HOUR))
        .hint("rebalance", "hour")
        .drop("hour")
    )


def prune_by_id_buckets(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Filter the stored trades to the ID buckets present in an increment, which keeps every row with a matching key.

    Other rows are dropped during the scan, before any shuffle. An increment with too many buckets to broadcast is
    comparable in size to the full history, so in that case all stored trades are returned.
    """
    id_bucket = shiftright("trade_id", _ID_BUCKET_BITS).alias("run")
    buckets = materialize(increment.select("symbol", id_bucket).distinct(), "id-runs")
    if buckets.count() > MAX_BROADCAST_ROWS:
        return stored
    return (
        stored.select("*", id_bucket)
        .join(broadcast(buckets), ["symbol", "run"], "left_semi")
        .select(*stored.columns)
    )


def _quarantine_rejects(rejects: DataFrame, path: str) -> None:
    """Append the rejected rows that are not already quarantined. Rows from earlier loads are retained."""
    new_rejects = rejects.exceptAll(
        read_existing(rejects.sparkSession, rejects.schema, path)
    )
    new_rejects.hint("rebalance", "reason").write.parquet(path, "append", "reason")


@dataclass(frozen=True)
class TradeTable:
    """Table with one row per symbol and trade ID, partitioned by day. ``load`` identifies the load that wrote a row.

    Deduplication shuffles every trade. Queries on this table avoid that cost: its files are clustered by hour,
    so most candle aggregation happens map-side.
    """

    path: str

    def exists(self, spark: SparkSession) -> bool:
        """Check whether the table has been loaded."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        return read_existing(spark, _STORAGE_SCHEMA, self.path)

    def load(self, trades: DataFrame, quarantine: str | None = None) -> None:
        """Build the table from raw trades. Invalid rows go to the optional quarantine, partitioned by reason.

        A new table becomes visible only once fully written. In an existing table, the day partitions of these trades
        are overwritten, and a trade previously stored under another day is removed from that partition.
        """
        spark = trades.sparkSession
        clean_df = _to_storage_schema(clean_trades(trades), ARCHIVE_LOAD)
        if self.exists(spark):
            with temporary(clean_df, "clean-trades") as incoming:
                self._reload(incoming)
        else:
            with files.drafted(spark, self.path) as staging_path:
                _rebalance_by_hour(clean_df).write.parquet(
                    staging_path, partitionBy="day"
                )
        if quarantine:
            _quarantine_rejects(get_invalid_trades(trades), quarantine)

    def _reload(self, incoming: DataFrame) -> None:
        def build_day_filter(df: DataFrame) -> Column:
            return unix_date("day").isin(
                df.agg(collect_set(unix_date("day"))).first()[0]
            )

        stored = self.read(incoming.sparkSession)
        is_replaced_day = build_day_filter(incoming)
        is_stale_day = build_day_filter(
            prune_by_id_buckets(stored.where(~is_replaced_day), incoming).join(
                incoming, _KEY_COLUMNS, "left_semi"
            )
        )
        output_df = incoming.unionByName(
            stored.where(is_stale_day).join(incoming, _KEY_COLUMNS, "left_anti")
        )
        overwrite_partitions(
            output_df,
            self.path,
            ["day"],
            stored.where(is_stale_day),
            _rebalance_by_hour,
        )

    def merge(self, increment: DataFrame, load: str) -> None:
        """Append the clean trades whose keys are not yet in the table. Existing rows and files are never modified.

        A replayed trade may have a different event time, so the matching ID buckets are checked across all days.
        """
        spark = increment.sparkSession
        if not self.exists(spark):
            raise SettingsError(
                f"there is no trade table at {self.path} to merge into; load it first"
            )
        new_trades = increment.join(
            prune_by_id_buckets(self.read(spark), increment), _KEY_COLUMNS, "left_anti"
        )
        _rebalance_by_hour(_to_storage_schema(new_trades, load)).write.parquet(
            self.path, "append", "day"
        )

    def merge_report(self, increment: DataFrame, load: str) -> DataFrame:
        """Report per symbol and day the total trade count and quantity, and the rows a load inserted or replayed."""
        increment_keys = increment.select(*_KEY_COLUMNS, lit(True).alias("offered"))
        is_inserted = col("load") == load
        return (
            self.read(increment.sparkSession)
            .join(increment_keys, _KEY_COLUMNS, "left")
            .groupBy("symbol", "day")
            .agg(
                count("*").alias("trade_count"),
                count_if(is_inserted).alias("inserted_count"),
                count_if(col("offered") & ~is_inserted).alias("replayed_count"),
                F.sum("quantity").alias("total_quantity"),
            )
        )
