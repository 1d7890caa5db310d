"""Sync the database table and the cache with the lake after a backfill or replay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from tickweave.functions.times import clamped_utc_date, is_in_dates
from tickweave.operators.joins import join_on_bar_keys
from tickweave.scratch import materialize
from tickweave.sinks.cache import Cache
from tickweave.sinks.database import Database, FolderDatabase
from tickweave.sinks.lake import Lake
from tickweave.sources.schemas import DELIVERED_SCHEMA


def _find_mismatched_days(source_df: DataFrame, target_df: DataFrame) -> list[date]:
    """Return the days on which two tables differ, using daily checksums. Only partial aggregates are shuffled."""

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = xxhash64(
            *DELIVERED_SCHEMA.names, *map(isnull, DELIVERED_SCHEMA.names)
        ).cast("decimal(20)")
        return df.select(
            clamped_utc_date("window_start").alias("day"),
            (row_hash * sign).alias("digest"),
        )

    checksum_diffs = (
        compute_signed_hashes(source_df, 1)
        .union(compute_signed_hashes(target_df, -1))
        .groupBy("day")
        .agg(F.sum("digest").alias("balance"))
    )
    return sorted(
        row.day for row in checksum_diffs.where(col("balance") != 0).collect()
    )


def sync_stores(
    spark: SparkSession,
    lake: Lake,
    table: Database | FolderDatabase,
    cache: Cache,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Overwrite the table's days that differ from the lake, within an optional date range, and rebuild the cache.

    Returns the ``symbol``, ``window_start`` and ``action`` (insert, update or delete) for every row of those days.
    The sync is idempotent: a second run finds no mismatched days.
    """
    source_df, target_df = (
        store.read(spark, None, first_day, last_day) for store in (lake, table)
    )
    mismatched_days = _find_mismatched_days(source_df, target_df)
    if mismatched_days:
        source_df, target_df = (
            store.read(spark, None, mismatched_days[0], mismatched_days[-1])
            for store in (lake, table)
        )
    new_df, old_df = (
        df.where(is_in_dates("window_start", mismatched_days))
        for df in (source_df, target_df)
    )
    existing_keys = old_df.select(
        "symbol", "window_start", lit("update").alias("action")
    ).distinct()
    upserts = join_on_bar_keys(
        new_df.select("symbol", "window_start"), existing_keys, "left"
    ).fillna("insert", "action")
    deletes = join_on_bar_keys(existing_keys, new_df, "left_anti").withColumn(
        "action", lit("delete")
    )
    changes = materialize(upserts.unionByName(deletes), "store-changes")
    if mismatched_days:
        table.replace_days(new_df, mismatched_days)
    cache.replace(lake.read(spark))
    return changes
