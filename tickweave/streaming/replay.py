"""Rebuild the enriched lake from the raw zone without reading from the broker."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickweave import files
from tickweave.scratch import scratch_path
from tickweave.sinks.lake import Lake
from tickweave.sources.topics import ArchiveReplaySource
from tickweave.streaming.archive import read_archive
from tickweave.streaming.market import MarketJob
from tickweave.streaming.runs import RunConfig


def replay_raw_zone(
    spark: SparkSession, raw_zone_path: str, lake: Lake, **job_settings: Any
) -> None:
    """Reprocess the entire raw zone through the main job as one backlog; ``job_settings`` are passed to `MarketJob`.

    The raw zone is not modified and no alerts are re-sent. Rows are written to a staging lake and then overwrite the
    matching days in ``lake``, so a failed replay changes nothing and reruns are idempotent.
    """
    work_dir = scratch_path(spark, "replay")
    staging_lake = Lake(f"{work_dir}/lake", "month")
    max_appended_at = (
        read_archive(spark, raw_zone_path)
        .agg(F.max("appended_at").cast("string"))
        .first()[0]
    )
    MarketJob(ArchiveReplaySource(raw_zone_path), [staging_lake], **job_settings).start(
        spark, RunConfig(f"{work_dir}/saved", complete_through=max_appended_at)
    )
    lake.replace_days(staging_lake.read(spark))
    files.delete_path(spark, work_dir)
