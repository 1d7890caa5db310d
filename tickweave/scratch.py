"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickweave import files
from tickweave.session import is_local, preferring
from tickweave.settings import SettingsError

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickweave-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in shared scratch storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/tickweave-{app_id}/{label}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # The upstream shuffle files are no longer needed once the rows are written.
    with preferring(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    The result survives executor loss, has no lineage, and has a known size for join strategy selection.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage. Works with any schema.

    When adaptive query execution is disabled, Spark also preserves its partitioning and sort order.
    """
    spark = rows.sparkSession
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # Only a new DataFrame picks up this setting, hence the select("*").
    with preferring(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return rows.select("*").checkpoint()


@contextmanager
def temporary(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. Use for large tables needed only inside the block."""
    path = scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, path)
    finally:
        files.delete_path(rows.sparkSession, path)
