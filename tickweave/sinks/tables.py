"""Helpers for writing plain Parquet tables so that jobs can be rerun safely."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, regexp_replace
from pyspark.sql.types import StructType

from tickweave import files
from tickweave.operators.joins import join_null_safe
from tickweave.scratch import temporary
from tickweave.sources.tables import read_existing, stream_parquet

_RETAINED_SNAPSHOTS = 5


def _dynamic_overwrite(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_cols)
    )


def _truncate_partitions(
    partitions_df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Remove all rows from the given partitions.

    Dynamic overwrite only replaces partitions that receive rows, so write one placeholder row to each, tagged with a
    marker unique to this call, then delete only the files that contain that marker.
    """
    spark = partitions_df.sparkSession
    marker = uuid.uuid4().hex
    if dirs := [
        files.escape_glob(unquote(row.folder))
        for row in partitions_df.select("folder").collect()
    ]:
        _dynamic_overwrite(
            partitions_df.select(*partition_cols, lit(marker).alias("placeholder")),
            path,
            partition_cols,
        )
        placeholders = (
            spark.read.schema("placeholder string")
            .parquet(*dirs)
            .where(col("placeholder") == marker)
        )
        for (file_path,) in placeholders.select(input_file_name()).collect():
            files.delete_path(spark, unquote(file_path))


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    superseded: DataFrame | None = None,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the partitions present in ``df`` and truncate any others that contain ``superseded`` rows.

    ``superseded`` must come directly from a scan of the table. ``repartition_fn`` distributes rows across the write
    tasks. By default they are rebalanced, which splits a large partition across tasks and keeps a small one in one file.
    """
    repartitioned_df = (
        repartition_fn(df) if repartition_fn else df.hint("rebalance", *partition_cols)
    )
    if superseded is None or not files.exists(df.sparkSession, path):
        _dynamic_overwrite(repartitioned_df, path, partition_cols)
        return
    old_files = superseded.select(
        *partition_cols, input_file_name().alias("folder")
    ).distinct()
    old_dirs = old_files.withColumn(
        "folder", regexp_replace("folder", "/[^/]*$", "")
    ).distinct()
    with temporary(
        join_null_safe(
            old_dirs, df.select(*partition_cols).distinct(), partition_cols, "anti"
        ),
        "gone",
    ) as stale_dirs:
        _dynamic_overwrite(repartitioned_df, path, partition_cols)
        _truncate_partitions(stale_dirs, path, partition_cols)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` and return the whole table."""
    overwrite_partitions(df, path, partition_cols)
    return read_existing(df.sparkSession, df.schema, path)


def replace_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Replace the entire contents of a partitioned table with ``df`` and read the table back."""
    overwrite_partitions(
        df,
        path,
        partition_cols,
        superseded=read_existing(df.sparkSession, df.schema, path),
    )
    return read_existing(df.sparkSession, df.schema, path)


def append_once(df: DataFrame, path: str, delivery_id: str) -> None:
    """Idempotently append ``df`` as a subdirectory named ``delivery_id``, skipping the write if it already exists.

    Data is staged under a name that readers ignore and then renamed, so a failed attempt is never visible.
    """
    spark = df.sparkSession
    delivery_dir = f"{path}/{delivery_id}"
    if files.exists(spark, delivery_dir):
        # Still evaluate the DataFrame: a stateful stream only commits its state when the micro-batch is consumed.
        df.write.save(format="noop", mode="append")
        return
    with files.drafted(spark, delivery_dir) as staging_dir:
        df.write.parquet(staging_dir)


def read_deliveries(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows written to a table by `append_once`."""
    return read_existing(spark, schema, path, recursiveFileLookup="true")


def stream_deliveries(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the rows written to a table by `append_once`. The table may still be empty."""
    files.ensure_directory(spark, path)
    return stream_parquet(spark, path, schema, recursiveFileLookup="true")


@dataclass(frozen=True)
class SnapshotTable:
    """A modestly sized table where each write creates a full snapshot in the next numbered directory.

    An upsert can read the current snapshot while writing the next, and a failed write changes nothing. Concurrent
    writers are not supported. Each writer retains its last few snapshots and only deletes those it wrote itself.
    """

    path: str
    schema: StructType
    _written: list[str] = field(default_factory=list, init=False, compare=False)

    def _newest(self, spark: SparkSession) -> int:
        return max(
            (int(name) for name in files.children(spark, self.path) if name.isdigit()),
            default=0,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return read_existing(
            spark, self.schema, f"{self.path}/{self._newest(spark):010d}"
        )

    def write(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        version = f"{self._newest(df.sparkSession) + 1:010d}"
        append_once(df.select(*self.schema.names), self.path, version)
        self._written.append(f"{self.path}/{version}")
        if len(self._written) > _RETAINED_SNAPSHOTS:
            files.delete_path(df.sparkSession, self._written.pop(0))
