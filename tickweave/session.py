"""Spark session configuration that the library depends on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    # Timestamps in messages and keys are formatted in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A duplicate JSON key takes its last value instead of making the document unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_CONF = {
    # Unlike the INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With RocksDB, the open window state of a large backlog does not have to fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle so that a high-volume symbol does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the Arrow batch size so that long texts use little memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

CLUSTER_DEFAULT_CONF = {
    # Kill a Python worker with no I/O for this long and retry its task; otherwise a stalled connection would hang
    # the job indefinitely. A batch normally takes seconds; raise the timeout for individual texts of around 100 MB.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "60",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def _local_default_conf(cores: int) -> dict[str, str]:
    """Return local-mode overrides for Spark's cluster-oriented defaults."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # On a local disk, the default manager spawns several processes for each checkpoint file it writes.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus defaults for any that are not already set."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    mode_conf = (
        _local_default_conf(spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else CLUSTER_DEFAULT_CONF
    )
    for key, value in (DEFAULT_CONF | mode_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value, restoring any previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def build_session(
    name: str = "tickweave", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources are left to ``spark-submit``."""
    # Capturing the Python call site of every column expression would slow down the planning of each micro-batch.
    settings = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(config or {}),
    }
    return configure_session(
        SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
