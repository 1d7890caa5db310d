"""Message topic sources: Kafka, a file-based substitute for it, and an archive replay.

All three produce the columns of `schemas.RECORD_SCHEMA`, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tickweave import files
from tickweave.session import configure_session
from tickweave.settings import SettingsError, require_settings
from tickweave.sinks.tables import append_once, read_deliveries, stream_deliveries
from tickweave.sources.schemas import RECORD_SCHEMA
from tickweave.sources.tables import stream_parquet

# Kafka's JAAS login module for each SASL mechanism that takes a username and password.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}
_SECURITY_PROTOCOLS = ("SASL_SSL", "SASL_PLAINTEXT", "SSL", "PLAINTEXT")


class TopicSource(Protocol):
    """Interface for subscribing to topics."""

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Return a stream of records from the given topics."""


class Broker(TopicSource, Protocol):
    """Interface for both reading from and publishing to topics."""

    def publish(self, messages: DataFrame, topic: str, delivery_id: str) -> None:
        """Append rows of ``msg_key`` and ``msg_value`` to a topic. Retries pass the same ``delivery_id``."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the current contents of a topic as a batch."""


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def _is_offset_map(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `RECORD_SCHEMA`."""
    return records.select(
        col("offset").alias("record_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker with at-least-once publishing. Requires Spark's Kafka connector.

    Topics are keyed by symbol, so a skewed partition can hold much of a batch. Such a partition is split across
    tasks so that each reads at most ``records_per_task`` records.
    """

    servers: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    protocol: str = "SASL_SSL"
    mechanism: str = "PLAIN"
    starting_position: str = "latest"
    records_per_batch: int | None = None
    records_per_task: int = 1_000_000

    def __post_init__(self) -> None:
        credentials = (
            {"user": self.user, "password": self.password} if self._logs_in else {}
        )
        require_settings("Kafka", servers=self.servers, **credentials)
        if self.protocol not in _SECURITY_PROTOCOLS:
            raise SettingsError(
                f"the Kafka protocol must be one of {', '.join(_SECURITY_PROTOCOLS)}"
            )
        if self.mechanism not in _LOGIN_MODULES:
            raise SettingsError(
                f"the Kafka mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )
        if not (
            self.starting_position in ("earliest", "latest")
            or _is_offset_map(self.starting_position)
        ):
            raise SettingsError(
                "the starting position must be earliest, latest or a JSON map of offsets"
            )

    @property
    def _logs_in(self) -> bool:
        return self.protocol.startswith("SASL")

    def client_options(self) -> dict[str, str]:
        """Return the connection options shared by readers and writers."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.protocol,
        }
        if self._logs_in:
            credentials = (
                f"username={_quote(self.user)} password={_quote(self.password)}"
            )
            options["kafka.sasl.mechanism"] = self.mechanism
            options["kafka.sasl.jaas.config"] = (
                f"{_LOGIN_MODULES[self.mechanism]} required {credentials};"
            )
        return options

    def source_options(self, *topics: str) -> dict[str, str]:
        """Return all Kafka source options for subscribing to the given topics."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_position,
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return {**self.client_options(), **options}

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream records from the starting position, or resume from the query's checkpointed offsets."""
        return from_kafka(
            configure_session(spark).readStream.load(
                format="kafka", **self.source_options(*topics)
            )
        )

    def publish(self, messages: DataFrame, topic: str, delivery_id: str) -> None:
        """Publish the messages from the executors. Retrying a delivery sends its messages again."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=topic, **self.client_options()
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all retained records of a topic as a batch."""
        options = {**self.source_options(topic), "startingOffsets": "earliest"}
        return from_kafka(configure_session(spark).read.load(format="kafka", **options))


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as Parquet directories, for running without Kafka.

    Publishing is exactly-once. Subscribers start from the beginning, and records have no offsets.
    """

    root: str

    def __post_init__(self) -> None:
        require_settings("the topic folders", root=self.root)

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream all existing and future records from the given topics."""
        records, *other_streams = (
            stream_deliveries(spark, f"{self.root}/{topic}", RECORD_SCHEMA)
            for topic in topics
        )
        for stream in other_streams:
            records = records.unionByName(stream)
        return records

    def publish(self, messages: DataFrame, topic: str, delivery_id: str) -> None:
        """Append the messages atomically, unless ``delivery_id`` has already been published."""
        records = messages.select(
            lit(topic).alias("topic"),
            current_timestamp().alias("appended_at"),
            "msg_key",
            "msg_value",
        )
        append_once(records, f"{self.root}/{topic}", delivery_id)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the current contents of a topic as a batch."""
        return read_deliveries(spark, f"{self.root}/{topic}", RECORD_SCHEMA)


@dataclass(frozen=True)
class ArchiveReplaySource:
    """A topic source that replays a Parquet table of broker records, such as the raw archive."""

    path: str

    def __post_init__(self) -> None:
        require_settings("the recording", path=self.path)

    def subscribe(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Stream the archived records of the given topics from the beginning."""
        if not files.exists(spark, self.path):
            raise SettingsError(f"there is no recording at {self.path}")
        return stream_parquet(spark, self.path, RECORD_SCHEMA).where(
            col("topic").isin(*topics)
        )
