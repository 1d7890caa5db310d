"""Archive Kafka topics to the raw zone unchanged, and decode them into the tables that batch jobs read."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.times import utc_day
from tickweave.operators import messages
from tickweave.settings import Topics
from tickweave.sources.schemas import DATE, RECORD_SCHEMA, schema
from tickweave.sources.tables import read_existing, table_path
from tickweave.sources.topics import TopicSource
from tickweave.streaming.runs import RunConfig, start, to_parquet


def write_raw_archive(
    records: DataFrame, path: str, run_config: RunConfig
) -> StreamingQuery:
    """Write each record exactly once, partitioned by topic and append date. Replay with `ArchiveReplaySource`."""
    records_with_day = records.withColumn("day", utc_day("appended_at"))
    return start(
        to_parquet(records_with_day, path).partitionBy("topic", "day"), run_config
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records, including the ``day`` partition column."""
    return read_existing(spark, schema(RECORD_SCHEMA, day=DATE), path)


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute counts, offset ranges and sizes per topic, day and partition for reconciliation with the broker."""
    return archive.groupBy("topic", "day", "partition_id").agg(
        count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        count_if(isnull("msg_value")).alias("null_values"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
    )


def start_feed_ingestion(
    spark: SparkSession,
    source: TopicSource,
    data_dir: str,
    run_config: RunConfig,
    topics: Topics = Topics(),
) -> Iterator[StreamingQuery]:
    """Lazily start and yield the queries that append the topics to the three feed tables in ``data_dir``.

    Every record becomes exactly one typed row. No validation, deduplication or watermark is applied.
    """
    feeds = {
        "trades": (topics.trades, messages.decode_trades),
        "articles": (topics.news, messages.decode_news),
        "observations": (topics.macro, messages.decode_macro),
    }
    for table, (topic, decode) in feeds.items():
        decoded_df = messages.to_archive_schema(
            decode(source.subscribe(spark, topic)), table
        )
        yield start(
            to_parquet(decoded_df, table_path(data_dir, table)), run_config.part(table)
        )
