"""Streaming deduplication of events repeated by polling and redelivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    isnotnull,
    lit,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.times import DAY, to_interval_string
from tickweave.operators.news import with_sentiment
from tickweave.sinks.tables import append_once
from tickweave.streaming.runs import RunConfig, get_delivery_id, start

DEDUP_RETENTION = 2 * DAY


def deduplicate_events(
    events: DataFrame, key_columns: Sequence[str], retention: timedelta
) -> DataFrame:
    """Emit each distinct (``event_ts``, ``key_columns``) once, in the first batch that has it. Requires update mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation drops most
    before the shuffle. The state is the timestamp of the batch that first saw a key, which is the same on retry. A key
    is evicted once it is ``retention`` behind the latest event, and duplicates arriving after that are dropped as late.
    """
    # The initial watermark is the epoch, so an event timestamped at the epoch would be dropped even in the first batch.
    clamped_event_time = greatest("event_ts", timestamp_seconds(lit(1)))
    return (
        events.where(isnotnull("event_ts"))
        .withColumns({"clock": clamped_event_time, "batch_time": current_timestamp()})
        .withWatermark("clock", to_interval_string(retention))
        .groupBy("clock", "event_ts", *key_columns)
        .agg(F.min("batch_time").alias("first_seen"))
        .where(col("first_seen") == current_timestamp())
        .drop("clock", "first_seen")
    )


def deduplicate_news(
    articles: DataFrame, retention: timedelta = DEDUP_RETENTION
) -> DataFrame:
    """Deduplicate article versions and score their sentiment. An edited title or description is a new version."""
    versions = deduplicate_events(
        articles.where(isnotnull("url")), ["url", "title", "description"], retention
    )
    return with_sentiment(versions.select("url", "event_ts", "title", "description"))


def write_deduplicated_events(
    events: DataFrame, path: str, run_config: RunConfig
) -> StreamingQuery:
    """Append a deduplicated stream to a table exactly once. Read the table with `read_deliveries`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(batch_df, path, get_delivery_id(batch_df.sparkSession, batch_id))

    return start(
        events.writeStream.outputMode("update").foreachBatch(write_batch), run_config
    )
