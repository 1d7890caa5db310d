"""Streaming query lifecycle: run modes, checkpointing and flushing the final windows."""

from __future__ import annotations

import enum
import uuid
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickweave import files
from tickweave.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_interval_string,
    to_micros,
    shift,
)
from tickweave.settings import SettingsError, require_settings

# About 3,000 years, enough to shift any date a message can represent past the epoch.
_EVENT_TIME_OFFSET = 1_100_000 * DAY


class RunMode(enum.Enum):
    """How long a stream runs. A checkpoint can be resumed in any mode."""

    LIVE = "live"
    """Run until stopped."""

    CATCH_UP = "catch-up"
    """Process the available input and keep open windows in state for the next run."""

    DRAIN = "drain"
    """Process the available input, then close and emit every open window."""


@dataclass(frozen=True)
class RunConfig:
    """Configuration for one run of a stream, checkpointed under ``checkpoint``.

    ``interval`` is the trigger interval of a live run. ``complete_through`` lets a draining run
    that reads its input in one batch close windows sooner: it is an ISO 8601 timestamp before which
    all events have already arrived.
    """

    checkpoint: str
    mode: RunMode = RunMode.DRAIN
    interval: timedelta = MINUTE
    complete_through: str | None = None

    def __post_init__(self) -> None:
        require_settings("the stream", checkpoint=self.checkpoint)

    def part(self, name: str) -> RunConfig:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(writer: DataStreamWriter, run_config: RunConfig) -> StreamingQuery:
    """Start a query, resuming from its checkpoint if one exists."""
    if run_config.mode is RunMode.LIVE:
        writer = writer.trigger(processingTime=to_interval_string(run_config.interval))
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=f"{run_config.checkpoint}/progress")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    with ExitStack() as cleanup:
        active_queries = []
        for query in queries:
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


def to_parquet(rows: DataFrame, path: str) -> DataStreamWriter:
    """Return a stream writer that appends to Parquet files exactly once."""
    return rows.writeStream.outputMode("append").format("parquet").option("path", path)


def get_delivery_id(spark: SparkSession, batch_id: int) -> str:
    """Return an idempotency key that is unique per batch and stable across retries. Call inside ``foreachBatch``."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id or 'batch'}-{batch_id:010d}"


@dataclass(frozen=True)
class EventTimeConfig:
    """A stream's event-time column, allowed lateness and window slide interval (``step``).

    Spark's watermark starts at the epoch and would drop pre-1970 events even in the first batch. Event times are
    therefore shifted forward by a multiple of ``step`` before watermarking, and the resulting windows are shifted back.
    """

    column: str
    lateness: timedelta
    step: timedelta

    @property
    def lead(self) -> timedelta:
        """The offset added to event times."""
        return (_EVENT_TIME_OFFSET // self.step + 1) * self.step

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Shift event times forward and apply the watermark."""
        shifted_df = events.withColumn(self.column, shift(self.column, self.lead))
        return shifted_df.withWatermark(self.column, to_interval_string(self.lateness))

    def restored(self, windows: DataFrame) -> DataFrame:
        """Shift an aggregate of `watermarked` events back. All its timestamp columns must derive from event time."""
        timestamp_columns = [
            name for name, dtype in windows.dtypes if dtype == "timestamp"
        ]
        return windows.withColumns(
            {name: shift(name, -self.lead) for name in timestamp_columns}
        )


@dataclass(frozen=True)
class _WatermarkHeartbeat:
    """Advances a stream's watermark when no events arrive.

    A window closes only after a later event has been seen, so the last windows of a bounded input would stay open.
    A heartbeat (tick) is a one-line file that is unioned with the events, advances the watermark, and is dropped before
    aggregation. It advances the watermark only as far as needed, so the stream can resume with newer events.
    """

    spark: SparkSession
    path: str

    def watermarked(self, events: DataFrame, time_config: EventTimeConfig) -> DataFrame:
        time_column = time_config.column
        files.ensure_directory(self.spark, self.path)
        heartbeats = self.spark.readStream.csv(
            self.path, schema="since string, ahead bigint"
        )
        heartbeat_time = timestamp_micros(
            unix_micros(col("since").cast("timestamp")) + col("ahead")
        )
        heartbeats = heartbeats.select(
            heartbeat_time.alias(time_column), lit(True).alias("is_tick")
        )
        event_array = array(
            struct(*(name for name in events.columns if name != time_column))
        )
        watermarked_df = time_config.watermarked(
            events.unionByName(heartbeats, allowMissingColumns=True).where(
                isnotnull(time_column)
            )
        )
        # Drop heartbeats with a generator rather than a filter, so predicate pushdown can't remove them too early.
        return watermarked_df.select(
            time_column, inline(when(isnull("is_tick"), event_array))
        )

    def tick(self, base_time: str | None, offset: timedelta) -> None:
        files.write_text(
            self.spark,
            f"{self.path}/{uuid.uuid4().hex}.csv",
            f"{base_time or ''},{to_micros(offset)}\n",
        )


def start_windowed_query(
    events: DataFrame,
    time_config: EventTimeConfig,
    width: timedelta,
    aggregate: Callable[[DataFrame], DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    run_config: RunConfig,
) -> StreamingQuery:
    """Start a query that appends windows of at most ``width`` as the watermark closes them.

    ``aggregate`` groups events into windows, and ``build_writer`` creates the stream writer for the result. A draining
    run blocks until it has finished.
    """
    heartbeat = _WatermarkHeartbeat(
        events.sparkSession, f"{run_config.checkpoint}/ticks"
    )
    if files.exists(heartbeat.spark, f"{run_config.checkpoint}/clock"):
        raise SettingsError(
            f"version 0.1 saved its windows at {run_config.checkpoint} in another form; use a new checkpoint"
        )
    writer = build_writer(
        time_config.restored(aggregate(heartbeat.watermarked(events, time_config)))
    )
    lateness = time_config.lateness
    if run_config.mode is not RunMode.DRAIN:
        return start(writer, run_config)

    close_delay = width + lateness + SECOND
    # Even a heartbeat with no timestamp triggers a batch, whose progress report shows whether any windows are still open.
    heartbeat.tick(run_config.complete_through, close_delay)
    for is_last_attempt in (False, True):
        query = start(writer, run_config)
        query.awaitTermination()
        progress = [report for report in query.recentProgress if report.stateOperators][
            -1
        ]
        if not any(state.numRowsTotal for state in progress.stateOperators):
            return query
        if not is_last_attempt:
            heartbeat.tick(
                progress.eventTime["watermark"],
                lateness + close_delay - time_config.lead,
            )
    raise RuntimeError(
        f"windows stayed open after draining; are they longer than {width}?"
    )
