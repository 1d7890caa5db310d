"""Publish landed vendor payloads to the three feed topics and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.times import is_in_date_range
from tickweave.operators import messages, payloads
from tickweave.settings import require_settings
from tickweave.sinks.tables import append_once
from tickweave.sources.topics import Broker
from tickweave.streaming.delivery import cached
from tickweave.streaming.runs import RunConfig, get_delivery_id, start

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PublishDestination:
    """A publisher's target broker and topic, and the Parquet quarantine table for its rejected rows.

    ``keep`` filters the valid rows to those the deployment is configured to track; see `operators.selection`.
    """

    broker: Broker
    topic: str
    quarantine: str
    keep: Transform | None = None

    def __post_init__(self) -> None:
        require_settings(
            "the publisher",
            broker=self.broker,
            topic=self.topic,
            quarantine=self.quarantine,
        )


@dataclass(frozen=True)
class _FeedSpec:
    """The validation step, message encoder and quarantine columns for one payload type."""

    inspect: Transform
    encode: Transform
    evidence: Sequence[str]

    def deliver(
        self, payloads_df: DataFrame, destination: PublishDestination, delivery_id: str
    ) -> None:
        with cached(self.inspect(payloads_df)) as inspected_df:
            valid_df = payloads.filter_accepted(inspected_df)
            destination.broker.publish(
                self.encode(
                    destination.keep(valid_df) if destination.keep else valid_df
                ),
                destination.topic,
                delivery_id,
            )
            rejected_df = payloads.filter_rejected(inspected_df).select(*self.evidence)
            reason_counts = dict(rejected_df.groupBy("reason").count().collect())
            if reason_counts:
                append_once(rejected_df, destination.quarantine, delivery_id)
                log.warning(
                    "kept off %s and set aside in %s: %s",
                    destination.topic,
                    destination.quarantine,
                    reason_counts,
                )

    def stream(
        self,
        payloads_df: DataFrame,
        destination: PublishDestination,
        run_config: RunConfig,
    ) -> StreamingQuery:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.deliver(
                batch_df, destination, get_delivery_id(batch_df.sparkSession, batch_id)
            )

        return start(payloads_df.writeStream.foreachBatch(publish_batch), run_config)


def _build_macro_feed_spec(catalog: DataFrame) -> _FeedSpec:
    inspect = partial(payloads.inspect_macro_fetches, catalog=catalog)
    return _FeedSpec(
        inspect, messages.encode_macro, payloads.REJECTED_OBSERVATION_COLUMNS
    )


def publish_trades(
    frames: DataFrame, destination: PublishDestination, run_config: RunConfig
) -> StreamingQuery:
    """Stream exchange frames to the trades topic, one message per valid frame, keyed by symbol."""
    return _FeedSpec(
        payloads.inspect_trade_frames,
        messages.encode_trades,
        payloads.REJECTED_FRAME_COLUMNS,
    ).stream(frames, destination, run_config)


def publish_news(
    polls: DataFrame, destination: PublishDestination, run_config: RunConfig
) -> StreamingQuery:
    """Stream polled responses to the news topic, one message per article, keyed by outlet."""
    return _FeedSpec(
        payloads.inspect_news_polls,
        messages.encode_news,
        payloads.REJECTED_POLL_COLUMNS,
    ).stream(polls, destination, run_config)


def publish_macro_stream(
    fetches: DataFrame,
    catalog: DataFrame,
    destination: PublishDestination,
    run_config: RunConfig,
) -> StreamingQuery:
    """Stream fetched series histories to the macro topic, one message per numeric observation, keyed by series."""
    return _build_macro_feed_spec(catalog).stream(fetches, destination, run_config)


def publish_macro_batch(
    fetches: DataFrame,
    catalog: DataFrame,
    destination: PublishDestination,
    day: date | None = None,
) -> None:
    """Publish the fetches received on ``day`` (all of them if omitted) as the daily batch, keyed by series.

    The delivery ID is derived from the fetches, so scheduler retries are idempotent with a file-based broker.
    """
    fetches = fetches.where(is_in_date_range("received_at", day, day))
    count, digest = fetches.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("fetch_id", "received_at")))
    ).first()
    if count:
        _build_macro_feed_spec(catalog).deliver(
            fetches, destination, f"fetches-{count}-{digest}"
        )
