"""Read-only queries that serve the four application endpoints from the main job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, isnotnull

from tickweave.operators import serving
from tickweave.operators.messages import with_json_fields
from tickweave.settings import Topics
from tickweave.sinks.cache import Cache
from tickweave.sinks.database import Database
from tickweave.sinks.lake import Lake
from tickweave.sources.schemas import ENRICHED_SCHEMA
from tickweave.sources.topics import Broker

_DISPLAY_COLUMNS = [
    "symbol",
    "window_start",
    "avg_price",
    "volatility",
    "sentiment_score",
    "sample_headline",
    "macro_snapshot",
]


def _newest(df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows, deduplicated by symbol and window, with their rank in ``place``."""
    return serving.top_n(
        df.select(*_DISPLAY_COLUMNS).dropDuplicates(["symbol", "window_start"]),
        count,
        desc("window_start"),
        asc_nulls_last("symbol"),
    )


def latest(
    spark: SparkSession, cache: Cache, symbol: str, include_expired: bool = False
) -> DataFrame:
    """Look up a symbol's latest row in the cache. Returns an empty DataFrame on a cache miss."""
    return _newest(
        with_json_fields(
            cache.get(spark, symbol, include_expired), ENRICHED_SCHEMA, "cache_value"
        ),
        1,
    )


def history(
    spark: SparkSession, store: Database | Lake, symbol: str, count: int = 100
) -> DataFrame:
    """Return a symbol's latest rows from the database table or the lake. Only that symbol's rows are fetched."""
    return _newest(store.read(spark, symbol), count)


def alerts(
    spark: SparkSession, broker: Broker, count: int = 100, topic: str = Topics().alerts
) -> DataFrame:
    """Return the latest messages from the alerts topic across all symbols."""
    messages = with_json_fields(
        broker.read(spark, topic).select("msg_value"), ENRICHED_SCHEMA
    )
    return _newest(messages.where(isnotnull("window_start")), count)


def macro(spark: SparkSession, store: Database | Lake) -> DataFrame:
    """Return the latest non-null macro snapshot and its window start. The other data columns are null."""
    snapshot = serving.get_latest_snapshot(
        store.read(spark).select("window_start", "macro_snapshot").dropna()
    )
    return _newest(snapshot.to(ENRICHED_SCHEMA), 1)
