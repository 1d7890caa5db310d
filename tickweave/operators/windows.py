"""Tumbling event-time windows for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, window

from tickweave.functions.times import to_interval_string, shift, window_start


def window_bounds() -> list[Column]:
    """Flatten Spark's ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def aggregate_by_window(
    rows: DataFrame,
    time: str,
    width: timedelta,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate per key and window ``[window_start, window_end)``. Rows with a null timestamp are dropped."""
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if rows.isStreaming:
        grouped = rows.groupBy(window(time, to_interval_string(width)), *keys).agg(
            *agg_columns
        )
        return grouped.select(*window_bounds(), *keys, *aggregates)
    # The window struct is only needed for watermarking; a plain timestamp key is cheaper to hash and sort.
    start = window_start(time, width).alias("window_start")
    grouped = rows.where(isnotnull(time)).groupBy(start, *keys).agg(*agg_columns)
    end = shift("window_start", width).alias("window_end")
    return grouped.select("window_start", end, *keys, *aggregates)
