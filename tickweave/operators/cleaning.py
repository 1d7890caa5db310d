"""Trade validation, deduplication and detection of missing trade IDs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    try_subtract,
    when,
)

from tickweave.functions.numbers import is_positive
from tickweave.functions.text import canonical_symbol
from tickweave.operators.slices import with_preceding_aggregates

_CONTENT_COLUMNS = ("price", "quantity", "event_time", "ingestion_time")
_TIE_BREAKERS = ("event_time", "price", "quantity")


def trade_validation_rules() -> dict[str, Column]:
    """Return the predicates a valid trade must satisfy, keyed by rejection reason. Null counts as a failure."""
    return {
        "no_symbol": trim("symbol") != "",
        "no_trade_id": isnotnull("trade_id"),
        "no_time": isnotnull("event_time"),
        "bad_price": is_positive("price"),
        "bad_quantity": is_positive("quantity"),
    }


def get_invalid_trades(trades: DataFrame) -> DataFrame:
    """Return the rows that `clean_trades` rejects, unchanged, with the first failed rule added as ``reason``."""
    failures = (
        when(~rule.eqNullSafe(True), reason)
        for reason, rule in trade_validation_rules().items()
    )
    return trades.withColumn("reason", coalesce(*failures)).where(isnotnull("reason"))


def clean_trades(trades: DataFrame) -> DataFrame:
    """Drop invalid trades and deduplicate by canonical symbol and trade ID, keeping the earliest delivery.

    ``deliveries`` counts the valid rows per key. Map-side aggregation before the only shuffle prevents duplicate skew.
    """
    earliest = F.min(
        struct(
            isnull("ingestion_time").alias("untimed"), "ingestion_time", *_TIE_BREAKERS
        )
    )
    return (
        reduce(DataFrame.where, trade_validation_rules().values(), trades)
        .groupBy("trade_id", canonical_symbol("symbol").alias("symbol"))
        .agg(earliest.alias("first"), count("*").alias("deliveries"))
        .select(
            "symbol",
            "trade_id",
            *(f"first.{name}" for name in _CONTENT_COLUMNS),
            "deliveries",
        )
    )


def find_id_gaps(
    cleaned_trades: DataFrame, archive: DataFrame | None = None
) -> DataFrame:
    """Return the ranges of missing trade IDs per symbol, with the event times of the trades on either side.

    Pass the raw source trades as ``archive`` to avoid cleaning them just to measure the ID distribution.
    """
    trades = cleaned_trades.select(
        "symbol",
        "trade_id",
        "event_time",
        struct("trade_id", "event_time").alias("before"),
    )
    # Clamp the ID: looking back from the minimum 64-bit integer would overflow, and no gap can end next to it.
    position = greatest("trade_id", lit(1 - 2**63))
    first_missing = col("before.trade_id") + 1
    return (
        with_preceding_aggregates(
            trades, "symbol", position, {"before": F.max}, ["symbol"], archive
        )
        .where(first_missing < col("trade_id"))
        .select(
            "symbol",
            first_missing.alias("first_missing"),
            (col("trade_id") - 1).alias("last_missing"),
            try_subtract("trade_id", first_missing).alias("missing_count"),
            col("before.event_time").alias("time_before"),
            col("event_time").alias("time_after"),
        )
    )
