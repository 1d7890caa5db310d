"""Aggregates that select one row per group using a total ordering.

They support map-side partial aggregation, so even a very large group shuffles only one row per task, and
the result does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when


def first_row(*columns: str, where: Column | None = None) -> Column:
    """Return the given columns as a struct from the first row when sorted by them, ascending with nulls last."""
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"{name}_is_null"), name]
    row = struct(*fields)
    return F.min(row if where is None else when(where, row))


def last_row(*columns: str, where: Column | None = None) -> Column:
    """Return the given columns as a struct from the first row when sorted by them, descending with nulls last."""
    row = struct(*columns)
    return F.max(row if where is None else when(where, row))


def opening_price() -> Column:
    """Return the price of the first clean trade in a group, ordered by event time and trade ID."""
    return F.min(struct("event_time", "trade_id", "price"))["price"]


def closing_price() -> Column:
    """Return the price of the last clean trade in a group, ordered by event time and trade ID."""
    return F.max(struct("event_time", "trade_id", "price"))["price"]


def varies(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)
