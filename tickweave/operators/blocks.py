"""Skew-resistant window calculations that never process a key's full history in a single task.

A window partitioned only by symbol sorts all rows of the busiest symbol in one partition. These helpers split
the history into blocks and give each block only the context it needs from the others: replicated boundary rows,
or an aggregate of all preceding blocks. Results match those of the plain window. If the number of rows per block
is unbounded, see `slices`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    first,
    flatten,
    inline,
    isnull,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from tickweave.functions.numbers import floor_div
from tickweave.functions.times import MINUTE, shift, window_index

BLOCK_MINUTES = 1440

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def epoch_minute() -> Column:
    """Return ``window_start`` as minutes since the epoch."""
    return window_index("window_start", MINUTE)


def with_range_window(
    df: DataFrame, window_columns: WindowColumns, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Add per-symbol window columns whose frames span at most ``back`` minutes before and ``ahead`` minutes after.

    ``window_columns`` receives a window ordered by epoch minute, so range frames are measured in minutes. Rows near
    a block boundary are replicated into the adjacent block. The input is scanned once and shuffled once.
    """
    minute = col("_minute")
    block_ids = sequence(
        floor_div(minute - ahead, BLOCK_MINUTES),
        floor_div(minute + back, BLOCK_MINUTES),
    )
    return (
        df.withColumn("_minute", epoch_minute())
        .withColumn("_block", explode(block_ids))
        .withColumns(
            window_columns(Window.partitionBy("_block", "symbol").orderBy("_minute"))
        )
        .where(col("_block") == floor_div(minute, BLOCK_MINUTES))
        .drop("_minute", "_block")
    )


def value_at_offset(
    value: Column | str, offset_minutes: int, window: WindowSpec
) -> Column:
    """Return the value exactly ``offset_minutes`` later, or null if there is no row. Use within `with_range_window`."""
    return first(value).over(window.rangeBetween(offset_minutes, offset_minutes))


def forward_fill(df: DataFrame, max_minutes: int) -> DataFrame:
    """Forward-fill each row until the symbol's next row, covering at most ``max_minutes`` including its own minute.

    ``window_start`` is set to the filled minute, and ``age_minutes`` is the time elapsed since the source row.
    """

    def fill_duration(window: WindowSpec) -> dict[str, Column]:
        return {
            "_lasts": least(
                lead(epoch_minute()).over(window) - epoch_minute(), lit(max_minutes)
            )
        }

    return (
        with_range_window(df, fill_duration, ahead=max_minutes)
        .withColumn(
            "age_minutes", explode(sequence(lit(0), col("_lasts").cast("int") - 1))
        )
        .withColumn("window_start", shift("window_start", MINUTE, col("age_minutes")))
        .drop("_lasts")
    )


def with_rows_window(
    df: DataFrame, window_columns: WindowColumns, count: int
) -> DataFrame:
    """Add per-symbol window columns whose frames span at most ``count`` preceding rows, regardless of time gaps.

    Each block receives copies of the ``count`` rows that precede it, taken from the tails of earlier blocks.
    """
    fields = [
        "window_start",
        *(name for name in df.columns if name not in ("symbol", "window_start")),
    ]

    def latest_rows(row_array: Column) -> Column:
        return F.slice(sort_array(row_array, asc=False), 1, count)

    block_rows = df.withColumn("_block", floor_div(epoch_minute(), BLOCK_MINUTES))
    preceding_blocks = (
        Window.partitionBy("symbol").orderBy("_block").rowsBetween(-count, -1)
    )
    lookback_rows = (
        block_rows.groupBy("_block", "symbol")
        .agg(latest_rows(collect_list(struct(*fields))).alias("ending"))
        .withColumn(
            "before",
            latest_rows(flatten(collect_list("ending").over(preceding_blocks))),
        )
        .select("_block", "symbol", inline("before"), lit(True).alias("_borrowed"))
    )
    return (
        block_rows.unionByName(lookback_rows, allowMissingColumns=True)
        .withColumns(
            window_columns(
                Window.partitionBy("_block", "symbol").orderBy("window_start")
            )
        )
        .where(isnull("_borrowed"))
        .drop("_block", "_borrowed")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative `F.max`, `F.min` or `F.sum` of ``value_col`` per key as ``output_col``.

    ``block`` must be non-decreasing in ``order_col``. Each block is seeded with one extra row that aggregates all
    preceding blocks. The frame includes the current row and any rows tied with it on ``order_col``.
    """
    block_rows = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        block_rows.groupBy("_block", *keys)
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_blocks),
                "_carried": lit(True),
            }
        )
    )
    running_window = Window.partitionBy("_block", *keys).orderBy(
        asc_nulls_last("_carried"), order_col
    )
    return (
        block_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(running_window))
        .where(isnull("_carried"))
        .drop("_block", "_carried")
    )
