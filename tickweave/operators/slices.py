"""Skew-resistant running aggregates for data with no row limit per time block, such as trades and quotes.

A symbol has at most 1,440 candles a day, so `blocks` can partition candle history by calendar period. Trades can
be concentrated in one minute or even one timestamp. This module therefore range-partitions rows into slices at
approximate quantiles, and salts any position that is too frequent for one slice across several tasks. The slice
boundaries affect only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, isnotnull, lit, pmod, sequence

from tickweave.session import get_shuffle_partitions

_SLICES_PER_TASK, _MOST_SLICES = 8, 20_000
# Boundaries are doubles, which identify a single integer position only below this magnitude.
_EXACT_DOUBLE_LIMIT = 2**53


def _compute_slice_boundaries(df: DataFrame, position: Column) -> Counter[float]:
    """Compute boundaries for evenly sized slices. A boundary with count N is a hot position that fills N slices."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MOST_SLICES
    )
    positions = df.select(position.alias("position"))
    return Counter(
        positions.approxQuantile(
            "position", [n / num_slices for n in range(1, num_slices)], 0.5 / num_slices
        )
    )


def _with_slices(df: DataFrame, boundaries: Counter[float]) -> DataFrame:
    """Bucket ``_position`` into ``_slice`` and add the salt count ``_salts``, which is 1 except for hot positions."""
    hot_positions = {
        boundary: count
        for boundary, count in boundaries.items()
        if count > 1 and abs(boundary) < _EXACT_DOUBLE_LIMIT
    }
    splits = sorted(
        {
            -math.inf,
            0.0,
            *boundaries,
            *(boundary + 1 for boundary in hot_positions),
            math.inf,
        }
    )
    salt_counts = np.array(
        [hot_positions.get(split, 1) for split in splits], dtype=np.int32
    )
    sliced = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_slice"
    ).transform(df)
    slice_index = col("_slice").cast("int")
    return sliced.withColumns(
        {"_slice": slice_index, "_salts": get(lit(salt_counts), slice_index)}
    )


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    position: Column,
    aggregations: Mapping[str, Callable[[str], Column]],
    salt_columns: Sequence[str],
    boundary_source: DataFrame | None = None,
) -> DataFrame:
    """Replace the given columns with their `F.max`, `F.min` or `F.sum` over same-key rows at strictly lower positions.

    ``position`` must be a non-null integer. ``salt_columns`` distinguish rows with the same key and position.
    Slice boundaries come from ``boundary_source``: ``df`` by default, or a cheaper table with a similar distribution.
    """
    sliced = _with_slices(
        df.withColumn("_position", position),
        _compute_slice_boundaries(boundary_source or df, position),
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each salted partition with one row that aggregates all preceding slices. Its null position sorts first.
    seed_rows = (
        sliced.groupBy("_slice", "_salts", key)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_slices)
                for name, agg_func in aggregations.items()
            }
        )
        .withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
    )
    slice_window = Window.partitionBy("_slice", "_salt", key).orderBy("_position")
    preceding_rows = slice_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_salt", pmod(F.hash(*salt_columns), "_salts"))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(preceding_rows)
                for name, agg_func in aggregations.items()
            }
        )
        .where(isnotnull("_position"))
        .select(*df.columns)
    )
