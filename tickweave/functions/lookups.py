"""Binary search over a small, sorted integer array embedded in the query plan as a literal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, greatest, lit, when


def count_below(sorted_values: np.ndarray, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. Returns the array length if ``value`` is null."""
    steps = np.array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], np.int32
    )

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(lit(sorted_values), count + step - 1) < value, count + step
        ).otherwise(count)

    return when(value.isNull(), len(sorted_values)).otherwise(
        aggregate(lit(steps), lit(0), search_step)
    )


def slice_sorted_range(sorted_values: np.ndarray, start: Column, end: Column) -> Column:
    """Return the elements in ``[start, end)`` without scanning the rest. A null ``end`` means no upper bound."""
    offset = count_below(sorted_values, start)
    return F.slice(
        lit(sorted_values),
        offset + 1,
        greatest(count_below(sorted_values, end) - offset, lit(0)),
    )
