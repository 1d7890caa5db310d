"""Helpers for running vectorised code over a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays take tens of bytes per byte of text. This size keeps them roughly within the CPU caches.
SLICE_BYTES = 1 << 19


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes. Nulls become empty strings and texts are never split."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1),
        len(texts),
    ]
    for start, stop in zip(split_points, split_points[1:]):
        yield texts[start:stop]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each `iter_text_slices` slice. It must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_to_slices, result_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
