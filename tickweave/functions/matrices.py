"""Linear algebra on 3x3 covariance matrices, so that per-symbol models can be written as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, covar_samp, stddev_samp, try_divide

_INDEX_PAIRS = ((0, 1), (0, 2), (1, 2))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for three columns: mean ``mean_i``, sample standard deviation ``sd_i``, correlation ``r_ij``."""
    stddevs = [stddev_samp(name) for name in columns]
    return [
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(columns)),
        *(stddev.alias(f"sd_{i}") for i, stddev in enumerate(stddevs)),
        *(
            try_divide(
                covar_samp(columns[i], columns[j]), stddevs[i] * stddevs[j]
            ).alias(f"r_{i}{j}")
            for i, j in _INDEX_PAIRS
        ),
    ]


def _correlation_columns() -> list[Column]:
    return [col(f"r_{i}{j}") for i, j in _INDEX_PAIRS]


def correlation_determinant() -> Column:
    """Return the determinant of the correlation matrix from `moment_aggregates`, or null if a variable is constant."""
    a, b, c = _correlation_columns()
    return 1 + 2 * a * b * c - a * a - b * b - c * c


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the dot product of two vectors of columns."""
    first, *rest = (x * y for x, y in zip(left, right, strict=True))
    return sum(rest, first)


def solve_correlation_system(vector: Sequence[Column]) -> list[Column]:
    """Solve ``R x = vector``, where ``R`` is the correlation matrix from `moment_aggregates`."""
    a, b, c = _correlation_columns()
    m01, m02, m12 = b * c - a, a * c - b, a * b - c
    adjugate = [[1 - c * c, m01, m02], [m01, 1 - b * b, m12], [m02, m12, 1 - a * a]]
    determinant = correlation_determinant()
    return [try_divide(dot(row, vector), determinant) for row in adjugate]
