"""Market factor model: the first principal component of all symbols' minute returns.

The covariance matrix is never materialized. The Lanczos method only needs matrix-vector products, each of which takes
two joins against the sparse returns. Vectors are stored in a DataFrame with one row per symbol, so the number of
symbols is unbounded. The driver only holds a small matrix with one row per iteration.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    concat,
    element_at,
    lit,
    posexplode,
    sqrt,
    var_pop,
    zip_with,
)

from tickweave.scratch import materialize

# Convergence tolerance: the maximum norm of the eigenpair residual, relative to the eigenvalue.
TOLERANCE = 1e-5
MAX_ITERATIONS = 300


def _linear_combination(weights: np.ndarray) -> Column:
    """Return each symbol's component of the weighted sum of the ``basis`` vectors."""
    terms = zip_with(
        "basis", lit(weights), lambda component, weight: component * weight
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _inner_products(
    vectors: DataFrame, vector_col: str, *extra_cols: str
) -> np.ndarray:
    """Return the inner products of ``vector_col`` with each ``basis`` vector, then with each of ``extra_cols``."""
    components = vectors.select(
        vector_col,
        posexplode(concat("basis", array(*extra_cols).cast("array<double>"))),
    )
    sums = components.groupBy("pos").agg(F.sum(col("col") * col(vector_col)))
    return np.array([total for _, total in sorted(sums.collect())])


def _apply_scatter_matrix(
    vectors: DataFrame, returns: DataFrame, mean_score: float
) -> DataFrame:
    """Add ``image``, the product of the scatter matrix and the latest ``basis`` vector."""
    latest_vector = vectors.select("symbol", element_at("basis", -1).alias("entry"))
    score = F.sum(col("log_return") * col("entry")) - mean_score
    scores = (
        returns.join(latest_vector, "symbol")
        .groupBy("window_start")
        .agg(score.alias("score"))
    )
    image = F.sum(col("log_return") * col("score")).alias("image")
    images = returns.join(scores, "window_start").groupBy("symbol").agg(image)
    return materialize(vectors.join(images, "symbol"), "factor")


def _compute_leading_eigenpair(
    returns: DataFrame, means: DataFrame, most_passes: int
) -> tuple[float, DataFrame]:
    """Return the scatter matrix's largest eigenvalue and its unit eigenvector, as one ``loading`` per symbol."""
    initial_vector = 1 + F.hash("symbol") / 2**31
    norm, mean_score = means.agg(
        sqrt(F.sum(initial_vector**2)), F.sum(initial_vector * col("mean"))
    ).first()
    vectors = means.withColumn("basis", array(initial_vector / norm))
    mean_scores = [mean_score / norm]
    projected = np.zeros((most_passes, most_passes))
    for basis_size in range(1, most_passes + 1):
        vectors = _apply_scatter_matrix(vectors, returns, mean_scores[-1])
        projected[basis_size - 1, :basis_size] = coefficients = _inner_products(
            vectors, "image"
        )
        vectors = vectors.withColumn(
            "rest", col("image") - _linear_combination(coefficients)
        )
        # Reorthogonalize to remove the basis components that rounding errors left in the residual.
        products = _inner_products(vectors, "rest", "rest", "mean")
        corrections, (squared_norm, mean_score) = (
            products[:basis_size],
            products[basis_size:],
        )
        norm = math.sqrt(max(squared_norm - corrections @ corrections, 0.0))
        eigvals, eigvecs = np.linalg.eigh(projected[:basis_size, :basis_size])
        if norm * abs(eigvecs[-1, -1]) <= TOLERANCE * eigvals[-1]:
            return float(eigvals[-1]), vectors.select(
                "symbol", _linear_combination(eigvecs[:, -1]).alias("loading")
            )
        mean_scores.append(float(mean_score - corrections @ mean_scores) / norm)
        basis = array_append(
            "basis", (col("rest") - _linear_combination(corrections)) / norm
        )
        vectors = vectors.select("symbol", "mean", basis.alias("basis"))
    raise ArithmeticError(
        f"the factor's residual is still above {TOLERANCE} after {most_passes} passes"
    )


def compute_market_factor(
    returns: DataFrame, most_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute each symbol's factor loading and the factor's explained variance ratio.

    Missing returns are treated as 0, and the sign is chosen so that the loadings have a non-negative sum. The result
    is empty if the total variance is zero.
    Raises `ArithmeticError` if the loadings do not converge to `TOLERANCE` within ``most_passes`` iterations.
    """
    returns = materialize(returns, "returns")
    num_minutes = returns.select("window_start").distinct().count()
    count, mean = F.count("*"), avg("log_return")
    symbol_scatter = count * (
        var_pop("log_return") + mean**2 * (1 - count / max(num_minutes, 1))
    )
    totals = returns.groupBy("symbol").agg(
        count.alias("return_count"),
        F.sum("log_return").alias("total"),
        symbol_scatter.alias("scatter"),
    )
    totals = materialize(totals, "return-totals")
    total_scatter = totals.agg(F.sum("scatter")).first()[0]
    counts = totals.select("symbol", "return_count")
    if not total_scatter:
        return counts.withColumns(
            {"loading": lit(0.0), "explained_share": lit(0.0)}
        ).limit(0)
    means = totals.select("symbol", (col("total") / num_minutes).alias("mean"))
    eigenvalue, loadings = _compute_leading_eigenpair(returns, means, most_passes)
    sign = math.copysign(1, loadings.agg(F.sum("loading")).first()[0])
    output_columns = {
        "loading": sign * col("loading"),
        "explained_share": lit(eigenvalue / total_scatter),
    }
    return counts.join(loadings, "symbol").withColumns(output_columns)
