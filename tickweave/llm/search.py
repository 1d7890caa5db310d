"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments of n components, their squared distance is at least the sum over
segments of ``n * ((mean - mean')**2 + (std - std')**2)``, and shorter segments give a tighter bound (Hwang, Han and
Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Since
``2 * q.x = |q|**2 + |x|**2 - distance**2``, this also bounds the inner product. A candidate is pruned at the first
resolution at which it cannot reach a query's k-th best score, and only the remaining candidates are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is one group,
which emits k rows per query. Each side is shuffled once per block of the other side, so blocks are as large as task
memory allows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tickweave.session import get_shuffle_partitions

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
SEGMENT_LENGTHS = (16, 4, 2)

_BLOCK_COMPONENTS = 1 << 21
_BATCH_COMPONENTS = 1 << 17
_PAIRS_PER_STRIP = 1 << 19
# Approximate per-pair cost of gathering the two vectors, relative to a dense matrix product.
_GATHER_COST = 16
# Bounds are computed in floating point, so they are relaxed by a tolerance well above the relative rounding error.
_BOUND_TOLERANCE = 1e-9
_INT64_MAX = np.iinfo(np.int64).max
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector is null or has a null or non-finite value."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


class _VectorBlock:
    """A block of zero-padded vectors and their segment statistics at each resolution."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        self.ids = rows["id"].to_numpy()
        self.matrix = matrix
        self.norms = np.square(matrix, dtype=float).sum(axis=1)
        self.statistics = []
        for length in SEGMENT_LENGTHS:
            segments = matrix.reshape(len(matrix), width // length, length)
            self.statistics.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2)])
                * math.sqrt(length)
            )


class _BlockSearch:
    """Top-k search for a batch of queries against one block of candidates. Higher scores are better for both metrics."""

    def __init__(
        self, queries: _VectorBlock, candidates: _VectorBlock, metric: str
    ) -> None:
        self.queries = queries
        self.candidates = candidates
        self._euclidean = metric == EUCLIDEAN
        self._may_overflow = queries.norms.max() + candidates.norms.max() >= 2.0**61

    def _parts(self, num_pairs: int) -> list[slice]:
        chunk_size = max(1, _BATCH_COMPONENTS // self.queries.matrix.shape[1])
        return [
            slice(start, start + chunk_size)
            for start in range(0, num_pairs, chunk_size)
        ]

    def _prune(
        self, active_mask: np.ndarray, strip: np.ndarray, min_scores: np.ndarray
    ) -> None:
        """Clear ``active_mask`` in place for query-candidate pairs that cannot reach ``min_scores``, coarse to fine.

        ``strip`` holds the indices of the candidates to check. The bound is rearranged so that the dot product of the
        two vectors' statistics, plus a per-candidate offset, must reach a per-query threshold.
        """
        scale, norm_weight = (
            (2, (_BOUND_TOLERANCE - 1) / 2)
            if self._euclidean
            else (1, _BOUND_TOLERANCE / 2)
        )
        thresholds = min_scores / scale - norm_weight * self.queries.norms
        offsets = norm_weight * self.candidates.norms[strip]
        for query_stats, candidate_stats in zip(
            self.queries.statistics, self.candidates.statistics
        ):
            if np.count_nonzero(active_mask) * _GATHER_COST > active_mask.size:
                dot_products = query_stats @ candidate_stats[strip].T
                active_mask &= (
                    np.add(dot_products, offsets, out=dot_products)
                    >= thresholds[:, None]
                )
                continue
            active_indices = np.flatnonzero(active_mask)
            for chunk in self._parts(len(active_indices)):
                rows, strip_columns = np.divmod(active_indices[chunk], len(strip))
                dot_products = np.einsum(
                    "ij,ij->i", query_stats[rows], candidate_stats[strip[strip_columns]]
                )
                active_mask[rows, strip_columns] = (
                    dot_products + offsets[strip_columns] >= thresholds[rows]
                )

    def _pair_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._euclidean:
            return -np.square(left - right).sum(axis=1)
        return np.einsum("ij,ij->i", left, right)

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute exact integer scores for the given pairs, clamping to the int64 range on overflow."""
        scores = np.empty(len(rows), np.int64)
        for chunk in self._parts(len(rows)):
            left = self.queries.matrix[rows[chunk]]
            right = self.candidates.matrix[columns[chunk]]
            scores[chunk] = self._pair_scores(left, right)
            if self._may_overflow:
                approx_scores = self._pair_scores(
                    left.astype(float), right.astype(float)
                )
                overflowed = np.abs(approx_scores - scores[chunk]) > 2.0**63
                scores[chunk][overflowed] = np.where(
                    approx_scores[overflowed] > 0, _INT64_MAX, -_INT64_MAX
                )
        return scores

    def best(self, k: int, skip_own: bool) -> pa.RecordBatch:
        """Return the top k candidates for each query."""
        query_ids = self.queries.ids
        candidate_ids = self.candidates.ids
        rows = columns = scores = np.empty(0, np.int64)
        kth_scores = np.full(len(query_ids), -math.inf)
        start = 0
        while start < len(candidate_ids):
            # Start with small strips of candidates, because nothing can be pruned until a query has k scores.
            strip = np.arange(
                start,
                min(
                    len(candidate_ids),
                    start + max(k, min(start, _PAIRS_PER_STRIP // len(query_ids))),
                ),
            )
            start = start + len(strip)
            active_mask = (query_ids[:, None] != candidate_ids[strip]) | (not skip_own)
            # Ids are sorted, so a later candidate needs a strictly higher score. This prunes large groups of duplicates.
            self._prune(active_mask, strip, kth_scores + 1)
            new_rows, strip_columns = np.divmod(np.flatnonzero(active_mask), len(strip))
            new_scores = self.exact(new_rows, strip[strip_columns])
            meets_threshold = new_scores >= kth_scores[new_rows]
            rows, columns = np.append(rows, new_rows[meets_threshold]), np.append(
                columns, strip[strip_columns[meets_threshold]]
            )
            scores = np.append(scores, new_scores[meets_threshold])
            order = np.lexsort((columns, ~scores, rows))
            rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth_scores[rows[order[rank == k - 1]]] = scores[order[rank == k - 1]]
            rows, columns, scores = (
                values[order[rank < k]] for values in (rows, columns, scores)
            )
        return pa.record_batch(
            [query_ids[rows], candidate_ids[columns], scores], schema=_RESULT_SCHEMA
        )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, metric: str, skip_own: bool
) -> pa.Table:
    """Search one query block against one candidate block, reusing the candidate statistics across query batches."""
    if not len(queries) or not len(candidates):
        return _RESULT_SCHEMA.empty_table()
    max_length = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    width = math.ceil(max(max_length, 1) / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    candidate_block = _VectorBlock(candidates.sort_by("id"), width)
    batch_size = max(1, _BATCH_COMPONENTS // width)
    batches = (
        _VectorBlock(queries[start : start + batch_size], width)
        for start in range(0, len(queries), batch_size)
    )
    return pa.Table.from_batches(
        _BlockSearch(batch, candidate_block, metric).best(k, skip_own)
        for batch in batches
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, then deduplicate by id, keeping the smallest vector."""
    typed_vectors = vectors.select(
        col("id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return (
        typed_vectors.where(forall("vector", isnotnull))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _choose_block_count(
    vectors: DataFrame, max_components: int, target_blocks: int = 1
) -> int:
    """Return enough blocks to stay within ``max_components`` each, or up to ``target_blocks`` if each fills a batch."""
    total_components = (
        vectors.agg(F.sum(greatest(size("vector"), lit(SEGMENT_LENGTHS[0])))).first()[0]
        or 1
    )
    return max(
        math.ceil(total_components / max_components),
        min(target_blocks, total_components // _BATCH_COMPONENTS),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = INNER_PRODUCT,
    skip_own: bool = True,
    block_components: int = _BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to k best candidates per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an ``id`` and an integer ``vector``; other columns are ignored. The score is the inner product or
    the negated squared distance, clamped to the range of a long. Ties go to the smaller id. With ``skip_own``, a
    candidate with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped. For duplicate ids, the lexicographically smallest vector is
    used. Shorter vectors are padded with zeros.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    block_counts = {
        "row": _choose_block_count(queries, 2 * block_components),
        "column": _choose_block_count(
            candidates,
            block_components,
            queries.sparkSession.sparkContext.defaultParallelism,
        ),
    }
    # Set the partition count explicitly: each tile takes far more compute than its size in bytes suggests.
    num_partitions = min(
        get_shuffle_partitions(queries.sparkSession),
        4 * block_counts["row"] * block_counts["column"],
    )

    def group_by_tile(vectors: DataFrame, hash_axis: str, replicate_axis: str):
        bucketed = _clean_vectors(vectors).withColumn(
            hash_axis, pmod(F.hash("id"), lit(block_counts[hash_axis]))
        )
        replicated = bucketed.withColumn(
            replicate_axis,
            explode(sequence(lit(0), lit(block_counts[replicate_axis] - 1))),
        )
        return replicated.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )

    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    search_fn = partial(_search_tile, k=k, metric=metric, skip_own=skip_own)
    tile_results = tiles.applyInArrow(
        lambda left, right: search_fn(left, right), "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )
