"""Hamming-distance self-join of 64-bit fingerprints, using a dual traversal of a binary trie.

A pair of nodes at the same depth is expanded only while their prefixes are within the maximum distance. Spark joins
traverse the upper levels until both subtries of a pair are small enough, and a task then traverses each such pair
down to the leaves. Dense regions of the trie are therefore split at a greater depth, and no task processes more than
two bounded subtries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    shiftrightunsigned,
)

from tickweave.llm.words import lengths_to_offsets
from tickweave.operators.joins import salted_join
from tickweave.scratch import materialize
from tickweave.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
SUBTRIE_SIZE = 1 << 16

_LEVELS_PER_JOIN = 4
_FRONTIER_BATCH_SIZE = 1 << 16


class _Trie:
    """A binary trie over sorted, distinct keys. Each node is represented by the range of keys sharing its prefix."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._ones_before: dict[int, np.ndarray] = {}

    def children(
        self, start: np.ndarray, stop: np.ndarray, depth: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the key ranges of the 0-bit and 1-bit children of the given nodes. Ranges may be empty."""
        if depth not in self._ones_before:
            bit = self.keys >> np.uint64(FINGERPRINT_BITS - 1 - depth) & np.uint64(1)
            self._ones_before[depth] = lengths_to_offsets(bit).astype(np.int32)
        split = stop - (
            self._ones_before[depth][stop] - self._ones_before[depth][start]
        )
        return [(start, split), (split, stop)]


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for keys that differ in 1 to ``max_distance`` bits, smaller key on the left.

    Each input must hold sorted unsigned keys that share their first ``depth`` bits.
    """
    left_trie, right_trie = _Trie(left), _Trie(right)
    prefix_distance = (
        (int(left[0]) ^ int(right[0])) >> (FINGERPRINT_BITS - depth)
    ).bit_count()
    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        depth, frontier = stack.pop()
        # A node with one key has a single path below it, so compare all of its remaining bits at once.
        is_leaf = (frontier[1] - frontier[0] == 1) & (frontier[3] - frontier[2] == 1)
        leaf_pairs = frontier[[0, 2]].compress(is_leaf, axis=1)
        distance = np.bitwise_count(left[leaf_pairs[0]] ^ right[leaf_pairs[1]])
        yield leaf_pairs[:, (distance > 0) & (distance <= max_distance)]
        if is_leaf.all():
            continue
        left_start, left_stop, right_start, right_stop, parent_distance = (
            frontier.compress(~is_leaf, axis=1)
        )
        right_children = right_trie.children(right_start, right_stop, depth)
        next_frontier = []
        for left_bit, left_child in enumerate(
            left_trie.children(left_start, left_stop, depth)
        ):
            for right_bit, right_child in enumerate(right_children):
                prefix_distance = parent_distance + (left_bit != right_bit)
                is_candidate = (
                    (prefix_distance <= max_distance)
                    & (left_child[0] < left_child[1])
                    & (right_child[0] < right_child[1])
                )
                if left_bit > right_bit:
                    is_candidate &= parent_distance > 0
                next_frontier.append(
                    np.stack([*left_child, *right_child, prefix_distance]).compress(
                        is_candidate, axis=1
                    )
                )
        frontier = np.hstack(next_frontier)
        stack += [
            (depth + 1, frontier[:, i : i + _FRONTIER_BATCH_SIZE])
            for i in range(0, frontier.shape[1], _FRONTIER_BATCH_SIZE)
        ]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps every element to the smallest element of its set."""
    while (pairs := roots[pairs]).size:
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_subtrie_edges(
    pairs: DataFrame, fingerprints: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Find edges within pairs of small subtries. Each pair emits only a spanning forest, however dense its graph is."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["lefts"], batch["rights"]):
                left, right = (
                    np.sort(subtrie.values.to_numpy().view(np.uint64))
                    for subtrie in pair
                )
                keys, key_indices = np.unique(
                    np.concatenate([left, right]).view(np.int64), return_inverse=True
                )
                roots = np.arange(len(keys))
                for close_pairs in find_close_pairs(left, right, depth, max_distance):
                    _union_pairs(roots, key_indices[close_pairs + [[0], [len(left)]]])
                has_parent = roots != np.arange(len(keys))
                yield pa.record_batch(
                    {"fingerprint": keys[has_parent], "other": keys[roots[has_parent]]}
                )

    subtries = fingerprints.groupBy("node").agg(collect_list("fingerprint"))
    subtrie_pairs = pairs.join(subtries.toDF("left", "lefts"), "left").join(
        subtries.toDF("right", "rights"), "right"
    )
    # Set the partition count explicitly: each pair takes far more compute than its size in bytes suggests.
    repartitioned = subtrie_pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "left", "right"
    )
    return repartitioned.select("lefts", "rights").mapInArrow(
        build_spanning_forests, "fingerprint long, other long"
    )


def _fingerprint_prefix(depth: int) -> Column:
    return shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)


def _expand_node_pairs(
    pairs: DataFrame, fingerprints: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    """Expand node pairs into descendant pairs within ``max_distance``, flagged ``small`` if both fit ``subtrie_size``."""
    nodes = (
        fingerprints.groupBy("node")
        .count()
        .withColumn("parent", shiftrightunsigned("node", _LEVELS_PER_JOIN))
    )
    return (
        pairs.toDF("left_parent", "right_parent")
        .join(nodes.toDF("left", "left_size", "left_parent"), "left_parent")
        .join(nodes.toDF("right", "right_size", "right_parent"), "right_parent")
        .where(
            (col("left_parent") != col("right_parent")) | (col("left") <= col("right"))
        )
        .where(bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance)
        .select(
            "left",
            "right",
            (greatest("left_size", "right_size") <= subtrie_size).alias("small"),
        )
    )


def _filter_members_by_node(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(explode(array("left", "right")).alias("node")).distinct()
    return salted_join(fingerprints, nodes, ["node"], ["fingerprint"])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = SUBTRIE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one row per distinct ``fingerprint``. It is scanned several times.
    """
    pairs = fingerprints.sparkSession.range(1).select("id", "id")
    edge_dfs = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        fingerprints = fingerprints.withColumn("node", _fingerprint_prefix(depth))
        level_pairs = materialize(
            _expand_node_pairs(pairs, fingerprints, max_distance, subtrie_size),
            "trie-pairs",
        )
        small_pairs = level_pairs.where("small").drop("small")
        pairs = level_pairs.where("NOT small").drop("small")
        edge_dfs.append(
            _find_subtrie_edges(
                small_pairs,
                _filter_members_by_node(fingerprints, small_pairs),
                depth,
                max_distance,
            )
        )
        if pairs.isEmpty():
            break
        fingerprints = materialize(
            _filter_members_by_node(fingerprints, pairs), "trie-members"
        )
    return reduce(DataFrame.union, edge_dfs)
