"""Temperature-based sampling of data sources.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the natural distribution
and 0 makes it uniform. Bisection lowers the exponent from 1 until the weights reach a target entropy, or until a
source would exceed the maximum number of epochs.

Each weight is then converted to a token quota. The source's documents are hashed into blocks, each epoch visits the
blocks in a different seeded order, and documents are sampled in that order until the quota is reached. The number of
blocks is about the square root of the largest source's document count, so neither cumulative sum puts much of a
skewed source into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from tickweave.llm.rows import pack_row, unpack_row
from tickweave.llm.words import WORD_PATTERN
from tickweave.scratch import materialize

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``budget`` is the output size as a multiple of the corpus's token count, and ``max_epochs`` is the maximum number
    of passes over a source. ``target_entropy`` is in bits. If it is unset, the target is interpolated between the
    natural entropy and the uniform entropy by the fraction ``flattening``.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    target_entropy: float | None = None
    flattening: float = 0.8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot be met if it exceeds max_epochs"
            )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixConfig
) -> float:
    """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each.

    The epoch limit takes precedence over the target entropy.
    """
    token_budget = config.budget * (source_counts @ sizes)

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -source_counts @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    target = config.target_entropy
    if target is None:
        target = compute_entropy(1) + config.flattening * (
            compute_entropy(0) - compute_entropy(1)
        )
    entropy_bound = _find_min_exponent(
        lambda exponent: compute_entropy(exponent) <= target
    )
    epoch_bound = _find_min_exponent(
        lambda exponent: (token_budget * compute_weights(exponent) / sizes).max()
        <= config.max_epochs
    )
    return max(entropy_bound, epoch_bound)


def _compute_block_offsets(
    doc_blocks: DataFrame,
    weight_fn: Callable[[Column], Column],
    token_budget: float,
    seed: int,
) -> DataFrame:
    """Return one row per block and epoch within the source's ``quota``, with the preceding token count as ``offset``."""
    window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    offset = (
        col("epoch") * col("source_tokens")
        + F.sum("tokens").over(window)
        - col("tokens")
    )
    return (
        doc_blocks.groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("source_tokens", F.sum("tokens").over(Window.partitionBy("source")))
        .withColumn("weight", weight_fn(col("source_tokens")))
        .withColumn("quota", F.round(col("weight") * token_budget))
        .withColumn(
            "epoch",
            explode(
                sequence(lit(0), (col("quota") / col("source_tokens")).cast("int"))
            ),
        )
        .select("source", "block", "epoch", "weight", "quota", offset.alias("offset"))
        .where(col("offset") < col("quota"))
    )


def mix(
    docs: DataFrame, config: MixConfig = MixConfig(), token_count: Column | None = None
) -> DataFrame:
    """Return one row per sample, with ``n_tokens``, ``weight``, ``epoch`` (0-based) and ``position`` added.

    ``token_count`` gives a row's number of tokens and defaults to the word count of ``text``. A document is sampled
    if its midpoint falls within the quota, so a source misses its quota by at most half a document. ``position`` runs
    from 0 to 1 within each source, so sorting by it interleaves the sources according to their weights.

    A null ``source`` is treated as its own source. Rows with the same ``source`` and ``doc_id`` (null-safe) are
    sampled together, and are never sampled if they have no tokens. Input columns are preserved unless they share a
    name with one of the four added columns.
    """
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    )
    # Wrap the join keys in structs to make the joins null-safe.
    packed = pack_row(
        docs,
        source=struct("source"),
        id=struct("doc_id"),
        tokens=token_count.cast("long"),
    )
    doc_sizes = materialize(
        packed.groupBy("source", "id")
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0"),
        "sizes",
    )
    # Group sources by size to bound the data collected: there are fewer than sqrt(2 * total tokens) distinct sizes.
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("tokens").alias("size"), count("*").alias("documents")
    )
    size_histogram = (
        source_stats.groupBy("size")
        .agg(count("*"), F.max("documents"))
        .toArrow()
        .sort_by("size")
    )
    sizes, source_counts, max_doc_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(sizes, source_counts, config) if len(sizes) else 1.0
    normaliser = float(source_counts @ sizes**exponent)
    num_blocks = math.ceil(math.sqrt(max_doc_counts.max(initial=1)))

    doc_blocks = doc_sizes.withColumn(
        "block", pmod(xxhash64(lit(config.seed), "id"), lit(num_blocks))
    )
    token_budget = config.budget * float(source_counts @ sizes)
    block_offsets = _compute_block_offsets(
        doc_blocks,
        lambda size: F.pow(size, exponent) / normaliser,
        token_budget,
        config.seed,
    )
    window = Window.partitionBy("source", "block").orderBy(
        xxhash64("id", lit(config.seed)), "id"
    )
    samples = (
        doc_blocks.withColumn(
            "middle", F.sum("tokens").over(window) - col("tokens") / 2
        )
        .join(block_offsets, ["source", "block"])
        .withColumn("position", (col("offset") + col("middle")) / col("quota"))
        .where("position < 1")
    )
    added_columns = {name: col(name) for name in ("weight", "epoch", "position")}
    return unpack_row(
        packed.drop("tokens").join(samples, ["source", "id"]),
        n_tokens=col("tokens"),
        **added_columns,
    )
