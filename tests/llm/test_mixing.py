"""Tests for temperature-based source mixing: target entropy, epoch limit and per-source token quotas."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_dicts, values
from tests.llm.corpora import create_documents_df, read_sample_rows, tokenize_words
from tickweave.llm import queries
from tickweave.llm.mixing import MixConfig, mix, solve_exponent

SCHEMA = "doc_id long, text string, source string"
MAX_DOC_TOKENS = 20


def entropy(weights) -> float:
    return -sum(
        weight / sum(weights) * math.log2(weight / sum(weights)) for weight in weights
    )


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(10)
    sources = ["web"] * 1500 + ["books"] * 300 + [None] * 100 + ["code"] * 30
    return [
        (doc_id, "w " * rng.randint(1, MAX_DOC_TOKENS), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("recipe", "exponent"),
    [
        (MixConfig(target_entropy=entropy([3, 1, 1])), 0.5),
        (MixConfig(target_entropy=0.1), 1),
        (MixConfig(target_entropy=9), 0),
        (MixConfig(target_entropy=9, max_epochs=11 / 5), 0.5),
        (MixConfig(budget=2, max_epochs=2), 1),
    ],
)
def test_bisection_reaches_target_entropy_or_stops_at_bound(recipe, exponent):
    assert solve_exponent(
        np.array([900.0, 100.0]), np.array([1, 2]), recipe
    ) == pytest.approx(exponent, abs=1e-6)


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=5, max_epochs=4)


@pytest.mark.parametrize(
    "recipe",
    [MixConfig(target_entropy=1.7, max_epochs=9), MixConfig(budget=0.5, max_epochs=1)],
)
def test_sampling_fills_source_quotas_epoch_by_epoch(spark, skewed, recipe):
    rows = collect_dicts(mix(create_documents_df(spark, skewed, SCHEMA), recipe))
    token_budget = recipe.budget * sum(
        len(tokenize_words(text)) for _, text, _ in skewed
    )
    weights = {row["source"]: row["weight"] for row in rows}
    sample_counts = Counter(row["doc_id"] for row in rows)
    assert sum(weights.values()) == pytest.approx(1)
    assert recipe.target_entropy in (None, pytest.approx(entropy(weights.values())))
    assert max(sample_counts.values()) <= recipe.max_epochs
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in rows if row["source"] == source),
            key=lambda row: row["position"],
        )
        end_offsets = np.cumsum([row["n_tokens"] for row in source_rows])
        assert end_offsets[-1] == pytest.approx(
            weight * token_budget, abs=MAX_DOC_TOKENS / 2 + 1
        )
        midpoints = [
            (end - row["n_tokens"] / 2) / round(weight * token_budget)
            for end, row in zip(end_offsets, source_rows)
        ]
        assert [row["position"] for row in source_rows] == pytest.approx(midpoints)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in skewed
                    if doc_source == source
                ]
            )
            <= 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, skewed):
    docs = create_documents_df(spark, skewed, SCHEMA)
    columns = ("doc_id", "epoch", "position")
    sampled_rows = values(mix(docs), *columns)
    assert sampled_rows == values(mix(docs.repartition(7)), *columns)
    assert sampled_rows != values(mix(docs, MixConfig(seed=1)), *columns)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c " * 200_000, None),
        (2, None, None),
        (3, " ", "blank"),
    ]
    docs = create_documents_df(spark, rows, SCHEMA)
    mixed_df = mix(docs)
    assert mixed_df.columns == [
        *docs.columns,
        "n_tokens",
        "weight",
        "epoch",
        "position",
    ]
    assert values(mixed_df, "doc_id", "block", "weight") == [
        (doc_id, "extra block", 1.0) for doc_id in (1, 1, None)
    ]
    assert collect_dicts(mix(create_documents_df(spark, [], SCHEMA))) == []


def test_query_rebalances_sources(spark, sample_dir):
    tokens_before = Counter()
    tokens_after = Counter()
    mixed_df = queries.temperature_mix(spark, sample_dir)
    for token_counts, rows in [
        (tokens_before, read_sample_rows(sample_dir)),
        (tokens_after, collect_dicts(mixed_df)),
    ]:
        for row in rows:
            token_counts[row["source"]] += len(tokenize_words(row["text"]))
    assert tokens_after.total() == pytest.approx(tokens_before.total(), rel=0.02)
    assert entropy(tokens_after.values()) > entropy(tokens_before.values())
