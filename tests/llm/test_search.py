"""Test pruned top-k vector search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, collect_dicts, values
from tests.llm.corpora import fetch_sql_rows
from tickweave.llm import queries, search, sql

SCHEMA = "id long, vector array<long>, score string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)


def brute_force_top_k(
    vectors: dict[int, list[int]], k: int, metric: str
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            a * b if metric == search.INNER_PRODUCT else -((a - b) ** 2)
            for a, b in pairs
        )

    expected = []
    for query_id in (id_ for id_ in vectors if id_ % 10 == 0):
        ranked = sorted(
            (-score(vectors[query_id], vector), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        )
        expected += [
            (query_id, rank, id_, -cost)
            for rank, (cost, id_) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("metric", [search.INNER_PRODUCT, search.EUCLIDEAN])
@pytest.mark.parametrize("magnitude", [2, 10**8], ids=["many ties", "beyond doubles"])
def test_top_k_matches_brute_force_across_blocks(spark, metric, magnitude):
    rng = random.Random(5)
    lengths = [0, 3, *[20] * 30]
    vectors = {
        id_: [rng.randint(-magnitude, magnitude) for _ in range(rng.choice(lengths))]
        for id_ in range(-50, 350)
    }
    vectors |= {id_: vectors[1] for id_ in range(0, 350, 3)} | {20: [0] * 20}
    df = table(spark, vectors.items())
    result = search.top_k(df.where("id % 10 = 0"), df, 7, metric, block_components=2000)
    assert values(result) == brute_force_top_k(vectors, 7, metric)


def test_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(6)
    scored_counts = []
    original_exact = search._BlockSearch.exact
    matrix = rng.integers(-999, 999, (50, 64))[np.arange(20_000) % 50] + rng.integers(
        -50, 50, (20_000, 64)
    )
    vectors = pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
    monkeypatch.setattr(
        search._BlockSearch,
        "exact",
        lambda tile, a, b: scored_counts.append(len(a)) or original_exact(tile, a, b),
    )
    search._search_tile(vectors[:20], vectors, 10, search.INNER_PRODUCT, True)
    assert sum(scored_counts) < 0.1 * 20 * len(vectors)


@pytest.mark.parametrize(
    "gather_cost", [0, 16, 10**9], ids=["by pairs", "mixed", "by matrices"]
)
def test_batched_query_results_are_independent_of_bound_strategy(
    monkeypatch, gather_cost
):
    rng = np.random.default_rng(7)
    matrix = rng.integers(-999, 999, (40, 32))[np.arange(3000) % 40] + rng.integers(
        -9, 9, (3000, 32)
    )
    vectors = pa.table({"id": np.arange(len(matrix)), "vector": matrix.tolist()})
    monkeypatch.setattr(search, "_GATHER_COST", gather_cost)
    monkeypatch.setattr(search, "_BATCH_COMPONENTS", 32 * 30)
    result = search._search_tile(vectors[:100], vectors, 5, search.INNER_PRODUCT, False)
    expected = np.argsort(-matrix[:100] @ matrix.T, axis=1, kind="stable")[:, :5]
    assert result["id"].to_pylist() == expected.ravel().tolist()


def test_top_k_handles_nulls_duplicates_overflow_and_empty_input(spark):
    df = table(
        spark,
        [
            (0, [2]),
            (1, [5]),
            (1, [3]),
            (1, [3]),
            (2, None),
            (3, [None]),
            (None, [9]),
            (4, [2**62 + 1]),
        ],
    )
    assert values(search.top_k(df.where("id IN (0, 2)"), df)) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 6),
    ]
    assert (
        collect_dicts(search.top_k(df, table(spark, [])))
        == collect_dicts(search.top_k(table(spark, []), df))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0009], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    result = collect_dicts(df.select(search.quantize("vector").alias("vector")))
    assert [row["vector"] for row in result] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows(
        values(queries.nearest_embeddings(spark, sample_dir)),
        fetch_sql_rows(sql.NEAREST_EMBEDDINGS_SQL, sample_dir),
    )
