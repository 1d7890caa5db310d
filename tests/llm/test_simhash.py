"""Test SimHash and the trie join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import collect_dicts, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_sample_rows,
    find_connected_components,
    tokenize_words,
)
from tickweave.llm import hamming, queries, simhash


def plain_fingerprint(text: str | None) -> int:
    words = tokenize_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def generate_clustered_keys(seed: int) -> list[int]:
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        keys.append(rng.choice(keys[:3] + keys[-30:]) ^ flip_mask)
    return sorted(set(keys))


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_once(budget):
    keys = generate_clustered_keys(budget)
    key_array = np.array(keys, np.uint64)
    pairs = sorted(
        map(
            tuple,
            np.hstack(
                list(hamming.find_close_pairs(key_array, key_array, 0, budget))
            ).T.tolist(),
        )
    )
    assert pairs == [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize("subtrie_size", [hamming.SUBTRIE_SIZE, 40])
def test_connected_components_are_independent_of_subtrie_size(spark, subtrie_size):
    keys = {key - (key >> 63 << 64): key for key in generate_clustered_keys(7)}
    fingerprints_df = spark.createDataFrame(
        [(signed_key,) for signed_key in keys], "fingerprint long"
    )
    assert find_connected_components(
        keys, values(hamming.find_spanning_edges(fingerprints_df, 2, subtrie_size))
    ) == brute_force_components(keys)


def test_components_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(4)
    original = generate_words(rng, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ÄB c d",
        "äb c d",
        "a b c d",
        "ho " * 100_000,
    ]
    texts += [
        " ".join(apply_random_edits(rng, original, num_edits % 12))
        for num_edits in range(40)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    actual = values(
        simhash.find_components(create_documents_df(spark, enumerate(texts)))
    )
    assert {
        doc_id: fingerprint % 2**64 for doc_id, fingerprint, _ in actual
    } == fingerprints
    assert {
        doc_id: component for doc_id, _, component in actual
    } == brute_force_components(fingerprints)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (3, "z"),
        (4, "z"),
        (8, None),
        (9, ""),
    ]
    docs = create_documents_df(spark, [*rows, (None, "a b c"), (7, "own")])
    deduplicated_df = simhash.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (3, "A  B C"),
        (7, "own"),
        (8, None),
        (None, "a b c"),
    ]


def test_empty_input_returns_empty_output(spark):
    assert collect_dicts(simhash.deduplicate(create_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert values(queries.simhash_components(spark, sample_dir)) == sorted(expected)
