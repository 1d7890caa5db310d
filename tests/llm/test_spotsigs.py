"""Test SpotSigs signatures against reference word tuples, and duplicate classes against brute force."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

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
from tickweave.llm import queries, spotsigs
from tickweave.llm.spotsigs import SpotSigsConfig


def reference_signatures(
    text: str | None, config: SpotSigsConfig = SpotSigsConfig()
) -> set[tuple]:
    words = [
        normalized
        for word in tokenize_words(text)
        if (normalized := word.lower().strip(string.punctuation))
    ]

    def extract_chains(anchors: set[str], stopwords: set[str]) -> set[tuple]:
        chains, next_words = set(), ()
        for word in reversed(words):
            if word in anchors and next_words:
                chains.add((word, *next_words[:: config.distance]))
            if word not in stopwords:
                next_words = (word, *next_words)[
                    : config.chain_length * config.distance
                ]
        return chains

    return extract_chains(set(config.anchors), set(config.anchors)) or extract_chains(
        set(words), set()
    )


def jaccard_similarity(left: set, right: set) -> Fraction:
    intersection_size = len(left & right)
    return (
        Fraction(intersection_size, len(left) + len(right) - intersection_size)
        if left or right
        else Fraction(1)
    )


def brute_force_classes(texts: dict[int, str | None], threshold: str) -> dict[int, int]:
    signatures = {doc_id: reference_signatures(text) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    return find_connected_components(
        signatures,
        [
            (a, b)
            for a, b in combinations(signatures, 2)
            if jaccard_similarity(signatures[a], signatures[b]) >= min_similarity
        ],
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-duplicates, a chain of successive edits, texts dominated by shared boilerplate, and edge cases."""
    rng = random.Random(8)
    original = generate_words(rng, 200)
    boilerplate = generate_words(rng, 120)
    edit_chain = [generate_words(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 6))
    word_lists = [
        apply_random_edits(rng, original, num_edits) for num_edits in range(30)
    ] + edit_chain
    word_lists += [
        boilerplate + generate_words(rng, num_words) for num_words in range(0, 80, 2)
    ] + [generate_words(rng, 12, 3) for _ in range(40)]
    return [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "the the the",
        "The (cat), sat!",
        "the cat sat",
        "cat sat the",
    ]


@pytest.mark.parametrize(
    "spots", [SpotSigsConfig(), SpotSigsConfig(("the",), chain_length=3, distance=2)]
)
def test_signature_set_sizes_and_overlaps_match_reference(spark, texts, spots):
    actual = dict(
        values(
            create_documents_df(spark, enumerate(texts)).select(
                "doc_id", spots.signatures("text")
            )
        )
    )
    expected = [reference_signatures(text, spots) for text in texts]
    assert [len(actual[doc_id]) for doc_id in range(len(texts))] == list(
        map(len, expected)
    )
    assert all(
        len({*actual[a]} & {*actual[b]}) == len(expected[a] & expected[b])
        for a, b in combinations(actual, 2)
    )


def test_length_pruning_has_no_false_negatives(spark):
    pairs = [
        (list(range(a)), list(range(shift, b)))
        for a in range(41)
        for b in range(41)
        for shift in (0, 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "one array<long>, other array<long>")
    columns = {
        "jaccard": spotsigs.jaccard("one", "other"),
        "matches": spotsigs.is_near_duplicate("one", "other"),
    }
    for row in collect_dicts(pairs_df.withColumns(columns)):
        expected = jaccard_similarity(set(row["one"]), set(row["other"]))
        assert (row["jaccard"], row["matches"]) == (
            float(expected),
            expected >= Fraction(4, 5),
        )


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_duplicate_classes_match_brute_force(spark, texts, threshold):
    texts_by_id = dict(zip(random.Random(9).sample(range(999), len(texts)), texts))
    result = spotsigs.find_duplicate_classes(
        create_documents_df(spark, texts_by_id.items()), float(threshold)
    )
    assert dict(values(result)) == brute_force_classes(texts_by_id, threshold)


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    rows = [
        (1, long_text),
        (2, long_text + " the end"),
        (3, "the cat"),
        (3, "the cat"),
        (4, "the cat"),
        (None, "the cat"),
    ]
    assert values(
        spotsigs.find_duplicate_classes(create_documents_df(spark, rows))
    ) == [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (None, None)]
    assert (
        collect_dicts(spotsigs.find_duplicate_classes(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_classes(
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}, "0.8"
    )
    assert dict(values(queries.spot_signature_classes(spark, sample_dir))) == expected
