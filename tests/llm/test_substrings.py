"""Test duplicate passage removal against a brute-force index of all word n-grams."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests.helpers import assert_rows, collect_dicts, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    fetch_sql_rows,
    tokenize_words,
)
from tickweave.llm import queries, sql
from tickweave.llm.substrings import remove_duplicate_passages


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(doc_id: int | None, text: str | None) -> list[tuple]:
        words = tokenize_words(text) if doc_id is not None else []
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids, expected = {}, []
    for doc_id, text in rows:
        for ngram in extract_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (
                doc_id,
                deduplicated_text,
                len(words),
                len(removed_positions),
                [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            )
        )
    return expected


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Return near-duplicates, a shared passage, cyclic and branching texts, edge cases, and huge, negative, null or duplicate IDs."""
    rng = random.Random(1)
    original = generate_words(rng, 400)
    passage = generate_words(rng, 60)
    texts = [
        " ".join(apply_random_edits(rng, original, num_edits))
        for num_edits in (0, 0, 1, 3, 9, 30)
    ]
    texts += [
        "\n".join(
            [
                *generate_words(rng, 20),
                *passage[rng.randrange(30) :],
                *generate_words(rng, 5),
            ]
        )
        for _ in range(25)
    ]
    texts += [
        "ho " * 50,
        "ho " * 14,
        "he ho " * 40,
        "ho he " * 9,
        " ".join(generate_words(rng, 30) * 3),
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(15)] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[3], (rows[7][0], texts[1])]
    return [
        *rows,
        (None, texts[0]),
        (None, None),
        (2**62, texts[2]),
        (-(2**62), texts[8]),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 13},
        {"window": 13, "block_bytes": 2000, "fan_out": 3},
        {"window": 5, "block_bytes": 5000, "key_bits": 12},
        {"window": 1, "key_bits": 2},
    ],
    ids=["one block", "three hops", "some hashes collide", "all hashes collide"],
)
def test_passage_removal_matches_brute_force(spark, tangled, options):
    result = remove_duplicate_passages(create_documents_df(spark, tangled), **options)
    assert_rows(values(result), brute_force_substring_dedup(tangled, options["window"]))


def test_removes_entire_long_duplicate_and_keeps_original(spark):
    text = " ".join(f"w{i}" for i in range(200_000))
    result = remove_duplicate_passages(
        create_documents_df(spark, [(2, f"new {text}"), (1, text)])
    )
    spans = [{"start": 1, "stop": 200_001}]
    assert values(result, "doc_id", "n_removed", "removed_spans") == [
        (1, 0, []),
        (2, 200_000, spans),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(None, "no id")]])
def test_removes_nothing_when_input_has_no_ngrams(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_dicts(
            remove_duplicate_passages(create_documents_df(spark, rows))
        )
    ] == [0] * len(rows)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir).drop("removed_spans")
    assert_rows(values(result), fetch_sql_rows(sql.REPEATED_PASSAGES_SQL, sample_dir))
