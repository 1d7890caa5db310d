"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows, get_physical_plan, collect_dicts, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    fetch_sql_rows,
    tokenize_words,
)
from tickweave.llm import backoff, queries, sql

START, END = "<start> ", "<end> "


class ReferenceBackoffModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (START, *tokenize_words(text, lower=True), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        total = self.totals[ngram[:-1]]
        n_followers = self.followers[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (total + 0.1 * (n_followers + 1))
        lower_order_prob = self.probability(ngram[1:])
        discount = backoff.DISCOUNT
        return (
            (
                max(self.counts[ngram] - discount, 0)
                + discount * n_followers * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        n_in_vocab = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return (
            len(ngrams),
            n_in_vocab,
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            self.totals[()],
        )


@pytest.mark.parametrize(
    "options",
    [
        {"order": 1},
        {"order": 2, "block_bytes": 3000, "fan_out": 4},
        {"order": 3, "block_bytes": 3000},
        {"order": 5},
    ],
    ids=["unigrams", "bigrams in two hops", "trigrams", "five-grams"],
)
def test_scores_match_reference_model(spark, options):
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, length, 40))
        for length in (1, 2, 3, 126, 127, 128, 129, 3000, *[40] * 50)
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "THE the " * 200, texts[9]]
        ),
        (1, texts[1]),
        (None, texts[10]),
    ]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = ReferenceBackoffModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train],
        options["order"],
    )
    scores_df = backoff.score_documents(
        create_documents_df(spark, rows), col("doc_id") % 3 != 0, **options
    )
    assert_rows(
        values(scores_df),
        [
            (doc_id, is_train, *model.scores(text))
            for (doc_id, text), is_train in zip(rows, train_mask)
        ],
    )


@pytest.mark.parametrize("order", [1, 3])
def test_arc_table_has_unique_arcs_with_reference_weights(spark, order):
    rng = random.Random(4)
    texts = [
        *(" ".join(generate_words(rng, 40, 20)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    model = ReferenceBackoffModel(texts, order)
    expected = []
    for ngram, count in model.counts.items():
        *context, token = (
            backoff.BOUNDARY_TOKEN if word in (START, END) else word for word in ngram
        )
        state = (START,) if ngram == (END,) else ngram
        backoff_weight = (
            backoff.DISCOUNT * model.followers[state] / max(model.totals[state], 1)
        )
        log_weights = math.log10(model.probability(ngram)), (
            math.log10(backoff_weight) if backoff_weight else None
        )
        expected.append((" ".join(context), token, count, *log_weights))
    assert_rows(
        values(
            backoff.build_arc_table(
                create_documents_df(spark, enumerate(texts)), order, block_bytes=2000
            )
        ),
        expected,
    )
    assert values(backoff.build_arc_table(create_documents_df(spark, []), order)) == []


@pytest.mark.parametrize("adaptive", [None, "true", "false"])
def test_scoring_shuffles_only_counts_and_preserves_session_config(spark, adaptive):
    session = spark.newSession()
    if adaptive:
        session.conf.set("spark.sql.adaptive.enabled", adaptive)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "x y z"),
        (None, "x y z"),
        (None, None),
    ]
    scores_df = backoff.score_documents(
        create_documents_df(session, rows), lit(True), block_bytes=200
    )
    (shuffled_columns,) = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", get_physical_plan(scores_df), re.MULTILINE
    )
    assert "parcel" in shuffled_columns and "text" not in shuffled_columns
    assert session.conf.get("spark.sql.adaptive.enabled", None) == adaptive
    model = ReferenceBackoffModel([text for _, text in rows], backoff.ORDER)
    assert_rows(
        values(scores_df),
        [(doc_id, True, *model.scores(text)) for doc_id, text in rows],
    )


def test_statically_empty_input_returns_no_scores(spark):
    assert (
        values(
            backoff.score_documents(
                create_documents_df(spark, [(1, "a b")]).limit(0), lit(True)
            )
        )
        == []
    )


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceBackoffModel(["a b c a b d", "b c", ""], 3)
    for context in [(START,), (START, "a"), ("a", "b"), ("d", "b"), ("c", "unseen")]:
        assert sum(
            model.probability((*context, token)) for token in [*"abcd", END, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_log_probabilities_are_zero_without_training_data(spark, rows):
    assert (
        values(backoff.score_documents(create_documents_df(spark, rows), lit(False)))
        == [(1, False, 3, 0, 0.0, 0.0, 0)][: len(rows)]
    )


def test_query_matches_sql_unigram_baseline_and_outperforms_it_on_held_out_docs(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_rows(
        values(scores_df.drop("score", "perplexity")),
        fetch_sql_rows(sql.UNIGRAM_SCORES_SQL, sample_dir),
    )
    held_out = collect_dicts(scores_df.where("held_out"))
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
