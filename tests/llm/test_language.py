"""Tests for language identification: held-out accuracy and parity with naive Bayes without feature hashing."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from tests.helpers import collect_dicts, values
from tests.llm.corpora import create_documents_df, read_sample_rows
from tickweave.llm import language, queries

SCHEMA = "doc_id long, text string, lang string"
# Synthetic training sentences.
LABELLED_DOCS = [
    (1, "The weather is fine", "en"),
    (2, "With the other", "en"),
    (3, "Das Wetter ist schön", "de"),
]


def extract_ngrams(text: str) -> list[str]:
    padded = f" {text.lower()} "
    return [
        padded[start : start + length]
        for length in range(1, 5)
        for start in range(len(padded) - length + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_posterior_matches_unhashed_naive_bayes(spark):
    bits, joint_scores = 20, {}
    for lang in ("de", "en"):
        texts = [text for _, text, label in LABELLED_DOCS if label == lang]
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        log_likelihood = sum(
            math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**bits))
            for ngram in extract_ngrams("WET")
        )
        joint_scores[lang] = math.exp(log_likelihood / 4) * len(texts)
    model = language.fit(create_documents_df(spark, LABELLED_DOCS, SCHEMA), bits=bits)
    [(lang, score)] = values(
        model.identify(create_documents_df(spark, [(1, "WET")])), "lang_pred", "score"
    )
    assert (lang, score) == (
        max(joint_scores, key=joint_scores.get),
        pytest.approx(max(joint_scores.values()) / sum(joint_scores.values()), 1e-4),
    )


def test_handles_edge_case_rows(spark):
    edge_case_rows = [
        (4, None, "xx"),
        (5, "", "xx"),
        (6, "12 !?", "xx"),
        (7, "schön " * 300_000, None),
        (None, "the", None),
    ]
    docs = create_documents_df(
        spark, [*LABELLED_DOCS, LABELLED_DOCS[0], *edge_case_rows], SCHEMA
    )
    model = language.fit(docs)
    predictions_df = model.identify(docs)
    assert model.languages == ["de", "en"]
    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    rows = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in rows] == [
        "en",
        "en",
        "en",
        "de",
        "und",
        "und",
        "und",
        "de",
        "en",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in rows
    )


def test_long_bilingual_text_scores_lower_than_monolingual_text(spark):
    model = language.fit(
        create_documents_df(
            spark, [(1, "aaa " * 50, "a"), (2, "bbb " * 50, "b")], SCHEMA
        )
    )
    docs = create_documents_df(
        spark, [(1, "aaa " * 1000), (2, "bbb " * 495 + "aaa " * 505)]
    )
    (_, *monolingual), (_, *bilingual) = values(
        model.identify(docs), "doc_id", "lang_pred", "score"
    )
    assert monolingual == ["a", pytest.approx(1)]
    assert bilingual == ["a", pytest.approx(0.65, abs=0.1)]


def test_breaks_ties_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    assert (
        values(language.fit(docs).identify(docs), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    model = language.fit(create_documents_df(spark, [], SCHEMA))
    assert values(
        model.identify(create_documents_df(spark, [(1, "text")])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        language.fit(create_documents_df(spark, LABELLED_DOCS, SCHEMA), bits=25)
