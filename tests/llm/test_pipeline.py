"""End-to-end tests for each corpus pipeline stage on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import collect_dicts, values
from tests.llm.corpora import create_documents_df, read_sample_rows
from tickweave.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The texts and the email address are synthetic.
EDGE_CASE_DOCS = [
    (1, "the weather is fine, write to jo@example.org", "en", "a", None),
    (1, "the weather is fine, write to jo@example.org", "en", "a", None),
    (2, "The Weather is fine, write to jo@example.org", "en", "b", 44),
    (3, "das wetter ist schön und nicht schlecht", "de", None, 0),
    (None, "schön ist das wetter nicht und schlecht", None, "b", 1),
    (5, None, "en", "a", 9),
    (6, "", "en", "a", 0),
    (7, "1234 !!", None, None, None),
]


def run_stages(spark, docs) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        results.append(docs)
    return results


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCS, SCHEMA)
    *stage_dfs, tokens_df = run_stages(spark, docs)
    language_df, deduplicated_df, redacted_df, mixed_df = stage_dfs
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert values(language_df, "doc_id", "lang") == [
        (1, "en"),
        (1, "en"),
        (2, "en"),
        (3, "de"),
        (None, "de"),
    ]
    assert values(deduplicated_df, "doc_id") == [(1,), (3,), (None,)]
    assert all(
        "jo@example" not in text and length == len(text)
        for text, length in values(redacted_df, "text", "n_chars")
    )
    assert set(values(mixed_df, "score", "row")) == {("extra score", "extra row")}
    assert values(tokens_df, "doc_id", "round_trip") == [
        (1, True),
        (3, True),
        (None, True),
    ]


def test_empty_input_returns_empty_output(spark):
    assert all(
        df.isEmpty() for df in run_stages(spark, create_documents_df(spark, [], SCHEMA))
    )


def test_sample_corpus_is_deduplicated_and_tokenized(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    rows = collect_dicts(corpus_pipeline.run(spark, sample_dir).drop("token_ids"))
    retained_ids = {row["doc_id"] for row in rows}
    assert all(row["round_trip"] and row["n_tokens"] > 0 for row in rows)
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
    assert len(rows) == pytest.approx(len(set(texts.values())), rel=0.1)
