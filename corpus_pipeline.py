"""Corpus preprocessing pipeline: language filtering, near-deduplication, PII replacement, source mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves the input columns, passing extra columns through unchanged regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tickweave.llm import bpe, language, mixing, simhash, surrogates
from tickweave.llm.queries import read_corpus_table, get_surrogate_key
from tickweave.llm.rows import pack_row, unpack_row
from tickweave.scratch import materialize
from tickweave.session import configure_session

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by language confidence and fill in missing labels, using a model fit on the labelled documents.

    Drops null texts, texts with no letters and evenly mixed-language texts. If no document is labelled, drops all rows.
    """
    configure_session(spark)
    predictions_df = language.fit(docs).identify(pack_row(docs, text=col("text")))
    return unpack_row(
        predictions_df.where(col("score") >= MIN_LANGUAGE_SCORE),
        lang=coalesce("row.lang", "lang_pred"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash connected component, choosing the smallest id. Rows with a null id are always kept."""
    configure_session(spark)
    return simhash.deduplicate(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Keeps all rows, including those with null text."""
    packed_df = pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    pseudonymized_df = surrogates.pseudonymize(
        packed_df, get_surrogate_key(configure_session(spark))
    )
    return unpack_row(
        pseudonymized_df, text=col("text"), n_chars=length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to rebalance the sources, returning one row per draw. Documents with no words are dropped."""
    configure_session(spark)
    return unpack_row(
        mixing.mix(
            pack_row(docs, **{name: col(name) for name in ("doc_id", "source", "text")})
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they decode to the original text. Null text is treated as empty."""
    configure_session(spark)
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "lang", "source", "text"), bpe.read_vocabulary()
    )
    round_trip = (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
        "round_trip"
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", round_trip
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
