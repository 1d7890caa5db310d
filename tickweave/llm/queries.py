"""Predefined queries over a data directory containing the ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lower, lpad, sha2, size

from tickweave.llm import (
    backoff,
    bpe,
    language,
    mixing,
    search,
    simhash,
    spotsigs,
    substrings,
    surrogates,
)
from tickweave.llm.batches import to_struct_array
from tickweave.llm.rows import expand_struct
from tickweave.session import configure_session
from tickweave.sources.tables import table_path

SURROGATE_KEY_SETTING = "spark.tickweave.surrogates.secret"
# Anyone with the key can verify guesses of the original values. This key is public, so use it only for demos.
_DEMO_KEY = "tickweave trial key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns from a corpus table."""
    return (
        configure_session(spark)
        .read.parquet(table_path(data_dir, table_name))
        .select(*columns)
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key configured in `SURROGATE_KEY_SETTING`, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so surrogates use a public key", SURROGATE_KEY_SETTING
        )
    return (key or _DEMO_KEY).encode()


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one third of the documents held out from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(1, 3)
    )
    model = language.fit(docs.where("NOT held_out"))
    return model.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class using spot signatures."""
    return spotsigs.find_duplicate_classes(_read_documents(spark, data_dir))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates, and list the surrogates used."""
    pseudonymized = surrogates.pseudonymize(
        _read_documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.withColumn("n_replaced", size("replacements"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token count with more balanced sources, returning one row per sample."""
    return mixing.mix(_read_documents(spark, data_dir, "source"))


def _sha256(buffers: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(ranks_path))

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = bpe.Decoder(vocabulary.value)
        for token_id_lists in batches:
            yield to_struct_array(
                n_tokens=token_id_lists.value_lengths().cast(pa.int64()),
                ids_sha256=_sha256(
                    ids.values.to_numpy().astype("<u4") for ids in token_id_lists
                ),
                decoded_sha256=_sha256(decoder.decode(token_id_lists).to_pylist()),
            )

    return expand_struct(
        _read_documents(spark, data_dir),
        compute_digests(bpe.token_ids("text", vocabulary)),
    ).drop("text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near duplicates."""
    components = simhash.find_components(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours, by quantized inner product, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        col("vec_id").alias("id"), search.quantize("embedding").alias("vector")
    )
    return search.top_k(vectors.where(col("id") % 100 == 0), vectors).withColumnRenamed(
        "id", "vec_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans removed from each document as duplicates of earlier ones, and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability and perplexity under a trigram model trained with one tenth held out."""
    return backoff.score_documents(
        _read_documents(spark, data_dir), ~_is_in_fold(0, 10)
    ).select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
