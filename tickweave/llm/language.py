"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of every labelled text. The model is a single matrix of log-probabilities (languages by
hash buckets) whose size is capped and independent of the corpus size. The matrix is broadcast, and batches of texts
are scored against it as sparse rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickweave.llm.batches import iter_text_slices, to_struct_array, make_text_udf
from tickweave.llm.rows import expand_struct
from tickweave.llm.words import lengths_to_offsets

UNDETERMINED = "und"
# Allows 512 languages at the default number of buckets, which is a 128 MB broadcast.
MAX_WEIGHTS = 1 << 25

# Naive Bayes is overconfident on any long text, even one that is half in another language. Scores are therefore
# scaled as if the text had at most this many characters, which never changes the predicted language.
_MIN_CONFIDENT_LENGTH = 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(
    texts: pa.Array, max_ngram_length: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the row offsets and column indices of a sparse matrix with one row per text.

    Texts are lower-cased and padded with spaces. N-grams that cross a text boundary go to the extra bucket ``2**bits``.
    """
    padded_texts = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    code_points = np.frombuffer(
        ("".join(padded_texts) + " " * max_ngram_length).encode("utf-32-le"), "<u4"
    )
    hashes = np.ones(offsets[-1], np.uint32)
    for step in range(max_ngram_length):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[step : step + len(hashes)]
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.intp)
        for offset_from_end in range(1, step + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = 1 << bits
        yield offsets[:-1], buckets


def _null_if_no_letters(text_col: str) -> Column:
    return when(col(text_col).rlike(r"\p{L}"), col(text_col))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages in ascending order, their log-priors, and their n-gram bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full ``text``, and ``score``, its tempered posterior.

        Texts that are null or contain no letters get "und" with score 0, as do all texts if the model has no
        languages. Ties go to the first language in ascending order. All rows and columns are preserved, except that
        existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        labels = [*self.languages, UNDETERMINED]
        log_priors = self.log_priors
        max_ngram_length = self.longest
        bits = self.bits
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict(texts: pa.Array) -> pa.Array:
            log_likelihoods = np.zeros((len(log_priors), len(texts)))
            for offsets, buckets in _hash_ngrams(texts, max_ngram_length, bits):
                for log_likelihood, weights in zip(
                    log_likelihoods, broadcast_weights.value
                ):
                    log_likelihood += np.add.reduceat(weights.take(buckets), offsets)
            # Average over n-gram lengths: each covers the same text, so summing would make the posterior overconfident.
            log_joint = log_likelihoods / max_ngram_length + log_priors[:, None]
            log_joint /= np.maximum(
                pc.utf8_length(texts).to_numpy() / _MIN_CONFIDENT_LENGTH, 1
            )
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            has_letters = pc.binary_length(texts).to_numpy() > 0
            predictions = pa.array(labels).take(
                np.where(has_letters, log_joint.argmax(axis=0), len(labels) - 1)
            )
            return to_struct_array(lang_pred=predictions, score=posterior * has_letters)

        return expand_struct(
            docs,
            make_text_udf(predict, "lang_pred string, score double")(
                _null_if_no_letters("text")
            ),
        )


def _count_ngram_buckets(
    labelled_docs: DataFrame, languages: list[str], max_ngram_length: int, bits: int
) -> np.ndarray:
    """Count n-grams by language and hash bucket, pre-aggregating within each partition before the shuffle."""
    shape = (len(languages), (1 << bits) + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, buckets in _hash_ngrams(texts, max_ngram_length, bits):
                        counts[languages.index(language)] += np.bincount(
                            buckets, minlength=shape[1]
                        )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = labelled_docs.mapInArrow(count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts[:, :-1]


def fit(
    docs: DataFrame, max_ngram_length: int = 4, bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all rows with a ``lang`` and a ``text`` that contains a letter. Rows are not deduplicated.

    N-grams of 1 to ``max_ngram_length`` characters are hashed into ``2**bits`` buckets. Raises `ValueError` if there
    are so many languages that the matrix would have more than `MAX_WEIGHTS` entries.
    """
    labelled_docs = docs.select(
        col("lang").cast("string"), _null_if_no_letters("text").alias("text")
    ).dropna()
    max_languages = MAX_WEIGHTS >> bits
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bits} bits"
        )
    counts = (
        _count_ngram_buckets(labelled_docs, list(doc_counts), max_ngram_length, bits)
        + smoothing
    )
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    log_priors = np.log(
        [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    )
    return LanguageModel(
        list(doc_counts),
        log_priors,
        np.pad(weights, [(0, 0), (0, 1)]),
        max_ngram_length,
        bits,
    )
