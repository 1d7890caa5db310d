"""Near-duplicate document detection with SimHash.

Texts are scanned once to compute their fingerprints. Fingerprints are deduplicated before the trie join in `hamming`
searches for close pairs, so a group of exact duplicates of any size contributes a single key to that join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tickweave.llm.batches import make_text_udf
from tickweave.llm.hamming import SUBTRIE_SIZE, find_spanning_edges
from tickweave.llm.rows import pack_row, unpack_row
from tickweave.llm.words import TokenizedTexts, hash_texts, offsets_to_parent_indices
from tickweave.operators.graph import connected_components
from tickweave.operators.joins import salted_join
from tickweave.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """For each text, return the bits set in more than half of its hashes. Bits are counted one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets, bit_counts = text_indices * 256, []
    for byte_column in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte_column, minlength=texts * 256).reshape(
                texts, 256
            )
            @ byte_to_bits
        )
    has_majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_indices, minlength=texts)[:, None]
    )
    return np.packbits(has_majority, axis=1, bitorder="little").view("<i8")[:, 0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_starts = tokenized.window_starts(shingle_words)
    word_counts = np.diff(tokenized.bounds)
    hashes = hash_texts(tokenized.phrases(shingle_starts, shingle_words), SEED)
    fingerprints = _majority_bits(
        hashes, offsets_to_parent_indices(tokenized.bounds)[shingle_starts], len(texts)
    )
    is_short = (word_counts > 0) & (word_counts < shingle_words)
    if is_short.any():
        fingerprints[is_short] = hash_texts(
            tokenized.joined().filter(pa.array(is_short)), SEED
        ).view(np.int64)
    return pa.array(fingerprints)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes, including duplicates.

    ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is treated as a single shingle. A text
    that is null or has no words gets fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0, which is matched like any other. Ids are not used for matching, so they may be null or duplicated; a
    component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    doc_fingerprints = docs.select(
        col("doc_id").cast("long"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "copies",
    )
    edges = materialize(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, subtrie_size
        ),
        "links",
    )
    with_roots = distinct_fingerprints.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(with_roots, component_ids, ["root"], ["fingerprint"])
    return salted_join(doc_fingerprints, labels, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component from `find_components`, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    components = find_components(docs, shingle_words, max_distance)
    canonical_ids = components.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_docs = pack_row(docs, doc_id=col("doc_id").cast("long")).join(
        canonical_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row.text").asc_nulls_last())
    )
    return unpack_row(
        canonical_docs.withColumn("place", row_number).where("place = 1")
    ).union(docs.where(col("doc_id").isNull()))
