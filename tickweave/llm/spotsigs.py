"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a stop word, the *anchor*, plus a chain of the content words that follow it. Anchors are frequent in
prose and rare in menus and tables, so the signature set captures a document's content rather than its boilerplate.
Sets are compared by Jaccard similarity. It is bounded by the ratio of the set lengths, so sets are partitioned by
length, and only those in the same or adjacent partitions are intersected.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickweave.llm.batches import make_text_udf
from tickweave.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hashes,
    hash_texts,
    offsets_to_parent_indices,
)
from tickweave.operators.graph import connected_components
from tickweave.operators.joins import salted_join
from tickweave.scratch import materialize

THRESHOLD = 0.8

# Articles, forms of "to be" and the most common function words in English, German, French and Spanish.
ANCHORS = (
    *"a an the is are was be of and to that this it".split(),
    *"der die das den dem des ein eine ist und von zu".split(),
    *"le la les un une du de est et que".split(),
    *"el los las una del es y".split(),
)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Relax the pruning bounds so that floating-point rounding never drops a pair that is exactly at the threshold.
_THRESHOLD_TOLERANCE = 1e-9
_POSTING_LIST_KEY = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: each anchor starts a chain of ``chain_length`` content words with stride ``distance``."""

    anchors: tuple[str, ...] = ANCHORS
    chain_length: int = 2
    distance: int = 1

    def _chains(
        self,
        hashes: np.ndarray,
        text_indices: np.ndarray,
        is_anchor: np.ndarray,
        is_content: np.ndarray,
    ) -> pa.Table:
        """Compute a signature for each anchor followed by a content word, truncating chains at the end of the text."""
        next_content = np.cumsum(is_content)[is_anchor]
        anchor_texts = text_indices[is_anchor]
        chains = hashes[is_anchor]
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_texts = np.append(text_indices[is_content], -1)
        for step in range(self.chain_length):
            indices = np.minimum(
                next_content + step * self.distance, len(content_texts) - 1
            )
            chains = extend_hashes(
                chains,
                content_hashes[indices] * (content_texts[indices] == anchor_texts),
            )
        has_content = content_texts[next_content] == anchor_texts
        return pa.table(
            {
                "text": anchor_texts[has_content],
                "signature": chains[has_content].view(np.int64),
            }
        )

    def _signature_sets(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        trimmed = pc.utf8_trim(words.flat, _PUNCTUATION)
        words = TokenizedTexts(trimmed, words.bounds).where(
            pc.binary_length(trimmed).to_numpy() > 0
        )
        (word_ids, vocab_hashes), text_indices = (
            words.numbered(),
            offsets_to_parent_indices(words.bounds),
        )
        hashes = vocab_hashes[word_ids]
        is_anchor = np.isin(
            vocab_hashes, hash_texts(pa.array(self.anchors, pa.string()))
        )[word_ids]
        chains = self._chains(hashes, text_indices, is_anchor, ~is_anchor)
        needs_fallback = (
            np.bincount(chains["text"].to_numpy(), minlength=len(texts)) == 0
        )[text_indices]
        chains = pa.concat_tables(
            [chains, self._chains(hashes, text_indices, needs_fallback, needs_fallback)]
        )
        columns = chains.column_names
        sets = (
            chains.group_by(columns, use_threads=False)
            .aggregate([])
            .sort_by([(c, "ascending") for c in columns])
        )
        sizes = np.bincount(sets["text"].to_numpy(), minlength=len(texts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), sets["signature"].to_numpy()
        )

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation around words.

        If a text yields no signatures, fall back to treating every word as both anchor and content. The set is empty
        only for a null text or one without words.
        """
        return make_text_udf(self._signature_sets, "array<long>")(text)


def signatures_to_hex(signatures: Column | str) -> Column:
    """Encode a signature set as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(
            transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
        )
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Bucket set lengths geometrically, so that sets meeting ``threshold`` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(length, lit(1))) / (0.001 - math.log(threshold)))


def is_near_duplicate(
    left: Column | str, right: Column | str, threshold: float = THRESHOLD
) -> Column:
    """Check that Jaccard similarity is at least ``threshold``. A length filter skips most set intersections."""
    min_length = least(size(left), size(right))
    max_length = greatest(size(left), size(right))
    is_adjacent = (
        length_partition(max_length, threshold)
        - length_partition(min_length, threshold)
        <= 1
    )
    min_similarity = threshold - _THRESHOLD_TOLERANCE
    return when(
        is_adjacent & (min_length >= min_similarity * max_length),
        jaccard(left, right) >= min_similarity,
    ).otherwise(False)


def _build_inverted_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length partition, using prefix filtering.

    Only a set's rarest signatures are indexed, since any match must share at least one of them. ``reach`` counts a
    signature and the more frequent ones in its set: an upper bound on the overlap of two sets if this is their rarest
    common signature. Each set is indexed in its own partition and the next.
    """
    entries_df = sets_df.select(
        "id",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    shared_signatures_df = entries_df.groupBy("signature").count().where("count > 1")
    max_overlap = row_number().over(
        Window.partitionBy("id", "length").orderBy(desc("count"), "signature")
    )
    partition = length_partition(col("length"), threshold)
    return (
        salted_join(entries_df, shared_signatures_df, ["signature"], ["id"])
        .withColumn("reach", max_overlap)
        .where(col("reach") >= (threshold - _THRESHOLD_TOLERANCE) * col("length"))
        .select(
            "id",
            "length",
            "reach",
            "signature",
            explode(array(partition, partition + 1)).alias("partition"),
        )
    )


def _pair_with_leaders(postings_df: DataFrame) -> DataFrame:
    """Pair each set with the leader of every posting list it is in, which connects most of a duplicate cluster.

    The leader is the set with the fewest signatures rarer than the list's own. Among edited copies that is the
    original, which most of them match.
    """
    num_rarer = (col("length") - col("reach")).alias("rarer")
    leaders_df = postings_df.groupBy(*_POSTING_LIST_KEY).agg(
        F.min(struct(num_rarer, "length", "id"))["id"].alias("other")
    )
    return salted_join(postings_df, leaders_df, _POSTING_LIST_KEY, ["id"]).select(
        "id", "other"
    )


def _find_cross_class_candidates(
    postings_df: DataFrame, components_df: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs in each posting list that could merge two classes, pruning at the class level first."""
    members_df = postings_df.join(
        components_df.toDF("id", "root"), "id", "left"
    ).withColumn("root", coalesce("root", "id"))
    class_bounds_df = members_df.groupBy(*_POSTING_LIST_KEY, "root").agg(
        F.min("length").alias("length"), F.max("reach").alias("reach")
    )
    min_overlap_ratio = threshold / (1 + threshold) - _THRESHOLD_TOLERANCE
    can_match = least("reach", "rival_reach") >= min_overlap_ratio * (
        col("length") + col("rival_length")
    )
    candidate_cols = [*_POSTING_LIST_KEY, "rival", "rival_length", "rival_reach"]
    shorter_classes_df = class_bounds_df.where(
        col("reach") >= 2 * min_overlap_ratio * col("length")
    ).toDF(*candidate_cols)
    class_pairs_df = (
        salted_join(class_bounds_df, shorter_classes_df, _POSTING_LIST_KEY, ["root"])
        .where((struct("rival_length", "rival") < struct("length", "root")) & can_match)
        .select("root", *candidate_cols)
    )
    probes_df = salted_join(
        members_df,
        materialize(class_pairs_df, "rival-classes"),
        [*_POSTING_LIST_KEY, "root"],
        ["id"],
    )
    probes_df = probes_df.where(can_match).drop("rival_length", "rival_reach")
    candidates_df = members_df.select(
        *_POSTING_LIST_KEY, "root", "length", "reach", "id"
    ).toDF(*candidate_cols, "other")
    return (
        salted_join(candidates_df, probes_df, [*_POSTING_LIST_KEY, "rival"], ["other"])
        .where(can_match)
        .select("id", "other")
    )


def _verify_candidates(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    pairs_df = materialize(pairs_df.where("id != other").distinct(), "candidate-pairs")
    joined_df = salted_join(
        pairs_df, sets_df.toDF("other", "others"), ["other"], ["id"]
    )
    joined_df = salted_join(joined_df, sets_df, ["id"], ["other"])
    return materialize(
        joined_df.where(is_near_duplicate("signatures", "others", threshold)).select(
            "id", "other"
        ),
        "matches",
    )


def find_duplicate_classes(
    docs_df: DataFrame,
    threshold: float = THRESHOLD,
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its `is_near_duplicate` connected component.

    Null texts and texts without words form one class. Rows that share an id are treated as one document with the
    union of their signatures. A row with a null id gets a null class. Other columns are ignored.
    """
    signatures_df = docs_df.select(
        col("doc_id").cast("long"), config.signatures("text").alias("signatures")
    )
    merged_signatures = array_sort(
        array_distinct(flatten(collect_set("signatures")))
    ).alias("signatures")
    digest = struct(xxhash64("signatures"), xxhash64(size("signatures"), "signatures"))
    doc_sets_df = (
        signatures_df.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(merged_signatures)
    )
    hashed_df = materialize(doc_sets_df.withColumn("digest", digest), "sets")
    deduped_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("id"), first("signatures").alias("signatures")
    )
    deduped_df = materialize(deduped_df, "distinct-sets")
    sets_df = deduped_df.drop("digest")
    postings_df = materialize(_build_inverted_index(sets_df, threshold), "postings")
    components_df = connected_components(
        _verify_candidates(_pair_with_leaders(postings_df), sets_df, threshold)
    )
    components_df = connected_components(
        components_df.union(
            _verify_candidates(
                _find_cross_class_candidates(postings_df, components_df, threshold),
                sets_df,
                threshold,
            )
        )
    )
    class_id = coalesce("root", "id").alias("class_id")
    labels_df = deduped_df.join(components_df.toDF("id", "root"), "id", "left").select(
        "digest", class_id
    )
    labelled_df = salted_join(
        hashed_df.drop("signatures"), labels_df, ["digest"], ["doc_id"]
    ).drop("digest")
    return signatures_df.select("doc_id").join(labelled_df, "doc_id", "left")
