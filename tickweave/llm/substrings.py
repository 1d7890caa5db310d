"""Deduplicate passages across documents by compacting the corpus's de Bruijn graph.

1. **Edges.** Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
   walk. Each block looks up the *origin* of its edges: the document and position of the first occurrence. Any other
   occurrence is a repeated edge.
2. **Compaction.** A node is a *junction* if some walk enters or leaves a path of repeated edges there. The path
   between two adjacent junctions does not branch. Spark joins turn these paths into unitigs, and the walks into
   visits of whole unitigs, so a passage takes one row per occurrence regardless of its length.
3. **Verification.** Edges are matched by short hashes, which can collide. The words of every visit are therefore
   compared with those at the unitig's origin using a 128-bit digest. If a unitig's digests differ, its windows are
   rematched on their exact words, so edge hash collisions cause neither false positives nor false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from tickweave.llm.batches import to_struct_array
from tickweave.llm.blocks import BLOCK_BYTES, FAN_OUT, DocumentBlocks, read_responses
from tickweave.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hashes,
    offsets_to_parent_indices,
)
from tickweave.operators.joins import salted_join
from tickweave.scratch import materialize

WINDOW_WORDS = 13

# Bin size, in origin positions, for the range join of walks and unitigs. Binning bounds the number of pairs tested.
_MAX_SEGMENT_LENGTH = 128
_UNITIG_KEYS = ["origin_id", "origin_start"]
_WALK_SCHEMA = "doc_id long, start long, origin_id long, origin_start long, edges long"


class _FirstOccurrenceReducer:
    """Find the minimum (document, position) per key. Responses are XORed with the request, so most are zero."""

    def merge(
        self, values: np.ndarray, key_indices: np.ndarray, num_keys: int
    ) -> np.ndarray:
        minimums = np.full((2, num_keys), np.iinfo(np.int64).max)
        np.minimum.at(minimums[0], key_indices, values[0])
        in_first_doc = values[0] == minimums[0][key_indices]
        np.minimum.at(minimums[1], key_indices[in_first_doc], values[1][in_first_doc])
        return minimums

    def settle(self, merged: np.ndarray) -> np.ndarray:
        return np.zeros_like(merged)

    def spread(
        self, values: np.ndarray, key_indices: np.ndarray, answers: np.ndarray
    ) -> np.ndarray:
        return (self.merge(values, key_indices, answers.shape[1]) ^ answers).take(
            key_indices, axis=1
        ) ^ values


class _TokenizedBlock:
    """A block's words, with conversions between block positions and (document, position) coordinates."""

    def __init__(self, block: pa.RecordBatch) -> None:
        self.words = TokenizedTexts.of(block["text"])
        self._ids = block["doc_id"].drop_null().to_numpy()

    def places(self, rows: pa.Table) -> np.ndarray:
        return (
            self.words.bounds[np.searchsorted(self._ids, rows["doc_id"].to_numpy())]
            + rows["start"].to_numpy()
        )

    def coordinates(self, positions: np.ndarray) -> np.ndarray:
        row_indices = offsets_to_parent_indices(self.words.bounds)[positions]
        doc_offsets = self.words.bounds[np.searchsorted(self._ids, self._ids)]
        return np.stack([self._ids[row_indices], positions - doc_offsets[row_indices]])

    def edges(
        self, window: int, key_bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct edge keys, plus the key index and coordinates of each occurrence."""
        starts = self.words.window_starts(window)
        starts = starts[starts < self.words.bounds[len(self._ids)]]
        hashes, ngram_length = self.words.hashes(), 1
        while ngram_length < window:
            step = min(ngram_length, window - ngram_length)
            hashes = extend_hashes(hashes[:-step], hashes[step:])
            ngram_length = ngram_length + step
        keys, key_indices = np.unique(
            hashes[starts] >> np.uint64(64 - key_bits), return_inverse=True
        )
        return keys, key_indices, self.coordinates(starts)


def _find_first_occurrences(
    block: pa.RecordBatch, _: None, window: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices, coordinates = _TokenizedBlock(block).edges(window, key_bits)
    return keys, _FirstOccurrenceReducer().merge(coordinates, key_indices, len(keys))


def _find_walks(
    block: pa.RecordBatch, answers: pa.Table, window: int, key_bits: int
) -> pa.Table:
    """Find maximal runs of repeated edges that are consecutive both in the document and at their origin."""
    _, key_indices, coordinates = _TokenizedBlock(block).edges(window, key_bits)
    origin_xor = _FirstOccurrenceReducer().spread(
        coordinates, key_indices, read_responses(answers, 2)
    )
    repeated_edges = np.vstack([coordinates, coordinates ^ origin_xor]).compress(
        origin_xor.any(axis=0), axis=1
    )
    is_walk_start = np.ones(repeated_edges.shape[1], bool)
    is_walk_start[1:] = (np.diff(repeated_edges) != [[0], [1], [0], [1]]).any(axis=0)
    edge_counts = np.diff(np.flatnonzero(is_walk_start), append=len(is_walk_start))
    return pa.table(
        [*repeated_edges.compress(is_walk_start, axis=1), edge_counts],
        ["doc_id", "start", *_UNITIG_KEYS, "edges"],
    )


def _build_unitigs(walks_df: DataFrame) -> DataFrame:
    """Build the non-branching paths between consecutive junctions of an origin that at least one walk covers."""
    endpoints = array(
        struct("origin_start", lit(1).alias("entering")),
        struct(
            (col("origin_start") + col("edges")).alias("origin_start"),
            lit(-1).alias("entering"),
        ),
    )
    junctions_df = (
        walks_df.select("origin_id", inline(endpoints))
        .groupBy(*_UNITIG_KEYS)
        .agg(F.sum("entering").alias("entering"))
    )
    origin_window = Window.partitionBy("origin_id").orderBy("origin_start")
    edge_count = lead("origin_start").over(origin_window) - col("origin_start")
    paths_df = junctions_df.select(
        *_UNITIG_KEYS,
        edge_count.alias("edges"),
        F.sum("entering").over(origin_window).alias("walks"),
    )
    return paths_df.where("walks > 0").drop("walks")


def _find_unitig_visits(walks_df: DataFrame) -> DataFrame:
    """Return every occurrence of each unitig, including the one at its origin, using the walk schema."""
    unitigs_df = _build_unitigs(walks_df)
    first_edge = col("origin_start")
    last_edge = col("origin_start") + col("edges") - 1
    bins = explode(
        sequence(
            floor(first_edge / _MAX_SEGMENT_LENGTH),
            floor(last_edge / _MAX_SEGMENT_LENGTH),
        )
    ).alias("stretch")
    binned_walks_df = walks_df.select(
        "doc_id",
        "start",
        "origin_id",
        first_edge.alias("first"),
        last_edge.alias("last"),
        bins,
    )
    binned_unitigs_df = unitigs_df.withColumn(
        "stretch", floor(first_edge / _MAX_SEGMENT_LENGTH)
    )
    joined_df = salted_join(
        binned_walks_df, binned_unitigs_df, ["origin_id", "stretch"], ["doc_id"]
    )
    start = col("start") + col("origin_start") - col("first")
    return (
        joined_df.where(col("origin_start").between(col("first"), col("last")))
        .select("doc_id", start.alias("start"), *_UNITIG_KEYS, "edges")
        .union(unitigs_df.select(*_UNITIG_KEYS, *_UNITIG_KEYS, "edges"))
    )


def _compute_unitig_digests(
    block: pa.RecordBatch, visits: pa.Table, window: int
) -> pa.Table:
    """Hash the words of each visit in a block and return the distinct digests per unitig."""
    tokenized = _TokenizedBlock(block)
    text_buffer = (
        TokenizedTexts(tokenized.words.flat, tokenized.words.bounds[[0, -1]])
        .joined()[0]
        .as_buffer()
    )
    byte_offsets = lengths_to_offsets(
        pc.binary_length(tokenized.words.flat).to_numpy() + 1
    )
    starts = tokenized.places(visits)
    stops = starts + visits["edges"].to_numpy() + window - 1
    spans = map(
        slice, byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist()
    )
    digests = b"".join(
        map(xxhash.xxh3_128_digest, map(memoryview(text_buffer).__getitem__, spans))
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    digest_table = pa.table(
        [*visits.select(_UNITIG_KEYS).columns, pa.array(high), pa.array(low)],
        [*_UNITIG_KEYS, "high", "low"],
    )
    return digest_table.group_by(
        digest_table.column_names, use_threads=False
    ).aggregate([])


def _extract_window_phrases(
    block: pa.RecordBatch, visits: pa.Table, window: int
) -> pa.Table:
    tokenized = _TokenizedBlock(block)
    offsets = lengths_to_offsets(visits["edges"].to_numpy())
    positions = (tokenized.places(visits) - offsets[:-1])[
        offsets_to_parent_indices(offsets)
    ] + np.arange(offsets[-1])
    return pa.table(
        [*tokenized.coordinates(positions), tokenized.words.phrases(positions, window)],
        ["doc_id", "start", "phrase"],
    )


def _verify_repeats(
    blocks: DocumentBlocks, visits: DataFrame, window: int
) -> DataFrame:
    """Return the runs of ``edges`` windows, from ``start`` in ``doc_id``, verified to occur in an earlier document."""
    schema = "origin_id long, origin_start long, high long, low long"
    digests_df = blocks.apply(
        partial(_compute_unitig_digests, window=window),
        schema,
        blocks.addressed(visits),
    )
    digests_differ = (F.min("high") != F.max("high")) | (F.min("low") != F.max("low"))
    collisions_df = materialize(
        digests_df.groupBy(*_UNITIG_KEYS)
        .agg(digests_differ.alias("differ"))
        .where("differ"),
        "disputed",
    )
    later_visits_df = visits.where(col("doc_id") > col("origin_id"))
    if collisions_df.isEmpty():
        return later_visits_df.drop(*_UNITIG_KEYS)
    colliding_visits_df = blocks.addressed(
        salted_join(visits, collisions_df, _UNITIG_KEYS, ["doc_id"])
    )
    phrases_df = blocks.apply(
        partial(_extract_window_phrases, window=window),
        "doc_id long, start long, phrase string",
        colliding_visits_df,
    )
    phrases_df = materialize(phrases_df, "windows")
    origins_df = phrases_df.groupBy("phrase").agg(F.min("doc_id").alias("origin_id"))
    rematched_df = salted_join(phrases_df, origins_df, ["phrase"], ["doc_id"]).where(
        col("doc_id") > col("origin_id")
    )
    verified_df = salted_join(
        later_visits_df, collisions_df, _UNITIG_KEYS, ["doc_id"], "left"
    ).where(col("differ").isNull())
    return verified_df.select("doc_id", "start", "edges").union(
        rematched_df.select("doc_id", "start", lit(1))
    )


def _remove_repeated_spans(
    block: pa.RecordBatch, repeats: pa.Table, window: int
) -> pa.Table:
    tokenized = _TokenizedBlock(block)
    words = tokenized.words
    starts = tokenized.places(repeats)
    stops = starts + repeats["edges"].to_numpy() + window - 1
    size = len(words.flat) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        > 0
    )
    continues_span = np.concatenate(
        [[False], is_removed[1:] & is_removed[:-1], [False]]
    )[:size]
    continues_span[words.bounds] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_ends = np.flatnonzero(is_removed & ~continues_span[1:])
    text_offsets = words.bounds[
        np.searchsorted(words.bounds, span_starts, side="right") - 1
    ]
    spans = to_struct_array(
        start=span_starts - text_offsets, stop=span_ends + 1 - text_offsets
    )
    remaining_words = words.where(~is_removed)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": remaining_words.joined(),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds - remaining_words.bounds),
            "removed_spans": pa.ListArray.from_arrays(
                np.searchsorted(span_starts, words.bounds), spans
            ),
        }
    )


def remove_duplicate_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    key_bits: int = 56,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining words, joined by spaces), ``n_words``,
    ``n_removed`` and ``removed_spans``, the half-open ranges of removed word positions. Other columns are ignored.

    A null text is treated as empty. Repeats within a single document are kept. Rows that share an id belong to one
    document, so they are not deduplicated against each other. Rows with a null id are excluded from matching and keep
    all their words. The last three parameters affect only performance.
    """
    blocks = DocumentBlocks(
        docs_df.select(col("doc_id").cast("long"), "text"), block_bytes, fan_out
    )
    edge_kwargs = {"window": window, "key_bits": key_bits}
    origins_df = materialize(
        blocks.ask(
            partial(_find_first_occurrences, **edge_kwargs),
            _FirstOccurrenceReducer(),
            key_bits=key_bits,
        ),
        "origins",
    )
    walks_df = materialize(
        blocks.apply(partial(_find_walks, **edge_kwargs), _WALK_SCHEMA, origins_df),
        "walks",
    )
    repeats_df = _verify_repeats(
        blocks, materialize(_find_unitig_visits(walks_df), "visits"), window
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed_spans array<struct<start:long,stop:long>>"
    return blocks.apply(
        partial(_remove_repeated_spans, window=window),
        schema,
        blocks.addressed(repeats_df),
    )
