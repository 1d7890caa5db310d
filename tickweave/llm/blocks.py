"""Corpus-wide aggregation and lookup of n-gram statistics for blocks of documents.

A corpus has about as many distinct n-grams as words: too many to broadcast or to represent as one row each.
Documents are therefore hash-partitioned into blocks by id. Each block sends one request per distinct key, batched
into compressed messages that Spark shuffles to the shards owning those keys, and receives one response per key.

No group sends more than `FAN_OUT` messages. With more blocks than that, requests are routed over several hops and
merged along the way, as in a tree aggregation. This keeps messages large and limits skew: even a key that occurs in
every document reaches a group at most `FAN_OUT` times. Messages depend only on row contents, so task retries are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tickweave.llm.words import lengths_to_offsets
from tickweave.scratch import checkpoint_rows
from tickweave.session import overriding, get_shuffle_partitions

BLOCK_BYTES = 4 << 20
FAN_OUT = 4096

_ROW_BYTES = 64
_MESSAGE_SCHEMA = "sender int, receiver int, length long, parcel binary"


class Reduction(Protocol):
    """Defines how request values are aggregated by key into responses. Matrices have one column per request or key."""

    def merge(
        self, values: np.ndarray, key_indices: np.ndarray, num_keys: int
    ) -> np.ndarray:
        """Aggregate values into ``num_keys`` distinct keys. ``key_indices`` maps each request to its key."""

    def settle(self, merged: np.ndarray) -> np.ndarray:
        """Compute the final per-key results from values merged over the whole corpus."""

    def spread(
        self, values: np.ndarray, key_indices: np.ndarray, results: np.ndarray
    ) -> np.ndarray:
        """Expand the per-key results into one response per request."""


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix, grouping bytes by significance (byte shuffle) so small values compress well."""
    planes = (
        np.ascontiguousarray(matrix, "<i8")
        .view(np.uint8)
        .reshape(len(matrix), -1, 8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(np.ascontiguousarray(planes).reshape(-1), 1)


def _decompress_matrix(payload: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        -1, 8, length
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _encode_messages(
    senders: np.ndarray, receivers: np.ndarray, matrices: Sequence[np.ndarray]
) -> pa.Table:
    lengths = pa.array([matrix.shape[1] for matrix in matrices], pa.int64())
    payloads = pa.array([_compress_matrix(matrix) for matrix in matrices], pa.binary())
    addresses = {
        "sender": np.asarray(senders, np.int32),
        "receiver": np.asarray(receivers, np.int32),
    }
    return pa.table({**addresses, "length": lengths, "parcel": payloads})


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    return [
        _decompress_matrix(*pair)
        for pair in zip(messages["parcel"].to_pylist(), messages["length"].to_pylist())
    ]


def _read_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested keys, each request's index into them, and the request values."""
    matrices = _decode_messages(requests)
    requested_keys = np.concatenate(
        [np.cumsum(matrix[0].view(np.uint64)) for matrix in matrices]
    )
    keys, key_indices = np.unique(requested_keys, return_inverse=True)
    return keys, key_indices, np.hstack([matrix[1:] for matrix in matrices])


def _build_responses(requests: pa.Table, responses: np.ndarray) -> pa.Table:
    split_points = lengths_to_offsets(requests["length"].to_numpy())[1:-1]
    return _encode_messages(
        requests["receiver"],
        requests["sender"],
        np.split(responses, split_points, axis=1),
    )


def read_responses(messages: pa.Table, width: int) -> np.ndarray:
    """Decode one block's responses into a matrix with ``width`` rows and one column per key, in ascending key order."""
    return np.hstack(
        [np.empty((width, 0), np.int64), *_decode_messages(messages.sort_by("sender"))]
    )


def _repartition_by_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col)


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by an integer id, assigning groups to tasks round-robin. With so few per task, hashing would cause skew."""
    return _repartition_by_id(df, id_col).groupBy(id_col)


@dataclass(frozen=True)
class _ShuffleRoute:
    """Multi-hop routing. Group ids have ``hops`` digits, and each hop replaces one with a digit of the key's shard."""

    radix: int
    hops: int
    key_bits: int

    def send(
        self, sender: int, hop: int, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        num_shards = self.radix**self.hops
        shard = np.minimum(
            (keys * (num_shards / 2.0**self.key_bits)).astype(np.int64), num_shards - 1
        )
        digits, starts = np.unique(
            shard // self.radix ** (self.hops - 1 - hop) % self.radix, return_index=True
        )
        stride = self.radix**hop
        receivers = sender + (digits - sender // stride % self.radix) * stride
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        matrices = np.split(np.vstack([deltas.view(np.int64), values]), starts, axis=1)[
            1:
        ]
        return _encode_messages(np.full(len(receivers), sender), receivers, matrices)

    def answer(
        self, requests: DataFrame, reduction: Reduction, hop: int = 1
    ) -> DataFrame:
        def resolve_requests(messages: pa.Table) -> pa.Table:
            keys, key_indices, values = _read_requests(messages)
            results = reduction.settle(reduction.merge(values, key_indices, len(keys)))
            return _build_responses(
                messages, reduction.spread(values, key_indices, results)
            )

        def forward_requests(messages: pa.Table) -> pa.Table:
            keys, key_indices, values = _read_requests(messages)
            return self.send(
                messages["receiver"][0].as_py(),
                hop,
                keys,
                reduction.merge(values, key_indices, len(keys)),
            )

        def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            _, key_indices, values = _read_requests(messages)
            return _build_responses(
                messages,
                reduction.spread(
                    values,
                    key_indices,
                    np.hstack(_decode_messages(responses.sort_by("sender"))),
                ),
            )

        grouped = _group_round_robin(requests, "receiver")
        if hop == self.hops:
            return grouped.applyInArrow(resolve_requests, _MESSAGE_SCHEMA)
        next_hop_responses = self.answer(
            grouped.applyInArrow(forward_requests, _MESSAGE_SCHEMA), reduction, hop + 1
        )
        return grouped.cogroup(
            _group_round_robin(next_hop_responses, "receiver")
        ).applyInArrow(relay_responses, _MESSAGE_SCHEMA)


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block.combine_chunks().to_batches()[0]


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text``, hash-partitioned into blocks that average ``block_bytes``.

    A block function receives one block's rows, sorted by id and text, and the messages addressed to that block.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ) -> None:
        total_bytes = docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + lit(_ROW_BYTES))
        ).first()[0]
        self.count = max(1, math.ceil((total_bytes or 0) / block_bytes))
        self.hops = max(1, math.ceil(math.log(self.count, fan_out)))
        with_block_id = docs.withColumn(
            "block", self._block_of(coalesce("doc_id", xxhash64("text")))
        )
        self._docs = _repartition_by_id(with_block_id, "block")

    def _block_of(self, partition_key: Column) -> Column:
        return pmod(xxhash64(partition_key), lit(self.count)).cast("int")

    def store(self) -> None:
        """Eagerly checkpoint the partitioned documents so that later passes shuffle only their messages."""
        # Disable AQE because an adaptive plan does not expose its output partitioning to the checkpoint.
        with overriding(self._docs.sparkSession, "spark.sql.adaptive.enabled", "false"):
            self._docs = checkpoint_rows(self._docs.sortWithinPartitions("block"))

    def apply(
        self,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and the rows of ``messages`` whose ``receiver`` is that block."""
        blocks = self._docs.groupBy("block")
        if messages is None:
            return blocks.applyInArrow(
                lambda block: func(_sort_block(block), None), schema
            )
        cogrouped = blocks.cogroup(_group_round_robin(messages, "receiver"))
        return cogrouped.applyInArrow(
            lambda block, received: func(_sort_block(block), received), schema
        )

    def addressed(self, df: DataFrame) -> DataFrame:
        """Add a ``receiver`` column that routes each row to the block containing its ``doc_id``."""
        return df.withColumn("receiver", self._block_of(col("doc_id")))

    def ask(
        self,
        build_requests: Callable[
            [pa.RecordBatch, pa.Table], tuple[np.ndarray, np.ndarray]
        ],
        reduction: Reduction,
        messages: DataFrame | None = None,
        key_bits: int = 64,
    ) -> DataFrame:
        """Aggregate the requests of all blocks by key and return the response messages for each block.

        ``build_requests`` must return a block's distinct hash keys in ascending order and a matrix of values.
        """
        radix = math.ceil(self.count ** (1 / self.hops))
        route = _ShuffleRoute(
            radix + (radix**self.hops < self.count), self.hops, key_bits
        )

        def send_requests(block: pa.RecordBatch, received: pa.Table) -> pa.Table:
            return route.send(
                block["block"][0].as_py(), 0, *build_requests(block, received)
            )

        return route.answer(
            self.apply(send_requests, _MESSAGE_SCHEMA, messages), reduction
        )
