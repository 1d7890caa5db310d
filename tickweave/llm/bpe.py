"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: running BPE on
the pair's bytes alone yields the same two tokens. The encoder therefore never runs merges over a whole text. An
Aho-Corasick automaton finds the longest token at each byte offset, and a search tries that token first, backtracking
to shorter ones when a pair is incompatible. Only one valid sequence can reach a given position, so a dead end is
never visited twice.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Hashable, Iterator, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tickweave.llm.batches import to_struct_array
from tickweave.llm.rows import expand_struct
from tickweave.llm.words import lengths_to_offsets

# Pre-tokenization pattern for the public rank files: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and numbers added after Unicode 16. tiktoken treats them as other symbols when splitting.
_NEWER_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 "
    "16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
).split()
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCAB_SIZE = 1 << 21

_MEMO_ENTRIES, _LONGEST_REMEMBERED = 600_000, 64
_NO_TOKEN, _NO_BYTE = -1, chr(256)
_NEWER_CHARACTER_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(code_point, 16)) for code_point in code_range.split("-"))
        for code_range in _NEWER_CODE_POINTS
    )
)


def read_vocabulary(path: str | None = None) -> list[bytes | None]:
    """Read a rank file into a list of tokens indexed by id, with None for unused ids.

    ``path`` defaults to `DEFAULT_RANKS_FILE` in ``$TOKENIZER_DIR``.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if not {bytes([byte]) for byte in range(256)} <= set(tokens.values()):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    if max(tokens) >= MAX_VOCAB_SIZE:
        raise ValueError(
            f"a vocabulary is broadcast and may have at most {MAX_VOCAB_SIZE} ids"
        )
    return [tokens.get(rank) for rank in range(max(tokens) + 1)]


class _BoundedCache(dict):
    """Memoizes a single-argument function. The cache is cleared when full to bound memory use."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _LONGEST_REMEMBERED:
            self[key] = value
        return value


class Encoder:
    """Per-task BPE encoder. Bytes are represented as Latin-1 strings because the automaton matches characters."""

    def __init__(
        self, vocabulary: Sequence[bytes | None], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._spellings = [(token or b"").decode("latin-1") for token in vocabulary]
        self._ids = {
            token_str: token_id
            for token_id, token_str in enumerate(self._spellings)
            if token_str
        }
        self._lengths = [len(token_str) for token_str in self._spellings]
        self._shorter = [
            self._longest_proper_prefix(token_str) for token_str in self._spellings
        ]
        self._automaton = ahocorasick.Automaton()
        for token_str, token_id in self._ids.items():
            self._automaton.add_word(token_str, token_id)
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._compatible = _BoundedCache(self._are_compatible)
        self._pieces = _BoundedCache(self._encode_piece)

    def _longest_proper_prefix(self, token_str: str) -> int:
        prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), _NO_TOKEN
        )

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, reproduces the same two tokens."""
        expected = [
            self._spellings[token_id] for token_id in pair if token_id != _NO_TOKEN
        ]
        parts = [_NO_BYTE, *"".join(expected), _NO_BYTE]
        get_rank = self._ids.get
        ranks = [
            get_rank(left + right, MAX_VOCAB_SIZE)
            for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks)) < MAX_VOCAB_SIZE:
            i = ranks.index(min_rank)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            adjacent_ranks = get_rank(parts[i - 1] + merged, MAX_VOCAB_SIZE), get_rank(
                merged + parts[i + 1], MAX_VOCAB_SIZE
            )
            ranks[i - 1 : i + 2] = adjacent_ranks
        return parts[1:-1] == expected

    def _search(self, byte_str: str) -> list[int]:
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._compatible
        size = len(byte_str)
        longest_match = [_NO_TOKEN] * (size + 1)
        for end_index, token_id in self._automaton.iter(byte_str):
            longest_match[end_index + 1 - lengths[token_id]] = token_id
        dead_ends = bytearray(size + 1)
        path = [_NO_TOKEN]
        position = 0
        token_id = longest_match[0]
        while position < size:
            if token_id == _NO_TOKEN:
                dead_ends[position] = True
                position -= lengths[path[-1]]
                token_id = prefix_ids[path.pop()]
            elif (
                dead_ends[position + lengths[token_id]]
                or not compatible[path[-1], token_id]
            ):
                token_id = prefix_ids[token_id]
            else:
                path.append(token_id)
                position += lengths[token_id]
                token_id = longest_match[position]
        return path[1:]

    def _encode_piece(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        return array(
            "i",
            [self._ids[byte_str]] if byte_str in self._ids else self._search(byte_str),
        ).tobytes()

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text)
        masked = regex.sub(_NEWER_CHARACTER_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        texts = pc.fill_null(texts, "")
        split_texts = map(
            self._split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_CHARACTER_PATTERN).to_pylist(),
        )
        buffers = [
            b"".join(map(self._pieces.__getitem__, pieces)) for pieces in split_texts
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(buffer) // ids.itemsize for buffer in buffers]), ids
        )


class Decoder:
    """Decodes batches of token id lists."""

    def __init__(self, vocabulary: Sequence[bytes | None]) -> None:
        self._tokens = pa.array([*vocabulary, None], pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = pc.fill_null(id_lists.flatten(), _NO_TOKEN).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_bytes = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )


def token_ids(
    text: Column | str, vocabulary: Broadcast, pattern: str = SPLIT_PATTERN
) -> Column:
    """Return the token ids of ``text``, as a column expression equivalent to `encode`.

    Spark runs a UDF chained onto this one in the same Python worker, so the ids need not leave the process.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocabulary.value, pattern).encode, batches)

    return encode_batches(text)


def encode(
    docs: DataFrame, vocabulary: Sequence[bytes | None], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each ``pattern`` match in the full ``text``, without special tokens.

    A null or empty text has no tokens. All rows and other columns are preserved, and an existing ``token_ids`` column
    is replaced. No shuffle is required.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return expand_struct(
        docs, struct(token_ids("text", broadcast_vocab, pattern).alias("token_ids"))
    )


def decode(df: DataFrame, vocabulary: Sequence[bytes | None]) -> DataFrame:
    """Add a ``decoded`` column with the bytes of ``token_ids``.

    The result is null if the list is null or contains a null or unknown id. All rows and other columns are preserved,
    and an existing ``decoded`` column is replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(broadcast_vocab.value).decode, batches)

    return expand_struct(df, struct(decode_batches("token_ids").alias("decoded")))


def round_trip(
    docs: DataFrame, vocabulary: Sequence[bytes | None], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run `encode` followed by `decode` in a single pass through the Python worker."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("token_ids array<int>, decoded binary")
    def with_decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_vocab.value)
        yield from (
            to_struct_array(token_ids=id_lists, decoded=decoder.decode(id_lists))
            for id_lists in batches
        )

    return expand_struct(
        docs, with_decoded(token_ids("text", broadcast_vocab, pattern))
    )
