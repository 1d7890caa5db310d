"""Vectorized tokenization and hashing over flat arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-mixed bits.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCATTER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = prefix_hashes * _STEP + next_hashes
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCATTER
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort the hashes in ascending order, like ``argsort``.

    Sorting values is several times faster, so the indices are packed into the low bits. The rare hashes that differ
    only in those bits may end up out of order, which a stable sort of the nearly sorted result fixes cheaply.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order.take(np.argsort(hashes.take(order), kind="stable"))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts in one flat array. The words of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, treating nulls as empty."""
        token_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        tokenized = cls(
            token_lists.flatten(),
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy()),
        )
        return tokenized.where(pc.binary_length(tokenized.flat).to_numpy() > 0)

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        """Filter words by a boolean mask, preserving text boundaries."""
        return TokenizedTexts(
            self.flat.filter(pa.array(mask)), lengths_to_offsets(mask)[self.bounds]
        )

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's index and the hash of each dictionary entry."""
        encoded = self.flat.dictionary_encode()
        return encoded.indices.to_numpy(), hash_texts(encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        word_ids, vocab_hashes = self.numbered()
        return vocab_hashes[word_ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of ``length`` words that fits within a single text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(text_ends)) + length <= text_ends)

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the space-joined n-gram of ``length`` words at each start position."""
        columns = [self.flat.take(starts + offset) for offset in range(length)]
        return pc.binary_join_element_wise(*columns, pa.scalar(" ", self.flat.type))

    def joined(self) -> pa.Array:
        """Join each text's words with spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.bounds, self.flat),
            pa.scalar(" ", self.flat.type),
        )
