"""Score documents with an n-gram language model evaluated as a weighted backoff automaton.

The model counts every n-gram in the training documents and applies interpolated absolute discounting::

    P(w | h) = max(c(hw) - D, 0) / c(h) + D * followers(h) / c(h) * P(w | h without its first word)
    P(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))

Each observed context is a state and each observed n-gram is an arc. Every state has a failure arc to its shorter
context, weighted by the backoff weight. The full automaton grows with the corpus, so it is never built on one node.
Instead, each block of documents fetches corpus-wide counts for only the states and arcs its texts can reach, and
traverses that subgraph. `build_arc_table` exports the full automaton. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickweave.llm.blocks import BLOCK_BYTES, FAN_OUT, DocumentBlocks, read_responses
from tickweave.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hashes,
    argsort_hashes,
    hash_texts,
    offsets_to_parent_indices,
)
from tickweave.scratch import materialize

ORDER, DISCOUNT, PSEUDO_COUNT = 3, 0.9, 0.1
# Marks the start and end of each text. It cannot collide with a word.
BOUNDARY_TOKEN = "\n"

_ROOT_STATE = 0
_TOKENS_PER_LANE = 128
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"
_ARCS_SCHEMA = (
    "state string, token string, count long, weight double, failure_weight double"
)


class _SumReduction:
    """Sums values by key. Each response holds the sums and an owner flag that is set for exactly one requester."""

    def merge(
        self, values: np.ndarray, key_indices: np.ndarray, num_keys: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(key_indices, row, num_keys) for row in values]
        ).astype(np.int64)

    def settle(self, merged: np.ndarray) -> np.ndarray:
        return np.vstack([merged, np.ones_like(merged[:1])])

    def spread(
        self, values: np.ndarray, key_indices: np.ndarray, results: np.ndarray
    ) -> np.ndarray:
        request_indices = np.arange(len(key_indices))
        first_request = np.full(results.shape[1], len(key_indices))
        np.minimum.at(first_request, key_indices, request_indices)
        responses = results.take(key_indices, axis=1)
        responses[-1] &= first_request[key_indices] == request_indices
        return responses


@dataclass(frozen=True)
class _NGrams:
    """The distinct n-grams of one length in a block, sorted by key.

    ``context`` and ``suffix`` index into the (n-1)-grams: the n-gram without its last and first token, respectively.
    """

    keys: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    local_count: np.ndarray


class _TokenizedBlock:
    """A block's texts as a flat array of token ids, with each text wrapped in boundary tokens.

    The trailing boundary is the end token. The leading one only provides context and is neither counted nor scored.
    """

    def __init__(self, block: pa.RecordBatch) -> None:
        self._words = words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
        word_ids, hashes = words.numbered()
        self.keys, ranks = np.unique(
            np.append(hashes, hash_texts(pa.array([BOUNDARY_TOKEN]))),
            return_inverse=True,
        )
        self.bounds = lengths_to_offsets(np.diff(words.bounds) + 2)
        self.flat = np.full(self.bounds[-1], ranks[-1], np.int32)
        self.flat[
            np.arange(len(word_ids)) + 2 * offsets_to_parent_indices(words.bounds) + 1
        ] = ranks[word_ids]
        self._trained = block["trained"].to_numpy(zero_copy_only=False)

    def spellings(self) -> pa.Array:
        """Return the token strings, indexed by token id."""
        distinct = pa.concat_arrays(
            [
                self._words.flat.unique(),
                pa.array([BOUNDARY_TOKEN], self._words.flat.type),
            ]
        )
        return distinct.take(
            np.unique(hash_texts(distinct), return_index=True)[1]
        ).cast(pa.string())

    def grams(self, order: int) -> list[_NGrams]:
        """Return the n-grams of each length up to ``order``, with their counts in the block's training texts."""
        text_starts = self.bounds[:-1]
        vocab_size = len(self.keys)
        # Per position, track whether a complete n-gram of the next length ends there (is_complete) and which n-gram
        # of the previous length does (ngram_ids).
        is_complete = np.ones(len(self.flat), bool)
        is_complete[text_starts] = False
        is_counted = np.repeat(self._trained, np.diff(self.bounds)) & is_complete
        ngram_ids = self.flat
        zeros = np.zeros(vocab_size, np.int32)
        levels = [
            _NGrams(
                self.keys,
                zeros,
                zeros,
                np.arange(vocab_size),
                np.bincount(ngram_ids[is_counted], minlength=vocab_size),
            )
        ]
        hashes = token_keys = self.keys.take(self.flat)
        for length in range(2, order + 1):
            hashes = extend_hashes(np.roll(hashes, 1), token_keys)
            ends = np.flatnonzero(is_complete)
            ends = ends.take(argsort_hashes(hashes[is_complete]))
            keys = hashes.take(ends)
            is_first = np.concatenate(
                [np.ones_like(keys[:1], bool), keys[1:] != keys[:-1]]
            )
            run_starts = np.flatnonzero(is_first)
            positions = ends.take(run_starts)
            counts = np.add.reduceat(is_counted.take(ends), run_starts, dtype=np.int64)
            parts = (
                ngram_ids.take(positions - 1),
                ngram_ids.take(positions),
                self.flat.take(positions),
            )
            levels.append(_NGrams(keys.take(run_starts), *parts, counts))
            if length < order:
                ngram_ids = np.zeros_like(ngram_ids)
                is_complete = is_complete & np.roll(is_complete, 1)
                ngram_ids[ends] = np.cumsum(is_first, dtype=np.int32) - 1
        return levels


def _read_corpus_counts(
    mail: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the corpus count, distinct follower count and owner flag for each of a block's n-grams."""
    count, repeats, owner_flag = read_responses(
        mail.filter(pc.equal(mail["order"], length)), 3
    )
    return count, count - repeats, (owner_flag > 0) & (count > 0)


def _build_count_requests(
    block: pa.RecordBatch, mail: pa.Table | None, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's keys and partial counts for n-grams of one length, given the responses for the (n+1)-grams.

    An (n+1)-gram adds a follower to its context only in the block that owns it. The follower count is sent as the
    count minus the followers, which is zero for most contexts.
    """
    levels = _TokenizedBlock(block).grams(length + (mail is not None))
    ngrams = levels[length - 1]
    repeats = np.zeros_like(ngrams.local_count)
    if mail is not None:
        _, _, is_owner = _read_corpus_counts(mail, length + 1)
        repeats = ngrams.local_count - np.bincount(
            levels[length].context[is_owner], minlength=len(ngrams.keys)
        )
    return ngrams.keys, np.stack([ngrams.local_count, repeats])


def _compute_vocabulary_sizes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        count, _, is_owner = _read_corpus_counts(pa.table(batch), 1)
        yield pa.record_batch(
            {"tokens": [int(count[is_owner].sum())], "distinct": [int(is_owner.sum())]}
        )


@dataclass(frozen=True)
class _NGramEstimates:
    """Smoothed estimates for a set of `_NGrams`.

    ``spoken_for`` flags the n-grams this block owns. ``backoff`` is the probability mass reserved for unseen
    followers, or 0 if no follower was observed.
    """

    grams: _NGrams
    count: np.ndarray
    spoken_for: np.ndarray
    probability: np.ndarray
    backoff: np.ndarray


def _smooth_counts(
    levels: list[_NGrams], mail: pa.Table, discount: float, mass: float
) -> list[_NGramEstimates]:
    smoothed = []
    for length, ngrams in enumerate(levels, 1):
        count, followers, is_owner = _read_corpus_counts(mail, length)
        if smoothed:
            lower_order = smoothed[-1]
            discounted = np.maximum(count - discount, 0) / np.maximum(
                lower_order.count, 1
            ).take(ngrams.context)
            probability = discounted + lower_order.backoff.take(
                ngrams.context
            ) * lower_order.probability.take(ngrams.suffix)
        else:
            probability = (count + PSEUDO_COUNT) / mass
        backoff = (
            discount * followers / np.maximum(count, 1)
            if length < len(levels)
            else np.zeros(len(count))
        )
        smoothed.append(_NGramEstimates(ngrams, count, is_owner, probability, backoff))
    return smoothed


class _BackoffAutomaton:
    """The states, arcs and failure arcs reachable from a block, with log10 weights.

    The root is the empty context. It has an arc for every token, including unseen ones, so backoff always terminates.
    """

    def __init__(self, levels: list[_NGramEstimates]) -> None:
        self._alphabet = len(levels[0].count)
        states = np.array([_ROOT_STATE])
        arc_keys = []
        weights = []
        targets = []
        failure_targets = [[_ROOT_STATE]]
        failure_weights = [[0.0]]
        for level in levels:
            # An arc starts at the state of its n-gram's context and shares the target of its suffix's arc. If the
            # n-gram has followers, it becomes a new target state instead, with a failure arc to the suffix's target.
            sources = states.take(level.grams.context)
            states = states.take(level.grams.suffix)
            with_followers = np.flatnonzero(level.backoff)
            num_states = sum(map(len, failure_targets))
            failure_targets.append(states.take(with_followers))
            failure_weights.append(np.log10(level.backoff.take(with_followers)))
            states[with_followers] = num_states + np.arange(len(with_followers))
            seen = np.flatnonzero((level.count > 0) | (level is levels[0]))
            arc_keys.append((sources * self._alphabet + level.grams.token).take(seen))
            weights.append(np.log10(level.probability.take(seen)))
            targets.append(states.take(seen))
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._fallbacks = np.concatenate(failure_targets)
        self._penalties = np.concatenate(failure_weights)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, following failure arcs as needed, and return the summed weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + tokens[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            log_probs[matched] += self._weights[arcs]
            log_probs[pending] += self._penalties[states[pending]]
            states[matched], states[pending] = (
                self._targets[arcs],
                self._fallbacks[states[pending]],
            )
        return log_probs


def _compute_log_probs(
    automaton: _BackoffAutomaton, tokens: _TokenizedBlock, order: int
) -> np.ndarray:
    """Compute each text's log10 probability in one left-to-right pass, vectorised over lanes (chunks of tokens).

    Long texts span several lanes. A state depends only on the last ``order - 1`` tokens, so each lane first reads
    those without scoring them and resumes in exactly the state where the previous lane ends.
    """
    lane_offsets = lengths_to_offsets(
        -(-(np.diff(tokens.bounds) - 1) // _TOKENS_PER_LANE)
    )
    text_indices = offsets_to_parent_indices(lane_offsets)
    text_start = tokens.bounds[text_indices]
    score_start = (
        text_start
        + 1
        + (np.arange(len(text_indices)) - lane_offsets[text_indices]) * _TOKENS_PER_LANE
    )
    read_start = np.maximum(score_start - (order - 1), text_start)
    steps = (
        np.minimum(score_start + _TOKENS_PER_LANE, tokens.bounds[text_indices + 1])
        - read_start
    )
    longest_first = np.argsort(-steps, kind="stable")
    text_indices, score_start, read_start, steps = (
        column[longest_first]
        for column in (text_indices, score_start, read_start, steps)
    )
    states = np.full(len(text_indices), _ROOT_STATE)
    totals = np.zeros(len(text_indices))
    for step in range(steps[0]):
        num_active = np.count_nonzero(steps > step)
        positions = read_start[:num_active] + step
        totals[:num_active] += automaton.step(
            states[:num_active], tokens.flat[positions]
        ) * (positions >= score_start[:num_active])
    return np.bincount(text_indices, totals)


def _score_block(
    block: pa.RecordBatch, mail: pa.Table, order: int, discount: float, mass: float
) -> pa.Table:
    tokens = _TokenizedBlock(block)
    levels = _smooth_counts(tokens.grams(order), mail, discount, mass)
    scored_tokens = np.delete(tokens.flat, tokens.bounds[:-1])
    starts = tokens.bounds[:-1] - np.arange(len(block))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": np.diff(tokens.bounds) - 1,
            "n_known": np.add.reduceat(
                (levels[0].count > 0)[scored_tokens], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(levels[0].probability)[scored_tokens], starts
            ),
            "score": _compute_log_probs(_BackoffAutomaton(levels), tokens, order),
        }
    )


def _build_block_arcs(
    block: pa.RecordBatch, mail: pa.Table, order: int, discount: float, mass: float
) -> pa.Table:
    """Build the arc rows for the n-grams that a block owns."""
    tokens, tables = _TokenizedBlock(block), []
    vocabulary = tokens.spellings()
    ngram_texts = pa.array([""])
    for level in _smooth_counts(tokens.grams(order), mail, discount, mass):
        state = ngram_texts.take(level.grams.context)
        token = vocabulary.take(level.grams.token)
        ngram_texts = pc.binary_join_element_wise(state, token, " " if tables else "")
        weights = {
            "weight": np.log10(level.probability),
            "failure_weight": np.ma.log10(level.backoff),
        }
        arcs = pa.table(
            {"state": state, "token": token, "count": level.count, **weights}
        )
        tables.append(arcs.filter(level.spoken_for))
    return pa.concat_tables(tables)


class _BackoffModel:
    """The checkpointed blocks of a corpus and the materialized training counts for each block's n-grams."""

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        order: int,
        discount: float,
        block_bytes: int,
        fan_out: int,
    ) -> None:
        if order < 1 or not 0 < discount <= 1:
            raise ValueError(
                "the order must be positive, and the discount above 0 and at most 1"
            )
        trained = coalesce(training, lit(False)).alias("trained")
        self._blocks = DocumentBlocks(
            docs.select(col("doc_id").cast("long"), "text", trained),
            block_bytes,
            fan_out,
        )
        self._blocks.store()
        counts = self._mail = None
        for length in range(order, 0, -1):
            responses = self._blocks.ask(
                partial(_build_count_requests, length=length), _SumReduction(), counts
            )
            counts = materialize(responses, "ngram-counts").withColumn(
                "order", lit(length)
            )
            self._mail = counts if self._mail is None else self._mail.union(counts)
        sizes = (
            counts.mapInArrow(_compute_vocabulary_sizes, "tokens long, distinct long")
            .groupBy()
            .sum()
            .first()
        )
        self.tokens, vocab_size = (size or 0 for size in sizes)
        self._smoothing = {
            "order": order,
            "discount": discount,
            "mass": self.tokens + PSEUDO_COUNT * (vocab_size + 1),
        }

    def apply(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        return self._blocks.apply(partial(func, **self._smoothing), schema, self._mail)


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score the full ``text`` of every row with a model trained on the rows where ``training`` is true.

    Tokens are the words, with A-Z lower-cased, plus one end token. Each output row has ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` (log10 probabilities under the
    unigram model and the full model) and ``train_tokens`` (N). Other input columns are ignored. To score one corpus
    against another, pass their union.

    A null text is treated as empty and a null ``training`` as false. Duplicate rows are each counted, and ids may be
    null or duplicated. With no training rows, every token has probability 1. ``block_bytes`` and ``fan_out`` affect
    only performance.
    """
    model = _BackoffModel(docs, training, order, discount, block_bytes, fan_out)
    return model.apply(_score_block, _SCORES_SCHEMA).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )


def build_arc_table(
    docs: DataFrame,
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Export the automaton that `score_documents` would learn from all of ``docs``, one row per observed n-gram.

    Each arc leaves ``state`` (the context's tokens joined by spaces) on ``token``, was observed ``count`` times and
    has log10 probability ``weight``. If the context plus the token is itself a state, ``failure_weight`` is the
    weight of its failure arc, which drops the first token. The root is the empty state, and texts begin and end with
    `BOUNDARY_TOKEN`.

    Nulls and duplicates are handled as in `score_documents`. Empty input produces no arcs.
    """
    return _BackoffModel(docs, lit(True), order, discount, block_bytes, fan_out).apply(
        _build_block_arcs, _ARCS_SCHEMA
    )
