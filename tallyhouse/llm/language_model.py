"""Score texts with a corpus-wide n-gram model, represented as a weighted backoff automaton.

Every n-gram seen in training is an arc. Every lower-order n-gram is also a state, whose failure arc
drops its oldest word. The model is not pruned and grows with the corpus, so it is never built in
full: each block of texts builds only the part it can reach, using corpus-wide counts.

With ``c`` for counts, and ``h'`` for history ``h`` without its oldest word, the smoothing is::

    P(w | h) = (c(h w) + r(h) P(w | h')) / (c(h) + r(h))        r(h) = novelty c(h) ^ 0.75
    P(w)     = (c(w) + 1) / (tokens + distinct tokens + 1)

This is Witten-Bell smoothing, with a history's distinct successors estimated by Heaps' law.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.corpus_counts import (
    BLOCK_BYTES,
    apply_with_totals,
    compress_texts,
    count_hashes,
    partition_into_blocks,
)
from tallyhouse.llm.frames import written
from tallyhouse.llm.ragged import (
    RaggedArray,
    combine_hashes,
    hash_lowercase_words,
    factorize_hashes,
)

_EOS_TOKEN = np.uint64(0)
_ROOT_STATE = 0
# Unigrams use 64-bit hashes. Longer n-grams dominate shuffle volume, so they use 56 bits.
_NGRAM_HASH_MASK = np.uint64(0xFFFFFFFFFFFFFF00)
_LANE = 32
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    novelty: float = 16.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an EOS token, so a
    null or empty text has one token. Duplicate rows are each counted and scored. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and
    the text's log10 probability under the unigram model (``base_score``) and the full model
    (``score``). Both scores are 0 if there are no training rows.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("order must be at least 1 and novelty above 0")
    flagged_docs = docs.select(
        col("doc_id").cast("long"), held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    blocks = partition_into_blocks(
        compress_texts(flagged_docs), "doc_id", "text", block_bytes=block_bytes
    )

    def count_ngrams(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokens = _tokenize_block(block)
        train_mask = np.repeat(~block["held_out"].to_numpy(), tokens.lengths)
        for ngrams in _iter_ngrams(tokens, order):
            ngram_ids = ngrams.ending_at[train_mask & (ngrams.ending_at >= 0)]
            yield ngrams.hashes, np.bincount(ngram_ids, minlength=len(ngrams.hashes))

    ngram_counts = written(count_hashes(blocks, count_ngrams), "ngram-counts")
    token_count, vocab_size = (
        ngram_counts.where("series = 0").agg(F.sum("uses"), F.sum("kinds")).first()
    )
    train_tokens = token_count or 0
    unigram_denominator = train_tokens + round(vocab_size or 0) + 1

    def score_block(
        block: pa.Table, get_totals: Callable[[int], np.ndarray]
    ) -> pa.Table:
        tokens = _tokenize_block(block)
        ngrams_by_order = [
            ngrams for ngrams in _iter_ngrams(tokens, order) if len(ngrams.hashes)
        ]
        automaton = _BackoffAutomaton.build(
            ngrams_by_order, get_totals, unigram_denominator, novelty
        )
        word_ids = ngrams_by_order[0].ending_at
        word_counts = get_totals(0)[word_ids]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.sums(word_counts > 0),
                "train_tokens": np.full(len(tokens), train_tokens),
                "base_score": tokens.sums(
                    np.log10((word_counts + 1) / unigram_denominator)
                ),
                "score": tokens.sums(automaton.traverse(word_ids)),
            }
        )

    return apply_with_totals(blocks, ngram_counts, score_block, _SCORES_SCHEMA)


class _Ngrams(NamedTuple):
    """The distinct n-grams of one order, sorted by hash.

    ``found_at`` maps each n-gram to a token position where it ends. ``ending_at`` maps each token
    position to the index of the n-gram ending there, or -1 if there is not enough context.
    """

    hashes: np.ndarray
    found_at: np.ndarray
    ending_at: np.ndarray


def _tokenize_block(block: pa.Table) -> RaggedArray:
    words = hash_lowercase_words(block["text"].combine_chunks())
    return RaggedArray.of_lengths(
        np.insert(words.values, words.bounds[1:], _EOS_TOKEN), words.lengths + 1
    )


def _iter_ngrams(tokens: RaggedArray, order: int) -> Iterator[_Ngrams]:
    """Yield the n-grams of each order. The block wraps around, so the preceding EOS acts as BOS."""
    positions = tokens.places
    rolling_hashes = tokens.values
    for length in range(1, order + 1):
        if length > 1:
            rolling_hashes = (
                combine_hashes(np.roll(rolling_hashes, 1), tokens.values)
                & _NGRAM_HASH_MASK
            )
        valid_idx = np.flatnonzero(positions >= length - 2)
        ngram_ids = np.full(len(positions), -1, np.int32)
        first_idx, ngram_ids[valid_idx] = factorize_hashes(rolling_hashes[valid_idx])
        end_positions = valid_idx[first_idx]
        yield _Ngrams(rolling_hashes[end_positions], end_positions, ngram_ids)


@dataclass(frozen=True)
class _BackoffAutomaton:
    """A weighted automaton with arcs sorted by (state, word) key and one failure arc per state.

    Weights are log10 probabilities. The root has an arc for every word, even if out of vocabulary.
    """

    history: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        ngrams_by_order: list[_Ngrams],
        get_totals: Callable[[int], np.ndarray],
        unigram_denominator: int,
        novelty: float,
    ) -> _BackoffAutomaton:
        word_ids = ngrams_by_order[0].ending_at
        history = len(ngrams_by_order) - 1
        arcs = []
        failure_arcs = [(np.array([_ROOT_STATE], np.int32), np.zeros(1))]
        # Per-token values for the previous order's n-gram ending at that token.
        state = np.full(len(word_ids), _ROOT_STATE, np.int32)
        count = None
        probability = None
        for length, ngrams in enumerate(ngrams_by_order, 1):
            lower_order_count = count
            count = get_totals(length - 1)[ngrams.ending_at]
            has_arc = np.zeros(len(word_ids), bool)
            has_arc[ngrams.found_at] = True
            if length == 1:
                probability = (count + 1) / unigram_denominator
            else:
                history_count = np.roll(lower_order_count, 1)
                backoff_mass = _compute_backoff_mass(history_count, novelty)
                probability = (count + backoff_mass * probability) / (
                    history_count + backoff_mass
                )
                count *= history_count > 0
                has_arc &= count > 0
            arc_pos = np.flatnonzero(has_arc)
            keys = _pack_arc_keys(state[arc_pos - 1], word_ids[arc_pos])
            if length <= history:
                # Word 0 is EOS. Tokens before it must not become history for the next text.
                new_state_pos = arc_pos[
                    (count[arc_pos] > 0) & ((length == 1) | (word_ids[arc_pos] != 0))
                ]
                first_state = sum(len(targets) for targets, _ in failure_arcs)
                backoff_mass = _compute_backoff_mass(count[new_state_pos], novelty)
                failure_arcs.append(
                    (
                        state[new_state_pos],
                        np.log10(backoff_mass / (count[new_state_pos] + backoff_mass)),
                    )
                )
                ngram_states = np.zeros(len(ngrams.hashes) + 1, np.int32)
                ngram_states[ngrams.ending_at[new_state_pos]] = np.arange(
                    first_state, first_state + len(new_state_pos)
                )
                state = np.maximum(state, ngram_states[ngrams.ending_at])
            sort_idx = np.argsort(keys)
            arcs.append(
                (
                    keys[sort_idx],
                    state[arc_pos][sort_idx],
                    np.log10(probability[arc_pos])[sort_idx],
                )
            )
        return cls(history, *map(np.concatenate, [*zip(*arcs), *zip(*failure_arcs)]))

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's log10 probability in a left-to-right traversal.

        A state depends only on the last ``history`` words, so the input is split into vectorized
        lanes. Each lane starts that many words early to reach the same state as a sequential pass.
        """
        starts = np.arange(0, len(word_ids), _LANE)
        states = np.full(len(starts), _ROOT_STATE, np.int32)
        weights = np.zeros((self.history + _LANE, len(starts)))
        for step, step_weights in enumerate(weights, -self.history):
            current_words = word_ids.take(starts + step, mode="wrap")
            pending = np.arange(len(starts))
            while len(pending):
                arcs = self._arcs(states[pending], current_words[pending])
                has_arc = arcs >= 0
                matched = pending[has_arc]
                arcs = arcs[has_arc]
                pending = pending[~has_arc]
                step_weights[matched] += self.arc_weights[arcs]
                states[matched] = self.arc_targets[arcs]
                step_weights[pending] += self.failure_weights[states[pending]]
                states[pending] = self.failure_targets[states[pending]]
        return weights[self.history :].T.ravel()[: len(word_ids)]

    def _arcs(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, word), or -1. Keys are sorted for faster lookup."""
        arcs = word_ids.copy()
        non_root_idx = np.flatnonzero(states != _ROOT_STATE)
        keys = _pack_arc_keys(states[non_root_idx], word_ids[non_root_idx])
        sort_idx = np.argsort(keys)
        arc_idx = np.searchsorted(self.arc_keys, keys[sort_idx], side="right") - 1
        arcs[non_root_idx[sort_idx]] = np.where(
            self.arc_keys[arc_idx] == keys[sort_idx], arc_idx, -1
        )
        return arcs


def _compute_backoff_mass(counts: np.ndarray, novelty: float) -> np.ndarray:
    """Return the pseudo-count that each history reserves for unseen successors."""
    return novelty * np.maximum(counts, 1) ** 0.75


def _pack_arc_keys(states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | word_ids
