"""A linear-chain conditional random field (CRF) over words, vectorized across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsift.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from cardsift.llm.words import to_utf8_bytes

# Features are hashed to 2 ** FEATURE_BITS weights per label.
FEATURE_BITS = 17
# Sizes, in UTF-8 bytes, of a word's n-gram features and prefix/suffix features.
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEARNING_RATE = 0.1
# There are few transitions, and they need much larger weights than any single feature.
_TRANSITION_LEARNING_RATE = 0.5


class ForwardBackward:
    """Forward-backward algorithm over (word, label) ``scores`` for sequences of ``lengths``.

    Words are packed in time-major order, longest sequence first, so one matrix product advances
    all sequences. Messages are normalized to sum to 1 to prevent underflow on long sequences.
    """

    def __init__(
        self, scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._steps = concat_ranges(0, lengths)
        offsets = lengths_to_offsets(np.bincount(self._steps))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = offsets[self._steps] + np.repeat(ranks, lengths)
        self._moves = potentials = np.exp(transitions)
        self._emitted = emissions = np.empty_like(scores)
        emissions[self._places] = np.exp(scores - reduce(np.maximum, scores.T)[:, None])
        self._forward, self._backward = forward, backward = (
            emissions.copy(),
            np.ones_like(emissions),
        )

        def get_step_slices(step: int) -> tuple[slice, slice]:
            prev_start, start, end = offsets[step - 1 : step + 2].tolist()
            return slice(prev_start, prev_start + end - start), slice(start, end)

        steps = range(1, len(offsets) - 1)
        self._ones = np.ones_like(potentials)
        for prev, curr in map(get_step_slices, steps):
            forward[curr] *= self._scaled(forward[prev].dot(potentials))
        for prev, curr in map(get_step_slices, reversed(steps)):
            backward[prev] = self._scaled(
                (emissions[curr] * backward[curr]).dot(potentials.T)
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities for each word."""
        return self._scaled(self._forward * self._backward).take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        non_initial = np.flatnonzero(self._steps)
        outgoing = self._forward[self._places[non_initial - 1]]
        incoming = (self._emitted * self._backward)[self._places[non_initial]]
        incoming /= (outgoing @ self._moves * incoming) @ self._ones
        return self._moves * (outgoing.T @ incoming)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return rows / rows.dot(self._ones)


@dataclass(frozen=True)
class Lexicon:
    """Common ``words`` and a (word, label) mask, ``listed``, of the labels each is common in."""

    words: pa.Array
    listed: np.ndarray


def _features(
    words: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their integer feature ids for each feature family."""
    encoded = to_utf8_bytes(words)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    offsets = lengths_to_offsets(sizes)
    word_idx = segment_ids(sizes)
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64)
    ngrams = data
    for size in _AFFIX_SIZES:
        if size in _NGRAM_SIZES:
            within_word = word_idx[: len(ngrams)] == word_idx[size - 1 :]
            yield word_idx[size - 1 :][within_word], ngrams[within_word]
        long_enough = np.flatnonzero(sizes >= size)
        yield long_enough, ngrams[offsets[long_enough]]
        yield long_enough, ngrams[offsets[long_enough + 1] - size]
        ngrams = ngrams[:-1] << 8 | data[size:]
    yield np.arange(len(words)), np.fromiter(
        map(xxhash.xxh32_intdigest, encoded), np.uint64
    )
    lexicon_idx = pc.index_in(words, lexicon.words).fill_null(-1).to_numpy()
    known = np.flatnonzero(lexicon_idx >= 0)
    rows, labels = np.nonzero(lexicon.listed[lexicon_idx[known]])
    yield known[rows], labels.astype(np.uint64)


def _hash_features(
    words: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for family, (word_idx, feature_ids) in enumerate(_features(words, lexicon)):
        hashed = (feature_ids + np.uint64(family << 32)) * GOLDEN_GAMMA
        yield word_idx, (hashed >> (64 - FEATURE_BITS)).view(np.int64)


class LinearChainCRF:
    """A CRF with hashed affix, n-gram, word and lexicon features and label transition weights."""

    def __init__(self, lexicon: Lexicon) -> None:
        n_labels = lexicon.listed.shape[1]
        self.lexicon = lexicon
        self.weights = np.zeros((n_labels, 1 << FEATURE_BITS))
        self.transitions = np.zeros((n_labels, n_labels))

    def _scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(self.weights), len(words)))
        for word_idx, buckets in _hash_features(words, self.lexicon):
            for label_scores, weights in zip(scores, self.weights):
                label_scores += np.bincount(word_idx, weights[buckets], len(words))
        return np.ascontiguousarray(scores.T)

    def posteriors(
        self, vocabulary: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return label probabilities for ``vocabulary[ids]``, split into sequences by length."""
        scores = self._scores(vocabulary).take(ids, axis=0)
        return ForwardBackward(scores, lengths, self.transitions).marginals()

    def fit(
        self,
        vocabulary: pa.Array,
        batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]],
    ) -> None:
        """Maximize conditional likelihood with AdaGrad over (ids, labels, lengths) batches."""
        weight_accum = np.ones_like(self.weights)
        transition_accum = np.ones_like(self.transitions)
        for ids, labels, lengths in batches:
            unique_ids, ids = np.unique(ids, return_inverse=True)
            words = vocabulary.take(unique_ids)
            lattice = ForwardBackward(
                self._scores(words)[ids], lengths, self.transitions
            )
            errors = lattice.marginals()
            transition_grad = lattice.expected_transitions()
            errors[np.arange(len(labels)), labels] -= 1
            non_initial = np.flatnonzero(concat_ranges(0, lengths))
            np.subtract.at(
                transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
            )

            transition_accum += transition_grad**2
            self.transitions -= (
                _TRANSITION_LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
            word_idx, buckets = map(
                np.concatenate, zip(*_hash_features(words, self.lexicon))
            )
            active, buckets = np.unique(buckets, return_inverse=True)
            for weights, accum, error in zip(self.weights, weight_accum, errors.T):
                gradient = np.bincount(buckets, np.bincount(ids, error)[word_idx])
                accum[active] += gradient**2
                weights[active] -= _LEARNING_RATE * gradient / np.sqrt(accum[active])
