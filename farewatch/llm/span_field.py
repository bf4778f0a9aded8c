"""A binary linear-chain conditional random field (CRF) for tagging spans of words.

The score of a label sequence is the sum of the feature weights of its positive words, plus a transition weight for
each pair of adjacent positive words. With two labels and negative sequence boundaries, that single weight and a bias
can represent any transition matrix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farewatch.llm.ragged import RaggedArray
from farewatch.llm.texts import to_code_points, in_unicode_categories, mix_hash

# Weight vector layout: word, stem and affix features, then bigram features, then the bias and the transition weight.
_SPELLINGS, _PAIRS = 2**18, 2**17
_BIAS = _SPELLINGS + _PAIRS
_TRANSITION = _SPELLINGS + _PAIRS + 1
N_WEIGHTS = _SPELLINGS + _PAIRS + 2

_STEM_LETTERS, _AFFIX_LETTERS = 5, 4
# An odd base is invertible modulo 2^64, so the polynomial hash of any substring can be derived from prefix sums.
_HASH_BASE = 0x100000001B3
_MAX_SCORE = 30


class Tokens(NamedTuple):
    """The words in a batch of texts, defined as case-insensitive runs of Unicode letters, marks and digits.

    `keys` holds one hash per word of each text. `starts` and `ends` are character offsets within that text.
    """

    keys: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    stems: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        code_points = to_code_points(pc.utf8_lower(texts)).append(ord(" "))
        boundaries = np.flatnonzero(
            np.diff(
                in_unicode_categories(code_points.values, "L", "M", "N"), prepend=False
            )
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        prefix_sums = np.zeros(len(code_points.values) + 1, np.uint64)
        np.cumsum(
            _powers(_HASH_BASE, len(code_points.values)) * code_points.values,
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points.values))

        def hash_substrings(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            return mix_hash(
                (prefix_sums[end] - prefix_sums[begin]) * inverse_powers[begin]
            )

        keys = RaggedArray(
            hash_substrings(starts, ends), np.searchsorted(starts, code_points.offsets)
        )
        stems, prefixes = (
            hash_substrings(starts, np.minimum(ends, starts + n))
            for n in (_STEM_LETTERS, _AFFIX_LETTERS)
        )
        text_offsets = np.repeat(code_points.offsets[:-1], keys.lengths)
        suffixes = hash_substrings(np.maximum(starts, ends - _AFFIX_LETTERS), ends)
        return cls(
            keys, starts - text_offsets, ends - text_offsets, stems, prefixes, suffixes
        )

    @property
    def follows(self) -> np.ndarray:
        """Boolean mask of the words that have a preceding word in the same text."""
        return self.keys.places() > 0

    def features(self) -> np.ndarray:
        """Return one row of weight indices per feature type: word, stem, affixes, and left and right bigrams.

        The word is hashed twice so that a single hash collision does not make two words indistinguishable.
        """
        words = self.keys.values
        has_previous = self.follows
        prev_words = np.roll(words, 1) * has_previous
        next_words = np.roll(words * has_previous, -1)
        word_features = _slots(
            [words, words, self.stems, self.prefixes, self.suffixes], _SPELLINGS
        )
        return np.vstack(
            [
                word_features,
                _SPELLINGS
                + _slots(
                    [mix_hash(prev_words) + words, mix_hash(next_words) + words], _PAIRS
                ),
            ]
        )


@dataclass
class SpanCrf:
    """CRF weights and their AdaGrad accumulators (sums of squared gradients)."""

    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls) -> SpanCrf:
        """Initialize a model with a prior of one positive word in a thousand.

        Most bigrams occur only once and would overfit, so they start with a much smaller effective learning rate.
        """
        weights = np.zeros(N_WEIGHTS, np.float32)
        squared_grads = np.full(N_WEIGHTS, 0.1, np.float32)
        weights[_BIAS], squared_grads[_SPELLINGS:_BIAS] = -math.log(1000), 20
        return cls(weights, squared_grads)

    def marginals(
        self, features: np.ndarray, has_previous: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities that each word is positive, and that both it and the previous word are."""
        scores = sum(self.weights.take(row) for row in features) + np.float64(
            self.weights[_BIAS]
        )
        transition = np.exp(
            np.clip(self.weights[_TRANSITION], -_MAX_SCORE, _MAX_SCORE),
            dtype=np.float64,
        )
        return forward_backward(
            np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE)),
            np.where(has_previous, transition, 1),
        )

    def learn(
        self,
        features: np.ndarray,
        has_previous: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Take one AdaGrad step to increase the conditional log-likelihood of whole texts.

        The gradient is the observed count of each feature minus its expected count.
        """
        unary_probs, pairwise_probs = self.marginals(features, has_previous)
        residuals = labels - unary_probs
        weight_indices, inverse = np.unique(features.ravel(), return_inverse=True)
        transition_grad = (
            np.count_nonzero(labels & np.roll(labels, 1) & has_previous)
            - pairwise_probs[has_previous].sum()
        )
        gradient = np.append(
            np.bincount(inverse, np.tile(residuals, len(features))),
            [residuals.sum(), transition_grad],
        )
        weight_indices = np.append(weight_indices, [_BIAS, _TRANSITION])
        self.squares[weight_indices] += np.square(gradient)
        self.weights[weight_indices] += (
            learning_rate * gradient / np.sqrt(self.squares[weight_indices])
        )


def forward_backward(
    odds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each position is positive, and that both it and the previous one are.

    A positive label multiplies the sequence's weight by that position's `odds`, and also by its `transitions` factor
    if the previous label is positive. A factor of 1 therefore separates two chains, so one array can hold many.
    """
    forward = _forward_messages(odds, transitions)
    backward = _forward_messages(
        odds[::-1], np.append(1, transitions[:0:-1])[: len(odds)]
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.append(0, forward)[:-1]
    both_positive = prev_forward * transitions * backward
    return marginal_odds / (1 + marginal_odds), both_positive / (
        1 + prev_forward + backward + both_positive
    )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds of a positive label at each position, given the positions up to and including it.

    This is a blocked scan: the array is reshaped into about sqrt(n) blocks that are processed together. The product
    of a block's 2 x 2 step matrices gives the message entering the next block, so even a single very long text needs
    only O(sqrt(n)) array operations.
    """
    size = len(odds)
    block_size = math.isqrt(len(odds)) + 1
    odds, transitions = (
        np.pad(a, (0, -size % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for a in (odds, transitions)
    )
    negative, positive = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step_odds, transition in zip(odds, transitions):
        negative, positive = negative + positive, step_odds * (
            negative + transition * positive
        )
        positive /= negative[0]
        negative /= negative[0].copy()
    incoming = [0.0]
    for a, b, c, d in zip(*positive.tolist(), *negative.tolist()):
        incoming.append((a + b * incoming[-1]) / (c + d * incoming[-1]))
    message = np.array(incoming[:-1])
    for step_odds, transition in zip(odds, transitions):
        step_odds *= (1 + transition * message) / (1 + message)
        message = step_odds
    return odds.T.ravel()[:size]


def _slots(hashes_by_type: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Map hashes to `n_buckets` buckets (a power of two), salting by feature type to separate equal hashes."""
    salted = (
        mix_hash(mix_hash(hashes + np.uint64(salt)))
        for salt, hashes in enumerate(hashes_by_type)
    )
    return np.array([hashes & np.uint64(n_buckets - 1) for hashes in salted], np.int32)


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))
