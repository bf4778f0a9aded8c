"""A linear-chain conditional random field (CRF) that labels words using character n-grams, lexicons and context."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farewatch.llm.ragged import RaggedArray
from farewatch.llm.texts import to_code_points, in_unicode_categories, mix_hash

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS, FRAGMENT_BITS = 17, 24
_WORD_START, _WORD_END = ord("^"), ord("$")
_CHAINS_PER_STEP, _CHAIN_WORDS = 128, 32
_LEARNING_RATE = 0.3


class WordFeatures(NamedTuple):
    """Features of distinct words, extracted from their lowercase letters padded with start and end markers.

    `grams` holds the hashed n-grams starting at each character. N-grams that include a marker are the word's prefixes
    and suffixes. Feature 0 is padding. `keys` are the words' lexicon lookup keys. `fragments` holds a wider hash of
    the longest n-gram at each position, if it has at least three characters, and is used to detect unusual words.
    """

    grams: RaggedArray
    keys: np.ndarray
    has_letter: np.ndarray
    fragments: RaggedArray

    @classmethod
    def of(cls, words: pa.Array) -> WordFeatures:
        code_points = to_code_points(pc.utf8_lower(words))
        terminated = code_points.where(
            in_unicode_categories(code_points.values, "L", "M")
        ).append(_WORD_END)
        padded = RaggedArray.of_lengths(
            np.insert(terminated.values, terminated.offsets[:-1], _WORD_START),
            terminated.lengths + 1,
        )
        characters = padded.values.astype(np.uint64)
        positions = padded.places()
        remaining = np.repeat(padded.lengths, padded.lengths) - positions
        ngrams = np.empty((len(characters), _MAX_NGRAM_LENGTH), np.int32)
        hashes = np.zeros(len(characters), np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = mix_hash(
                hashes + np.roll(characters, -offset) * (remaining > offset)
            )
            ngrams[:, offset] = (hashes >> np.uint64(64 - _FEATURE_BITS)) * (
                remaining > offset
            )
        keys = padded.sums(
            mix_hash(
                mix_hash(characters + (positions.astype(np.uint64) << np.uint64(32)))
            )
        )
        fragments = RaggedArray(
            (hashes >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int32), padded.offsets
        ).where(remaining > 2)
        return cls(
            RaggedArray(ngrams, padded.offsets),
            keys,
            code_points.sums(in_unicode_categories(code_points.values, "L")) > 0,
            fragments,
        )


class LinearChainCrf:
    """A linear-chain CRF whose weight matrices are views of the zero-initialized `flat` array.

    `lexicons` indicates which labels' lexicons contain each of the `lexicon_keys`. `start` holds the label log priors.
    """

    def __init__(self, lexicon_keys: np.ndarray, lexicons: np.ndarray):
        n_labels = lexicons.shape[1]
        self.lexicon_keys = lexicon_keys
        self.lexicons = lexicons
        self.start = np.zeros(n_labels, np.float32)
        self.flat = np.zeros((2**_FEATURE_BITS + 2 * n_labels, n_labels), np.float32)

    @property
    def gram_weights(self) -> np.ndarray:
        return self.flat[: 2**_FEATURE_BITS]

    @property
    def lexicon_weights(self) -> np.ndarray:
        return self.flat[2**_FEATURE_BITS : -len(self.start)]

    @property
    def transitions(self) -> np.ndarray:
        return self.flat[-len(self.start) :]

    def marginals(self, features: WordFeatures, sequences: RaggedArray) -> np.ndarray:
        """Return the marginal label probabilities for each word in `sequences`, whose values index into `features`."""
        potentials = self._potentials(features.grams, self._listed(features.keys))
        return forward_backward(
            potentials, sequences, np.exp(self.start), np.exp(self.transitions)
        )[0]

    def learn(
        self,
        features: WordFeatures,
        word_ids: np.ndarray,
        labels: np.ndarray,
        order: np.ndarray,
        grad_sq_sum: np.ndarray,
    ) -> None:
        """Run AdaGrad over the labelled words in the given `order` to maximize their conditional likelihood.

        `grad_sq_sum` accumulates the squared gradients in place and has the same shape as `flat`.
        """
        batch_size = _CHAINS_PER_STEP * _CHAIN_WORDS
        for batch_indices in np.resize(
            order, (-(-len(order) // batch_size), batch_size)
        ):
            gradient = np.vstack(
                self._gradients(
                    features, word_ids[batch_indices], labels[batch_indices]
                )
            )
            grad_sq_sum += np.square(gradient)
            self.flat += _LEARNING_RATE * gradient / np.sqrt(1 + grad_sq_sum)

    def _listed(self, keys: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(keys, pa.array(self.lexicon_keys)).fill_null(-1).to_numpy()
        )
        in_lexicon = np.zeros((len(keys), len(self.start)), np.float32)
        in_lexicon[indices >= 0] = self.lexicons[indices[indices >= 0]]
        return in_lexicon

    def _potentials(self, ngrams: RaggedArray, in_lexicon: np.ndarray) -> np.ndarray:
        scores = ngrams.sums(
            sum(
                self.gram_weights.take(feature_ids, axis=0)
                for feature_ids in ngrams.values.T
            )
        )
        scores += in_lexicon @ self.lexicon_weights
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -25))

    def _gradients(
        self, features: WordFeatures, word_ids: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return observed minus expected counts for the n-gram, lexicon and transition features."""
        ngrams = features.grams.take(word_ids)
        in_lexicon = self._listed(features.keys[word_ids])
        n_labels = len(self.start)
        sequences = RaggedArray(
            np.arange(len(word_ids)), np.arange(0, len(word_ids) + 1, _CHAIN_WORDS)
        )
        factors = np.exp(self.start), np.exp(self.transitions)
        potentials = self._potentials(ngrams, in_lexicon)
        marginals, expected_transitions = forward_backward(
            potentials, sequences, *factors, count_moves=True
        )
        residuals = np.eye(n_labels, dtype=np.float32)[labels] - marginals
        feature_residuals = np.repeat(
            residuals.T, ngrams.lengths * _MAX_NGRAM_LENGTH, axis=1
        )
        ngram_grad = np.column_stack(
            [
                np.bincount(ngrams.values.ravel(), weights, 2**_FEATURE_BITS)
                for weights in feature_residuals
            ]
        )
        ngram_grad[0] = 0
        paths = labels.reshape(-1, _CHAIN_WORDS)
        observed_transitions = np.bincount(
            (paths[:, :-1] * n_labels + paths[:, 1:]).ravel(), minlength=n_labels**2
        ).reshape(n_labels, n_labels)
        return [
            ngram_grad.astype(np.float32),
            in_lexicon.T @ residuals,
            (observed_transitions - expected_transitions).astype(np.float32),
        ]


def make_code_switched_order(
    n_words: int, switch_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Permute word positions by shuffling contiguous segments; each word starts one with probability `switch_rate`.

    This synthesizes code-switched training examples from single-label documents.
    """
    segment_ids = np.cumsum(rng.random(n_words) < switch_rate)
    return np.argsort(rng.permutation(n_words + 1)[segment_ids], kind="stable")


def forward_backward(
    potentials: np.ndarray,
    sequences: RaggedArray,
    start: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts for `sequences`, which index `potentials`.

    All sequences are processed as one batch. They are packed in time-major order, longest first, so the active
    sequences always form a leading slice. Messages are normalized to sum to 1 for numerical stability at any length.
    """
    lengths = sequences.lengths
    positions = sequences.places()
    step_offsets = np.concatenate([[0], np.cumsum(np.bincount(positions))])
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    packed = np.empty_like(sequences.values)
    packed[packed_indices] = sequences.values
    emissions = potentials.take(packed, axis=0)
    steps = list(pairwise(step_offsets.tolist()))
    beliefs = np.empty_like(emissions)
    ones = np.ones_like(transitions)
    expected_transitions = np.zeros_like(transitions)

    incoming = np.broadcast_to(start, (len(lengths), len(start)))
    for begin, end in steps:
        forward = incoming[: end - begin] * emissions[begin:end]
        incoming = np.divide(forward, forward.dot(ones), out=beliefs[begin:end]).dot(
            transitions
        )
    # The backward pass multiplies each message in place into `emissions` and into the forward messages in `beliefs`.
    for (begin, end), (prev_begin, _) in pairwise(reversed(steps)):
        prev_slice = slice(prev_begin, prev_begin + end - begin)
        step_emissions = emissions[begin:end]
        step_emissions /= step_emissions.dot(ones)
        backward = step_emissions.dot(transitions.T)
        if count_moves:
            expected_transitions += transitions * (
                beliefs[prev_slice] / (beliefs[prev_slice] * backward).dot(ones)
            ).T.dot(step_emissions)
        beliefs[prev_slice] *= backward
        emissions[prev_slice] *= backward
    beliefs /= beliefs.dot(ones)
    return beliefs.take(packed_indices, axis=0), expected_transitions
