"""A linear-chain conditional random field that tags each word as clean or toxic.

With two tags and an implicit clean tag before and after each text, the transition matrix reduces
to a bias per toxic word and a coupling per adjacent toxic pair. Texts are concatenated into one
chain, separated by those clean tags, and all operations are vectorised.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHORTEST_PREFIX, LONGEST_PREFIX, SUFFIX = 3, 7, 4
# Odd 64-bit constant from the golden ratio, as in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK_LENGTH = 128
MAX_SCORE = 50.0


class Words:
    """The alphanumeric tokens in a batch of texts, with their offsets in code points."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self._letters = _build_lowercase_table().take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(self._letters > 0)) + 1
        self._first = boundaries[::2]
        self.length = boundaries[1::2] - boundaries[::2]
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.texts = len(texts)
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._first, text_offsets))
        )
        self.start = self._first - text_offsets[self.text]

    def __len__(self) -> int:
        return len(self.text)

    def spelling_features(self) -> Iterator[np.ndarray]:
        """Yield prefix, suffix and whole-word hashes, in that order; 0 where a word is too short."""
        prefix_hash = np.full(len(self), 1, np.uint64)
        suffix_hash = np.full(len(self), 2, np.uint64)
        for offset in range(LONGEST_PREFIX):
            in_word = self.length > offset
            prefix_hash = (
                prefix_hash * HASH_MULTIPLIER
                + self._letters.take(self._first + offset, mode="clip") * in_word
            )
            if offset + 1 >= SHORTEST_PREFIX:
                yield prefix_hash * in_word
        for offset in range(1, SUFFIX + 1):
            suffix_hash = (
                suffix_hash * HASH_MULTIPLIER
                + self._letters[self._first + np.maximum(self.length - offset, 0)]
            )
        yield suffix_hash * (self.length > SUFFIX)
        char_sum = np.add.reduceat(self._letters, self._first, dtype=np.uint32)
        yield (
            ((prefix_hash ^ (prefix_hash >> 29)) * HASH_MULTIPLIER + suffix_hash)
            * HASH_MULTIPLIER
            + char_sum
        ) | 1

    def features(self) -> Iterator[np.ndarray]:
        """Yield the spelling features, then the previous-word and next-word features."""
        for hashes in self.spelling_features():
            yield hashes
        for side, shift in enumerate((1, -1), start=1):
            has_neighbour = np.roll(self.text, shift) == self.text
            has_neighbour[::shift][:1] = False
            yield (np.roll(hashes, shift) * HASH_MULTIPLIER + side) * has_neighbour


class Posterior(NamedTuple):
    """The marginal probabilities that a word is toxic, and that both it and the previous word are."""

    toxic: np.ndarray
    toxic_pair: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with weights for features seen on toxic words. Other features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Words, np.ndarray]],
        l2_penalty: float = 0.1,
        iterations: int = 50,
    ) -> Tagger:
        """Maximise the L2-regularised log-likelihood using resilient propagation (Rprop).

        Each entry in ``batches`` pairs words with a boolean array marking the toxic ones.
        """
        toxic_hashes = np.concatenate(
            [hashes[toxic] for words, toxic in batches for hashes in words.features()]
        )
        features = np.unique(toxic_hashes[toxic_hashes != 0])
        occurrences = [
            [*map(np.concatenate, zip(*_iter_feature_occurrences(words, features)))]
            for words, _ in batches
        ]
        tags = np.concatenate([toxic for _, toxic in batches])
        params = np.zeros(len(features) + 2)
        params[-2] = np.log((tags.sum() + 1) / (len(tags) + 2))
        step_sizes = np.full_like(params, 0.3)
        direction = np.zeros_like(params)
        for _ in range(iterations):
            gradient = sum(
                _compute_gradient(params, *batch, *indices)
                for batch, indices in zip(batches, occurrences)
            )
            gradient_sign = np.sign(gradient - l2_penalty * params)
            sign_changed = gradient_sign * direction < 0
            step_sizes = np.minimum(
                step_sizes
                * np.where(sign_changed, 0.5, 1.2 ** (gradient_sign * direction)),
                1,
            )
            direction = gradient_sign * ~sign_changed
            params += direction * step_sizes
        return cls(features, params[:-2], *params[-2:])

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's probability of being toxic, given its whole text."""
        scores = np.full(len(words), self.bias)
        for word_indices, feature_indices in _iter_feature_occurrences(
            words, self.features
        ):
            scores[word_indices] += self.weights[feature_indices]
        return forward_backward(scores, words.text, self.coupling).toxic


def forward_backward(
    scores: np.ndarray, text_indices: np.ndarray, coupling: float
) -> Posterior:
    """Compute exact marginals from each word's toxic-tag score and text index."""
    positions = np.arange(len(scores)) + text_indices + 1
    odds = np.zeros((positions.max(initial=0) // CHUNK_LENGTH + 1) * CHUNK_LENGTH)
    odds[positions] = np.exp(np.minimum(scores, MAX_SCORE))
    pair_potential = np.exp(coupling)
    forward_messages = _compute_messages(odds, pair_potential)
    backward_messages = _compute_messages(odds[::-1], pair_potential)[::-1]
    posterior_odds = (odds * forward_messages * backward_messages)[positions]
    previous_odds = pair_potential * (odds * forward_messages)[positions - 1]
    toxic_prob = posterior_odds / (1 + posterior_odds)
    return Posterior(toxic_prob, toxic_prob * previous_odds / (1 + previous_odds))


def _compute_gradient(
    params: np.ndarray,
    words: Words,
    toxic: np.ndarray,
    word_indices: np.ndarray,
    feature_indices: np.ndarray,
) -> np.ndarray:
    """Return observed minus expected counts for each feature, then for the bias and the coupling."""
    scores = params[-2] + np.bincount(word_indices, params[feature_indices], len(words))
    posterior = forward_backward(scores, words.text, params[-1])
    residuals = toxic - posterior.toxic
    observed_pairs = np.sum(
        toxic[1:] & toxic[:-1] & (words.text[1:] == words.text[:-1])
    )
    feature_gradient = np.bincount(
        feature_indices, residuals[word_indices], len(params) - 2
    )
    return np.r_[
        feature_gradient, residuals.sum(), observed_pairs - posterior.toxic_pair.sum()
    ]


def _compute_messages(odds: np.ndarray, pair_potential: float) -> np.ndarray:
    """Return the factor by which all preceding words scale each word's odds of being toxic.

    The chain is split into chunks processed in lockstep. Passes repeat until each chunk's input
    equals the previous chunk's output, which takes two passes unless the coupling is extreme.
    """
    chunks = np.ascontiguousarray(odds.reshape(-1, CHUNK_LENGTH).T)
    messages = np.empty_like(chunks)
    chunk_inputs = np.zeros(chunks.shape[1])
    while True:
        forward = chunk_inputs
        for step, step_odds in enumerate(chunks):
            messages[step] = (1 + pair_potential * forward) / (1 + forward)
            forward = step_odds * messages[step]
        if np.array_equal(chunk_inputs[1:], forward[:-1]):
            return messages.T.ravel()
        chunk_inputs = np.r_[0, forward[:-1]]


def _iter_feature_occurrences(
    words: Words, features: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the word indices and feature indices of matches in ``features``."""
    for hashes in words.features():
        feature_indices = (
            pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        )
        word_indices = np.flatnonzero(feature_indices >= 0)
        yield word_indices, feature_indices[word_indices]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters, digits and marks in the first two Unicode planes to lowercase, and the rest to 0."""
    characters = map(chr, range(0x20000))
    lowercase_codes = (
        ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LNM") for c in characters
    )
    return np.fromiter(lowercase_codes, np.uint32)
