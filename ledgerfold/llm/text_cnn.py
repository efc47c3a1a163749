"""A small convolutional text classifier in numpy (after Kim, 2014, with hashed embeddings in place of a vocabulary).

A word's embedding is the sum of the table rows that the word and its prefixes hash to, so words with the same stem
share weights. Filters of several widths are convolved over the embeddings, k-max pooling keeps each filter's top
activations across the whole text, and a logistic output layer converts those to a probability.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import xxhash

from ledgerfold.llm.arrays import mix64
from ledgerfold.llm.labelled import sigmoid

EMBEDDING_HASH_BITS = 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Pooling the top k activations lets the network distinguish one isolated matching word from several.
POOLING_TOP_K = 3

_PREFIX_LENGTHS = np.array([3, 4, 5, 6, 7])
_LETTER_WEIGHTS = mix64(np.arange(1, _PREFIX_LENGTHS.max() + 1))
_WORD = re.compile(r"\w+")

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are padded to the maximum width. This mask keeps the unused taps of narrower filters at zero.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]

# Words are convolved in chunks of this size to limit memory use on long texts.
_STEP = 4096

# Smoothing: count each embedding row in this many extra negative texts, so a word seen once starts with a low weight.
_NEGATIVE_PSEUDOCOUNT = 4


def tokenize(text: str) -> list[str]:
    """Split a text into lowercase words."""
    return _WORD.findall(text.lower())


def compute_embedding_indices(words: Sequence[str]) -> np.ndarray:
    """Return one column of embedding indices per word. Each hash maps to two rows to limit the impact of collisions."""
    code_points = (
        np.array(words, f"U{len(_LETTER_WEIGHTS)}")
        .view(np.uint32)
        .reshape(-1, len(_LETTER_WEIGHTS))
    )
    prefix_hashes = np.cumsum((code_points.T + 1) * _LETTER_WEIGHTS[:, None], axis=0)[
        _PREFIX_LENGTHS - 1
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    hashes = np.vstack([mix64(prefix_hashes), word_hashes])
    return np.vstack(
        [
            hashes >> (64 - EMBEDDING_HASH_BITS),
            hashes & np.uint64((1 << EMBEDDING_HASH_BITS) - 1),
        ]
    ).astype(np.int32)


class _EncodedExamples(Sequence):
    """Embedding indices of the training texts, stored once per distinct word to cut memory use by 90%."""

    def __init__(self, texts: Iterable[str]):
        word_ids = defaultdict(count().__next__)
        self._texts = [
            np.array([word_ids[word] for word in tokenize(text)], np.int32)
            for text in texts
        ]
        words = list(word_ids)
        self._rows = np.hstack(
            [
                compute_embedding_indices(words[start : start + _STEP])
                for start in range(0, len(words) + 1, _STEP)
            ]
        )

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int) -> np.ndarray:
        return self._rows.take(self._texts[index], axis=1)


class TextCnn(NamedTuple):
    """The network weights. Their size is fixed at 32 MB, nearly all of it the embedding table."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Iterable[str],
        labels: Sequence[int],
        epochs: int = 4,
        rate: float = 0.03,
    ) -> "TextCnn":
        """Train by stochastic gradient descent on the logistic loss. Without examples, every text scores near 0."""
        rng = np.random.default_rng(0)
        examples = _EncodedExamples(texts)
        embedding_table = np.pad(
            _estimate_trigger_probabilities(examples, labels)[:, None],
            [(0, 0), (0, EMBEDDING_DIM - 1)],
        )
        filters = rng.normal(
            0, 0.1, (len(_FILTER_MASK), _MAX_FILTER_WIDTH, EMBEDDING_DIM)
        )
        filters[:, :, 0] += 1 / _FILTER_MASK.sum(axis=1)
        model = cls(
            embedding_table,
            filters=(filters * _FILTER_MASK).astype(np.float32),
            filter_bias=np.zeros((len(_FILTER_MASK), 1)),
            output=np.full(
                (len(_FILTER_MASK), POOLING_TOP_K),
                8 / len(_FILTER_MASK) / POOLING_TOP_K,
            ),
            output_bias=np.array([-4.0]),
        )
        for epoch in range(epochs):
            for index in rng.permutation(len(examples)):
                model._learn(examples[index], labels[index], rate / (1 + epoch))
        return model

    def probability(self, text: str) -> float:
        """Return the probability that the full text has label 1."""
        words = tokenize(text)
        top_activations = np.full(self.output.shape, -np.inf, np.float32)
        for start in range(0, len(words), _STEP):
            windows = self._windows(
                compute_embedding_indices(
                    words[start : start + _STEP + _MAX_FILTER_WIDTH - 1]
                )
            )[:_STEP]
            top_activations, _ = _max_pool(
                np.hstack([top_activations, self._responses(windows)])
            )
        return self._decide(np.maximum(top_activations + self.filter_bias, 0))

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Return a sliding window of embeddings starting at each word, zero-padded after the last word."""
        embeddings = np.zeros(
            (rows.shape[1] + _MAX_FILTER_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        self.table.take(rows, axis=0).sum(axis=0, out=embeddings[: rows.shape[1]])
        return np.hstack(
            [
                embeddings[offset : offset + rows.shape[1]]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return self.filters.reshape(len(self.filters), -1) @ windows.T

    def _decide(self, pooled: np.ndarray) -> float:
        return float(sigmoid(np.vdot(pooled, self.output) + self.output_bias[0]))

    def _learn(self, rows: np.ndarray, label: int, rate: float) -> None:
        """Run one SGD step on one text. Each filter's gradient flows through the windows selected by max pooling."""
        if not rows.size:
            return
        windows = self._windows(rows)
        top_activations, top_positions = _max_pool(self._responses(windows))
        pooled = np.maximum(top_activations + self.filter_bias, 0)

        step = rate * (label - self._decide(pooled))
        activation_updates = (step * self.output * (pooled > 0)).astype(np.float32)
        word_positions = top_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        active_mask = (
            (word_positions < rows.shape[1])
            & _FILTER_MASK[:, None, :, 0]
            & (pooled > 0)[:, :, None]
        )
        embedding_updates = np.zeros((rows.shape[1], EMBEDDING_DIM), np.float32)
        np.add.at(
            embedding_updates,
            word_positions[active_mask],
            (activation_updates[:, :, None, None] * self.filters[:, None])[active_mask],
        )
        has_update = embedding_updates.any(axis=1)
        np.add.at(self.table, rows[:, has_update], embedding_updates[has_update])
        self.filters[...] += (
            activation_updates[:, None] @ windows[top_positions]
        ).reshape(self.filters.shape) * _FILTER_MASK
        self.filter_bias[...] += activation_updates.sum(axis=1, keepdims=True)
        self.output[...] += step * pooled
        self.output_bias[...] += step


def _max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's top k activations in descending order, and their positions. Mutates `activations`."""
    filter_indices = np.arange(len(activations))
    values = []
    positions = []
    for _ in range(POOLING_TOP_K):
        positions.append(activations.argmax(axis=1))
        values.append(activations[filter_indices, positions[-1]])
        activations[filter_indices, positions[-1]] = -np.inf
    return np.stack(values, axis=1), np.stack(positions, axis=1)


def _estimate_trigger_probabilities(
    examples: Sequence[np.ndarray], labels: Sequence[int], rounds: int = 4
) -> np.ndarray:
    """Initialise one embedding dimension from the probability that each table row alone makes a text positive.

    Max pooling passes the gradient to only a few words, so with random initialisation it rarely finds the predictive
    ones in a long text. A noisy-OR model, fitted by expectation maximisation, identifies them up front. Fitting
    stops early, before it collapses onto just one of the words that explain a text's label.
    """
    table_size = 1 << EMBEDDING_HASH_BITS
    document_frequencies = np.zeros(table_size)
    positives = []
    for rows, label in zip(examples, labels):
        rows = np.sort(rows, axis=None)
        rows = rows[np.diff(rows, prepend=-1) != 0]
        document_frequencies[rows] += 1
        if label and len(rows):
            positives.append(rows)
    probabilities = np.full(table_size, 1e-3)
    for _ in range(rounds):
        posterior_ratios = np.zeros(table_size)
        for rows in positives:
            posterior_ratios[rows] -= 1 / np.expm1(np.log1p(-probabilities[rows]).sum())
        probabilities *= posterior_ratios / (
            document_frequencies + _NEGATIVE_PSEUDOCOUNT
        )
    return np.sqrt(probabilities).astype(np.float32)
