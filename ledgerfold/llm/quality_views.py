"""Feature extraction for the two quality classifiers, and the logistic regression model that both use.

The content view covers a document's words but not its layout. The metadata view covers its source, size and
layout, but not its words.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from ledgerfold.llm.labelled import sigmoid

# Features are stored for every document, so use half precision to save space.
FEATURE_TYPE = np.dtype("<f2")

_WORD_BUCKETS, _FIELD_BUCKETS = 128, 48
CONTENT_WIDTH = 11 + _WORD_BUCKETS
METADATA_WIDTH = 8 + _FIELD_BUCKETS

# Byte classes: 1 = uppercase, 2 = digit, 3 = common punctuation, 4 = other ASCII symbol, 0 = anything else.
_BYTE_CLASS = np.zeros(256, np.intp)
_BYTE_CLASS[ord("!") : ord("~") + 1] = 4
_BYTE_CLASS[ord("a") : ord("z") + 1] = 0
_BYTE_CLASS[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASS[ord("0") : ord("9") + 1] = 2
_BYTE_CLASS[list(b".,;:'\"()-?")] = 3


def extract_content_features(text: bytes) -> np.ndarray:
    """Return repetition, word length and character class statistics, followed by a hashed bag of words."""
    words = text.lower().split()
    if not words:
        return np.zeros(CONTENT_WIDTH, FEATURE_TYPE)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = np.unique(hashes, return_counts=True)[1]
    bigram_hashes = np.sort(hashes[:-1] * np.uint64(3) + hashes[1:])
    byte_counts = np.bincount(
        _BYTE_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    word_stats = [
        len(word_counts),
        word_counts.max() - 1,
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]),
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 20),
    ]
    bag_of_words = np.bincount(
        (hashes % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    text_stats = [
        np.divide(word_stats, len(words)),
        [np.log(lengths.mean())],
        np.sqrt(byte_counts[1:] / lengths.sum()),
    ]
    return np.concatenate([*text_stats, np.sqrt(bag_of_words / len(words))]).astype(
        FEATURE_TYPE
    )


def extract_metadata_features(text: bytes, fields: Sequence[str | None]) -> np.ndarray:
    """Return page size, compression ratio and line statistics, followed by hashed fields such as the source."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]
    log_line_lengths = np.log1p([len(line) for line in lines])
    layout = [
        np.log1p(len(text)),
        np.log1p(len(zlib.compress(text, 1))) - np.log1p(len(text)),
        np.log(len(lines)),
        log_line_lengths.mean(),
        log_line_lengths.max(),
        log_line_lengths.std(),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
    ]
    buckets = [
        zlib.crc32(repr(field).encode()) % _FIELD_BUCKETS for field in enumerate(fields)
    ]
    return np.concatenate(
        [layout, np.bincount(np.array(buckets, int), minlength=_FIELD_BUCKETS)]
    ).astype(FEATURE_TYPE)


class Logistic(NamedTuple):
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit by Newton's method on standardised features, with an L2 penalty. With no rows, the model predicts 0.5."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        features = features.astype(np.float64)
        # The constant avoids amplifying features with near-zero variance in the sample.
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        for _ in range(25):
            probabilities = sigmoid(design @ weights)
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            hessian = weighted_design.T @ weighted_design + penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - penalty * weights
            )
            weights += step
            if np.abs(step).max() < 1e-3:
                break
        return cls(
            weights[:-1] / scale, float(weights[-1] - mean / scale @ weights[:-1])
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return (features * self.weights).sum(axis=1) + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a copy of this model calibrated on held-out rows with Platt scaling."""
        (slope,), shift = Logistic.fit(
            self.logits(features)[:, None], labels, penalty=0.1
        )
        return Logistic(self.weights * slope, self.intercept * slope + shift)
