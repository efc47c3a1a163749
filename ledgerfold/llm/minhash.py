"""Shingling, MinHash half keys, and exact Jaccard comparison within a bounded block of shingle sets."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from ledgerfold.llm.arrays import mix64

# Process shingles in chunks of this size to limit memory usage on long texts.
_STEP = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent` percent. Each text gets `collections` half keys of `hashes_per_collection` minhashes, and each pair
    of half keys forms its key in one hash table (tensoring; Andoni and Indyk, 2006). The defaults therefore build
    190 tables of six minhashes from 60 minhashes instead of 1,140.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 20
    hashes_per_collection: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no LSH bucket: by default 1.3e-5 at 0.8 and 2.5e-10 at 0.9."""
        collision_prob = similarity**self.hashes_per_collection
        return (1 - collision_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * collision_prob
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than `shingle_words`
        words yields a single shingle, or an empty array if it has no words.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        if not width:
            return word_hashes
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Combine each collection's minhashes into one half key. An empty set yields no keys."""
        if not len(shingles):
            return shingles.view(np.int64)
        multipliers = mix64(np.arange(self.collections * self.hashes_per_collection))[
            :, None
        ] | np.uint64(1)
        starts = range(0, len(shingles), _STEP)
        minhashes = np.min(
            [
                (multipliers * shingles[start : start + _STEP]).min(axis=1)
                for start in starts
            ],
            axis=0,
        )
        return mix64(minhashes).reshape(self.collections, -1).sum(axis=1).view(np.int64)

    def linked(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of pairs that meet the Jaccard threshold. All sets must be non-empty."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        shingles, set_indices = (
            shingles[order],
            np.repeat(np.arange(len(shingle_sets)), sizes)[order],
        )
        equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1]])
        is_shared = equals_previous | np.roll(equals_previous, -1)
        set_indices = set_indices[is_shared]
        columns = np.cumsum(~equals_previous[is_shared]) - 1

        intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start in range(0, columns.max(initial=-1) + 1, _STEP):
            chunk = slice(*np.searchsorted(columns, [start, start + _STEP]))
            incidence = np.zeros(
                (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
            )
            incidence[set_indices[chunk], columns[chunk] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersection_sizes >= self.min_percent * (
            sizes[:, None] + sizes - intersection_sizes
        )
