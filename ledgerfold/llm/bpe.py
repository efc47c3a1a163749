"""Byte-level BPE encoding and decoding with a given rank table.

A regex pre-tokenizes texts into pieces. The distinct pieces of a batch are bucketed by length, and each
bucket becomes a padded matrix of token ids. In each iteration, every row merges its leftmost lowest-ranked
pair, the remaining tokens shift left, and finished rows are removed from the matrix.

Token ids are stored as little-endian integers in a binary column, which Spark transfers far more cheaply than arrays.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgerfold.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerfold.llm.batches import add_arrow_columns, whole_text
from ledgerfold.llm.pieces import SPLIT_PATTERN, PreTokenizer

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

UINT16, UINT32 = np.dtype("<u2"), np.dtype("<u4")

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max

# Merging a row is quadratic in its width, so the rare longer pieces use a heap with the same merge rule.
_MAX_MATRIX_WIDTH = 512


class _PairRanks:
    """An open-addressing hash table mapping token id pairs to their merged token, with vectorized lookups."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        for (key, rank), slot in zip(
            merges.items(), self._home(np.fromiter(merges, np.int64)).tolist()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary mapping byte strings to ranks, which also serve as token ids. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "A vocabulary needs a token for every byte, and ranks that count up from 0"
            )
        self._ranks = dict(ranks)
        self._split = PreTokenizer(pattern)
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = _PairRanks(ranks)

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. The default file is in `TOKENIZER_DIR`."""
        path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (
            line.rpartition(b" ") for line in path.read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def __len__(self) -> int:
        return len(self._ranks)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        pieces, piece_offsets = self._split(texts)
        pieces = pieces.dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        return (
            ids[concat_ranges(starts[indices], counts[indices])],
            lengths_to_offsets(counts[indices])[piece_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to bytes. An out-of-vocabulary id raises `IndexError`."""
        data, token_offsets = bytes_and_offsets(self._tokens.take(ids))
        return binary_array(data, token_offsets[offsets])

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an id buffer with each piece's start offset and token count. Merged ids overwrite its byte ids."""
        data, offsets = bytes_and_offsets(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)

        piece_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        is_token = piece_ids != _NO_RANK
        ids[starts[is_token]], counts[is_token] = piece_ids[is_token], 1

        widths = 1 << np.ceil(np.log2(counts)).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= _MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width + 1), _NO_RANK, np.int32)
            matrix[np.arange(width + 1) < counts[bucket, None]] = ids[
                concat_ranges(starts[bucket], counts[bucket])
            ]
            for finished, merged in self._merge_rows(bucket, matrix):
                counts[finished] = (merged != _NO_RANK).sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged[
                    merged != _NO_RANK
                ]
        for piece_idx in np.flatnonzero(widths > _MAX_MATRIX_WIDTH):
            merged = self._merge_on_heap(pieces[piece_idx].as_py())
            (
                ids[starts[piece_idx] : starts[piece_idx] + len(merged)],
                counts[piece_idx],
            ) = merged, len(merged)
        return ids, starts, counts

    def _merge_rows(
        self, row_ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding the row ids and rows that finish in each iteration.

        Every row ends in padding. `ranks[row, i]` is the rank of the pair that starts at column i.
        """
        ranks = self._pair_ranks(matrix, np.roll(matrix, -1, axis=1))
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(row_ids)), pos]
            can_merge = token != _NO_RANK
            if not can_merge.all():
                yield row_ids[~can_merge], matrix[~can_merge]
                row_ids, matrix, ranks, pos, token = (
                    array[can_merge] for array in (row_ids, matrix, ranks, pos, token)
                )

            is_prefix = np.arange(matrix.shape[1] - 1) <= pos[:, None]
            matrix = np.where(is_prefix, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(is_prefix, ranks[:, :-1], ranks[:, 1:])
            row = np.arange(len(row_ids))
            matrix[row, pos] = token
            ranks[row, pos] = self._pair_ranks(token, matrix[row, pos + 1])
            # At column 0, `pos - 1` wraps around to the padding, which never merges.
            ranks[row, pos - 1] = self._pair_ranks(matrix[row, pos - 1], token)

    def _merge_on_heap(self, piece: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_merge_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if piece[start:end] in self._ranks:
                    heapq.heappush(
                        heap, (self._ranks[piece[start:end]], start, boundary, end)
                    )

        for boundary in range(1, len(piece)):
            push_merge_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                start_by_end.get(boundary) == start
                and end_by_start.get(boundary) == end
            ):
                del start_by_end[boundary], end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_merge_candidate(start)
                push_merge_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, id_type: np.dtype = UINT32
) -> DataFrame:
    """Add `n_tokens` and `token_ids`, with ids packed as `id_type` integers. Null or empty text has no tokens.

    Texts are never truncated. Each row, including duplicates, is encoded independently without a shuffle.
    Other columns pass through unless an output column has the same name.
    """
    if len(vocabulary) > np.iinfo(id_type).max + 1:
        raise ValueError(f"{len(vocabulary)} token ids do not fit into {id_type}")

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = vocabulary.encode(texts.to_pylist())
        return np.diff(offsets), binary_array(ids.astype(id_type), offsets)

    return add_arrow_columns(
        docs, "n_tokens long, token_ids binary", encode_batch, whole_text()
    )


def decode(
    tokens: DataFrame, vocabulary: Vocabulary, id_type: np.dtype = UINT32
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null ids decode to empty bytes.

    The result is binary because a token boundary may fall inside a multi-byte character.
    """

    def decode_batch(token_ids: pa.Array) -> tuple:
        data, offsets = bytes_and_offsets(token_ids)
        return (vocabulary.decode(data.view(id_type), offsets // id_type.itemsize),)

    return add_arrow_columns(
        tokens, "decoded binary", decode_batch, coalesce("token_ids", lit(b""))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode with 32-bit ids, using one Python worker instead of two."""

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids, offsets = vocabulary.encode(texts.to_pylist())
        return (
            np.diff(offsets),
            binary_array(ids.astype(UINT32), offsets),
            vocabulary.decode(ids, offsets),
        )

    return add_arrow_columns(
        docs,
        "n_tokens long, token_ids binary, decoded binary",
        round_trip_batch,
        whole_text(),
    )
