"""Pack token ids into fixed-length training sequences using best-fit decreasing bin packing.

Unlike concatenating and chunking, this splits a document only if it is longer than a sequence (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Segments are hash-partitioned into shards of bounded size
that are packed independently, so tokens are shuffled once and no single source or document causes skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerfold.llm.bpe import UINT32

SEQUENCE_LENGTH = 2048
TOKENS_PER_SHARD = 8_000_000

_PACKED_SCHEMA = (
    "shard long, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class _FreeSpaceTree:
    """Segment tree that indexes open sequences by free space for best-fit lookups.

    Leaf r is set if a sequence has exactly r tokens of free space. An internal node is set if any leaf below it is.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [False] * (2 * self._first_leaf)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return its id and free space, or None if nothing fits."""
        node = self._first_leaf + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        free_space = node - self._first_leaf
        sequence_id = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequence_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = bool(self._sequences[free_space])
        while node := node // 2:
            self._tree[node] = self._tree[2 * node] or self._tree[2 * node + 1]


def assign_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Assign each length in order to the fullest sequence it fits in, or a new one. Return zero-based sequence ids."""
    tree = _FreeSpaceTree(capacity)
    num_sequences = 0
    assignments = []
    for length in lengths:
        sequence_id, free_space = tree.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.add(sequence_id, free_space - length)
        assignments.append(sequence_id)
    return assignments


def compute_num_shards(max_tokens: int | None) -> int:
    """Return the number of shards needed to keep the expected shard size within `TOKENS_PER_SHARD`."""
    return max(1, math.ceil((max_tokens or 0) / TOKENS_PER_SHARD))


def pack(
    tokens: DataFrame,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_type: np.dtype = UINT32,
    shards: int | None = None,
) -> DataFrame:
    """Pack the binary `token_ids` of each `doc_id`, as produced by `bpe.encode`, into one row per sequence.

    `input_ids` is row `row` of the `shard`'s id matrix: `n_tokens` ids, padded with `pad_id` to `sequence_length`.
    `position_ids` resets to 0 for each segment and is 0 in the padding. Both hold integers of `id_type`.
    Segment i spans `cu_seqlens[i]` to `cu_seqlens[i + 1]` and starts at token `doc_offsets[i]` of document
    `doc_ids[i]`, so documents of any length can be reconstructed.

    Null or empty `token_ids` yield no segments, and empty input yields empty output. Duplicate rows are packed once
    per occurrence, a null `doc_id` is treated like any other, and other columns are ignored. Segments of equal
    length are ordered by their ids. If `shards` is omitted, counting the tokens takes an extra pass over the input.
    """
    if sequence_length < 1 or max(pad_id, sequence_length - 1) > np.iinfo(id_type).max:
        raise ValueError(
            f"Sequences need a positive length, and their positions and padding must fit {id_type}"
        )
    id_bytes = id_type.itemsize
    sequence_bytes = sequence_length * id_type.itemsize
    shards = shards or compute_num_shards(
        tokens.agg(F.sum(F.length("token_ids")) / id_bytes).first()[0]
    )
    segments = (
        tokens.filter(F.length("token_ids") > 0)
        .selectExpr(
            "doc_id",
            "token_ids",
            f"explode(sequence(0, length(token_ids) - 1, {sequence_bytes})) AS start",
        )
        .selectExpr(
            "CAST(doc_id AS long)",
            f"start DIV {id_bytes} AS doc_offset",
            f"substr(token_ids, start + 1, {sequence_bytes}) AS ids",
        )
        .selectExpr(
            "*",
            f"length(ids) DIV {id_bytes} AS length",
            f"pmod(xxhash64(*), {shards}) AS shard",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, pad_id, sequence_length, id_type)

    return segments.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def _pack_shard(
    segments: pa.Table, pad_id: int, sequence_length: int, id_type: np.dtype
) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    segments = segments.sort_by([("length", "descending"), *tiebreakers])
    sequence_ids = np.array(
        assign_best_fit(segments["length"].to_pylist(), sequence_length)
    )
    segments = segments.take(np.argsort(sequence_ids, kind="stable"))

    lengths = segments["length"].to_numpy()
    segment_counts = np.bincount(sequence_ids)
    segment_offsets = lengths_to_offsets(segment_counts)
    token_offsets = lengths_to_offsets(lengths)
    sequence_token_offsets = token_offsets[segment_offsets]
    token_mask = np.arange(sequence_length) < np.diff(sequence_token_offsets)[:, None]
    cu_seqlens = token_offsets[concat_ranges(segment_offsets[:-1], segment_counts + 1)]
    cu_seqlens -= np.repeat(sequence_token_offsets[:-1], segment_counts + 1)

    def build_padded_rows(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(token_mask.shape, pad_value, id_type)
        matrix[token_mask] = values
        return binary_array(matrix, np.arange(len(matrix) + 1) * sequence_length)

    positions = np.arange(sequence_length, dtype=id_type)
    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(token_mask)),
            "row": np.arange(len(token_mask), dtype=np.int32),
            "n_tokens": np.diff(sequence_token_offsets).astype(np.int32),
            "input_ids": build_padded_rows(
                bytes_and_offsets(segments["ids"].combine_chunks())[0].view(id_type),
                pad_id,
            ),
            "position_ids": build_padded_rows(
                np.concatenate([positions[:length] for length in lengths]), 0
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(segment_counts + 1), cu_seqlens.astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                segment_offsets, segments["doc_id"].combine_chunks()
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                segment_offsets, segments["doc_offset"].combine_chunks()
            ),
        }
    )


def write_sequences(packed: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences as Parquet and return a DataFrame that reads them back. `output_dir` must not exist."""
    packed.write.options(
        compression="zstd", **{"parquet.enable.dictionary": False}
    ).parquet(output_dir)
    return packed.sparkSession.read.schema(packed.schema).parquet(output_dir)


def as_matrix(
    rows: pa.Array, sequence_length: int = SEQUENCE_LENGTH, id_type: np.dtype = UINT32
) -> np.ndarray:
    """Return a matrix view of a batch of `input_ids` or `position_ids` read from the output files for training."""
    return bytes_and_offsets(rows)[0].view(id_type).reshape(len(rows), sequence_length)
