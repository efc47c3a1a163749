"""Exact, linear-time pruning for LSH buckets of pages that share a template but differ in content.

A shingle is private if it appears in only one group. A document with too many private shingles cannot reach the
similarity threshold with any document outside its group, so those comparisons can be skipped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import binary_array, bytes_and_offsets, lengths_to_offsets
from ledgerfold.llm.batches import iter_slices
from ledgerfold.llm.minhash import SimilarityConfig

# Shingles are hash-partitioned into shards, each corresponding to roughly this many bytes of input text.
_SHARD_TEXT_BYTES = 8 << 20

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("shingle", "<u8"),
        ("doc_id", "<i8"),
        ("group", "<i8"),
        ("size", "<i8"),
        ("common", "?"),
    ]
)


def find_prunable_documents(
    docs: DataFrame, similarity: SimilarityConfig, text_bytes: int
) -> DataFrame:
    """Return the ids in `docs` (`doc_id`, `group`, `text`) that cannot match any input document in another group."""
    num_shards = math.ceil(text_bytes / _SHARD_TEXT_BYTES)

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.to_struct_array()):
                yield _build_shingle_occurrences(
                    *chunk.flatten(), similarity, num_shards
                )

    occurrences = docs.select("text", "doc_id", "group").mapInArrow(
        iter_occurrences, "shard long, sightings binary"
    )
    counts = occurrences.groupBy("shard").applyInArrow(
        _count_private_shingles, "doc_id long, size long, private long"
    )
    totals = counts.groupBy("doc_id", "size").agg(F.sum("private").alias("private"))
    # Never prune an id with multiple texts, because their counts would be conflated.
    single_text_ids = docs.groupBy("doc_id").count().filter("count = 1")
    prunable_docs = totals.filter(
        f"100 * (size - private) < {similarity.min_percent} * size"
    )
    return prunable_docs.join(single_text_ids, "doc_id").select("doc_id")


def _build_shingle_occurrences(
    texts: pa.Array,
    doc_ids: pa.Array,
    groups: pa.Array,
    similarity: SimilarityConfig,
    num_shards: int,
) -> pa.RecordBatch:
    """Build one occurrence record per distinct shingle, packed by shard.

    A shingle shared by multiple documents in this batch is emitted once, flagged `common`, and never counted as
    private. This only loosens the bound, and prevents template shingles from skewing their shards.
    """
    shingle_sets = [similarity.shingles(text) for text in texts.to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles, first_indices, doc_counts = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[first_indices]
    columns = [
        shingles,
        doc_ids.to_numpy()[doc_indices],
        groups.to_numpy()[doc_indices],
        sizes[doc_indices],
        doc_counts > 1,
    ]

    shard_ids = (shingles % num_shards).astype(np.int64)
    occurrences = np.rec.fromarrays(columns, dtype=_OCCURRENCE_DTYPE)[
        np.argsort(shard_ids, kind="stable")
    ]
    unique_shards, lengths = np.unique(shard_ids, return_counts=True)
    return pa.record_batch(
        {
            "shard": unique_shards,
            "sightings": binary_array(occurrences, lengths_to_offsets(lengths)),
        }
    )


def _count_private_shingles(shard: pa.Table) -> pa.Table:
    records = bytes_and_offsets(shard["sightings"].combine_chunks())[0].view(
        _OCCURRENCE_DTYPE
    )
    _, first_indices, shingle_ids = np.unique(
        records["shingle"], return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            shingle_ids,
            records["common"]
            | (records["group"] != records["group"][first_indices][shingle_ids]),
        )
        > 0
    )
    private_records = records[~is_shared[shingle_ids]]
    doc_ids, first_indices, counts = np.unique(
        private_records["doc_id"], return_index=True, return_counts=True
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": private_records["size"][first_indices],
            "private": counts,
        }
    )
