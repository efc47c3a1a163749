"""Test that sequence packing uses best-fit decreasing and preserves every token."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerfold.llm import bpe, jobs, packing
from tests.llm.corpus import read_sample_table
from tests.support import to_multiset, to_dicts, make_df

PAD_ID = 99_999


def make_tokens_df(spark, rows):
    serialized_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return make_df(spark, serialized_rows, "doc_id long, token_ids binary")


def validate_and_unpack(sequences, pad_id, id_type):
    """Validate each sequence's padding and position IDs, then return the token IDs for each document."""
    chunks_by_doc = defaultdict(list)
    for row in sequences:
        ids, positions = (
            np.frombuffer(row[column], id_type).tolist()
            for column in ("input_ids", "position_ids")
        )
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert set(ids[row["n_tokens"] :]) <= {pad_id} and not any(
            positions[row["n_tokens"] :]
        )
        bounds = pairwise(row["cu_seqlens"])
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], bounds, strict=True
        ):
            assert positions[start:end] == list(range(end - start))
            chunks_by_doc[doc_id].append((offset, ids[start:end]))
    return {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=60), st.just(size)
        )
    )
)
def test_best_fit_tree_matches_linear_search(case):
    lengths, capacity = case
    remaining_capacities = []
    for length, bin_index in zip(
        lengths, packing.assign_best_fit(lengths, capacity), strict=True
    ):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if not candidates:
            remaining_capacities.append(capacity)
        assert remaining_capacities[bin_index] == min(candidates, default=capacity)
        remaining_capacities[bin_index] -= length


def test_written_sequences_match_expected_matrices(spark, tmp_path):
    rows = [
        (1, range(10, 21)),
        (2, range(30, 35)),
        (3, range(40, 46)),
        (4, [50]),
        (5, []),
        (6, None),
    ]

    written = packing.write_sequences(
        packing.pack(make_tokens_df(spark, rows), PAD_ID, 8), str(tmp_path / "packed")
    )

    stored = (
        pq.read_table(tmp_path / "packed")
        .sort_by("row")
        .combine_chunks()
        .to_batches()[0]
    )
    assert packing.as_matrix(stored["input_ids"], 8).tolist() == [
        [10, 11, 12, 13, 14, 15, 16, 17],
        [40, 41, 42, 43, 44, 45, 50, PAD_ID],
        [30, 31, 32, 33, 34, 18, 19, 20],
    ]
    assert packing.as_matrix(stored["position_ids"], 8)[1:].tolist() == [
        [0, 1, 2, 3, 4, 5, 0, 0],
        [0, 1, 2, 3, 4, 0, 1, 2],
    ]
    assert stored["cu_seqlens"].to_pylist() == [[0, 8], [0, 6, 7], [0, 5, 8]]
    assert stored["doc_ids"].to_pylist() == [[1], [3, 4], [2, 1]]
    assert stored["doc_offsets"].to_pylist() == [[0], [0, 0], [0, 8]]
    assert written.count() == 3


def test_sharded_packing_is_lossless_and_independent_of_input_partitioning(spark):
    rows = [
        (doc_id, list(range(doc_id, doc_id + 1 + doc_id * 7 % 40)))
        for doc_id in range(200)
    ] + [(None, [1] * 99)]

    packed = packing.pack(make_tokens_df(spark, rows), PAD_ID, 16, shards=5)

    assert validate_and_unpack(to_dicts(packed), PAD_ID, bpe.UINT32) == dict(rows)
    assert to_multiset(packed) == to_multiset(
        packing.pack(
            make_tokens_df(spark, rows[::-1]).repartition(3), PAD_ID, 16, shards=5
        )
    )


def test_duplicate_row_is_packed_twice(spark):
    (row,) = to_dicts(packing.pack(make_tokens_df(spark, [(1, [7, 8])] * 2), PAD_ID, 4))

    assert (row["doc_ids"], np.frombuffer(row["input_ids"], "<u4").tolist()) == (
        [1, 1],
        [7, 8, 7, 8],
    )


def test_rejects_pad_id_that_overflows_id_type(spark):
    with pytest.raises(ValueError, match="must fit"):
        packing.pack(make_tokens_df(spark, []), PAD_ID, id_type=bpe.UINT16)


def test_job_packs_entire_sample_with_under_one_percent_padding(
    spark, sample, library_encoding
):
    rows = read_sample_table(sample, "documents")
    expected = {
        row["doc_id"]: library_encoding.encode_ordinary(row["text"]) for row in rows
    }

    sequences = to_dicts(jobs.packed_sequences(spark, str(sample)))

    assert validate_and_unpack(sequences, 50_256, bpe.UINT16) == expected
    assert sum(len(row["doc_ids"]) for row in sequences) == sum(
        -(-len(ids) // 2048) for ids in expected.values()
    )
    assert sum(row["n_tokens"] for row in sequences) > 0.99 * 2048 * len(sequences)
