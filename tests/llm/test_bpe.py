"""Check that BPE encoding matches tiktoken and that decoding restores the original text."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import bpe, jobs
from tests.llm.corpus import index_by_doc_id, make_documents, read_sample_table, sha256
from tests.support import make_df

BYTE_TOKEN_IDS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *"aasthe 'lld  \n\t\r0123!?-éß漢😀 \u0085 \x1c\x00́",
    "'re",
    "<|endoftext|>",
]


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(texts)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(
    vocabulary, library_encoding, texts
):
    assert encode_texts(vocabulary, texts) == [
        library_encoding.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(*vocabulary.encode(texts)).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("length", [2, 3, 64, 65, 511, 512, 513, 20_000])
def test_encoding_matches_tiktoken_at_and_beyond_matrix_width_boundaries(
    vocabulary, library_encoding, length
):
    texts = [
        "a" * length,
        "=" * length,
        " " * length,
        "".join(random.Random(length).choices("etaoin", k=length)),
    ]

    assert encode_texts(vocabulary, texts) == [
        library_encoding.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, library_encoding, plane
):
    characters = [
        chr(code_point)
        for code_point in range(plane << 16, (plane + 1) << 16)
        if not 0xD800 <= code_point < 0xE000
    ]
    # After a letter or a number, 's is one token. After a symbol, the apostrophe is grouped with the symbol instead.
    texts = [f"{character}'s" for character in characters]

    actual = zip(texts, encode_texts(vocabulary, texts))

    assert [
        ascii(text)
        for text, ids in actual
        if ids != library_encoding.encode_ordinary(text)
    ] == []


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    small_vocabulary = bpe.Vocabulary(
        BYTE_TOKEN_IDS | {b"bc": 256, b"ab": 257, b"aa": 258}
    )

    assert encode_texts(small_vocabulary, ["abc", "aaa", "aab"]) == [
        [97, 256],
        [258, 97],
        [97, 257],
    ]


def test_piece_in_vocabulary_is_encoded_without_merges():
    assert encode_texts(
        bpe.Vocabulary(BYTE_TOKEN_IDS | {b"xyz": 256}), ["xyz", "xyzz"]
    ) == [[256], [120, 121, 122, 122]]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("id_type", [bpe.UINT16, bpe.UINT32])
def test_stored_token_ids_decode_to_original_text(spark, vocabulary, id_type):
    texts = ["Hello, wörld!\n", "", None, "漢字 " * 50_000]

    tokens_df = bpe.encode(make_documents(spark, texts), vocabulary, id_type).drop(
        "text"
    )
    actual = index_by_doc_id(bpe.decode(tokens_df, vocabulary, id_type))

    assert [actual[doc_id]["decoded"].decode() for doc_id in range(4)] == [
        text or "" for text in texts
    ]
    assert all(
        len(row["token_ids"]) == row["n_tokens"] * id_type.itemsize
        for row in actual.values()
    )


def test_null_token_ids_decode_to_empty_bytes(spark, vocabulary):
    assert (
        bpe.decode(make_df(spark, [(None,)], "token_ids binary"), vocabulary)
        .first()
        .decoded
        == b""
    )


def test_job_matches_tiktoken_on_sample(spark, sample, library_encoding):
    expected = {}
    for row in read_sample_table(sample, "documents"):
        ids = np.array(library_encoding.encode_ordinary(row["text"]), "<u4")
        expected[row["doc_id"]] = [
            row["doc_id"],
            len(ids),
            sha256(ids.tobytes()),
            sha256(row["text"]),
        ]

    actual = index_by_doc_id(jobs.bpe_round_trip(spark, str(sample)))

    assert {doc_id: list(row.values()) for doc_id, row in actual.items()} == expected
