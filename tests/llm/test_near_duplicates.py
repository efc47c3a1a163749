"""Test near-duplicate detection against an all-pairs comparison, including buckets far larger than the block size."""

import random

import numpy as np
import pytest

from ledgerfold.llm import jobs, near_duplicates
from ledgerfold.llm.minhash import SimilarityConfig
from ledgerfold.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    index_by_doc_id,
    components_by_brute_force,
    make_documents,
    random_text,
    read_sample_table,
    shingle_set,
    random_words,
)
from tests.support import to_multiset, make_df

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def collect_component_ids(df):
    return {doc_id: row["component_id"] for doc_id, row in index_by_doc_id(df).items()}


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"new{rng.random()}"
    return " ".join(edited)


def test_half_key_collision_rate_matches_theory():
    def count_matching_keys(seed):
        shingles = BIGRAM_SIMILARITY.shingles(random_text(101, seed).encode())[
            np.random.default_rng(seed).permutation(100)
        ]
        return np.sum(
            BIGRAM_SIMILARITY.half_keys(shingles[:90])
            == BIGRAM_SIMILARITY.half_keys(shingles[10:])
        )

    counts = np.array([count_matching_keys(seed) for seed in range(2000)])

    assert counts.mean() == pytest.approx(20 * 0.8**3, rel=0.02)
    assert counts.var() == pytest.approx(20 * 0.8**3 * (1 - 0.8**3), rel=0.15)
    assert BIGRAM_SIMILARITY.miss_probability(0.8) == pytest.approx(1.3e-5, rel=0.02)
    assert BIGRAM_SIMILARITY.miss_probability(0.9) == pytest.approx(2.5e-10, rel=0.02)


def test_inclusive_threshold_and_short_or_empty_texts(spark):
    texts = [
        "a b c d e f",
        "A\tb c\nd  e",
        "p q r s t",
        "p q r s",
        "one",
        " ONE ",
        "É",
        "é",
        "",
        " ",
        None,
    ]

    result = find_near_duplicates(make_documents(spark, texts), BIGRAM_SIMILARITY)

    shingle_counts = [5, 4, 4, 3, 1, 1, 1, 1, 0, 0, 0]
    component_ids = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]
    assert to_multiset(result) == to_multiset(
        [
            (doc_id, shingle_counts[doc_id], component_id, doc_id == component_id)
            for doc_id, component_id in enumerate(component_ids)
        ]
    )


@pytest.mark.parametrize(("width", "block_documents"), [(2, 256), (2, 6), (5, 16)])
def test_clusters_chains_and_templates_match_brute_force(spark, width, block_documents):
    rng = random.Random(7)
    base_words = random_words(120, 1)
    chain_words = random_words(700, 2)
    template = random_text(80, 3)
    texts = [
        apply_random_edits(base_words, rng.choice([0, 1, 2, 4, 6, 7, 9]), rng)
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        f"{template} {random_text(rng.choice([3, 14, 18, 25, 30]), seed)}"
        for seed in range(100, 250)
    ]
    texts += [random_text(50, seed) for seed in range(300, 330)]
    rng.shuffle(texts)

    result = find_near_duplicates(
        make_documents(spark, texts),
        SimilarityConfig(shingle_words=width),
        block_documents,
    )

    assert collect_component_ids(result) == components_by_brute_force(
        dict(enumerate(texts)), width
    )


def test_hot_buckets_have_bounded_block_size_and_replication(spark, monkeypatch):
    rng = random.Random(1)
    base_words = random_words(150, 1)
    template = random_text(90, 2)
    texts = [apply_random_edits(base_words, 1, rng) for _ in range(1500)]
    texts += [f"{template} {random_text(25, seed)}" for seed in range(10, 1510)]
    original_links_in_blocks = near_duplicates._links_in_blocks
    block_sizes = []

    def spy_links_in_blocks(blocks, similarity):
        block_sizes.extend(
            row["count"] for row in blocks.groupBy("cell", "block").count().collect()
        )
        return original_links_in_blocks(blocks, similarity)

    monkeypatch.setattr(near_duplicates, "_links_in_blocks", spy_links_in_blocks)

    component_ids = collect_component_ids(
        find_near_duplicates(
            make_documents(spark, texts), BIGRAM_SIMILARITY, block_documents=32
        )
    )

    assert component_ids == {
        doc_id: 0 if doc_id < 1500 else doc_id for doc_id in range(3000)
    }
    assert max(block_sizes) <= 3 * 32 and sum(block_sizes) <= 5 * len(texts)


@pytest.mark.parametrize("most_ids", [0, 100], ids=["ids shuffled", "ids broadcast"])
def test_keeps_null_ids_and_treats_duplicate_rows_consistently(
    spark, monkeypatch, most_ids
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", most_ids)
    text = random_text(60, 1)
    pairs = [
        (None, text),
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (5, None),
    ]

    deduplicated = drop_near_duplicates(
        make_df(
            spark,
            [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
            DOCUMENT_SCHEMA,
        )
    )

    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(None, text), (3, text), (3, text), (5, None)]
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = random_text(30_000, 1)
    suffix = random_text(30_000, 2)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {random_text(30_000, 3)}",
        f"{random_text(5000, 4)} {prefix} {suffix}",
    ]

    assert collect_component_ids(
        find_near_duplicates(make_documents(spark, texts))
    ) == {0: 0, 1: 1, 2: 0}


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample, "documents")
    }

    assert to_multiset(jobs.near_duplicates(spark, str(sample))) == to_multiset(
        [
            (
                doc_id,
                len(shingle_set(texts[doc_id], 2)),
                component_id,
                doc_id == component_id,
            )
            for doc_id, component_id in components_by_brute_force(texts, 2).items()
        ]
    )
