"""Tests for the cuckoo filter, the digest index and exact deduplication."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from ledgerfold.llm import exact_duplicates, jobs
from ledgerfold.llm.cuckoo import CuckooFilter
from ledgerfold.llm.exact_duplicates import (
    DigestIndex,
    mark_exact_duplicates,
    filter_new_documents,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, read_sample_table, sha256
from tests.support import to_multiset, make_df

KEYS = np.arange(-10_000, 10_000)
PARAMETRIZE_PROBE_STRATEGIES = pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "at shards"]
)


def test_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo = CuckooFilter(bytes(CuckooFilter.of(KEYS)))

    assert cuckoo.contains(KEYS).all()
    assert cuckoo.contains(np.arange(10_000, 210_000)).mean() < 0.0005


def test_filter_deletes_only_given_keys():
    cuckoo = CuckooFilter.of(KEYS)

    cuckoo.delete(KEYS[::2])
    assert (
        cuckoo.contains(KEYS[1::2]).all() and cuckoo.contains(KEYS[::2]).mean() < 0.001
    )

    cuckoo.delete(KEYS[1::2])
    assert cuckoo.load == 0


def test_filter_reaches_90_percent_load_before_overflow():
    cuckoo = CuckooFilter(bytes(2 * 4096))

    assert cuckoo.insert(KEYS[:3700]) and cuckoo.contains(KEYS[:3700]).all()
    assert not cuckoo.insert(KEYS[3700:4200])


@PARAMETRIZE_PROBE_STRATEGIES
def test_index_tracks_inserts_and_deletes_across_resharding(spark, tmp_path, limits):
    def collect_hits(index):
        return {
            row.text
            for row in index.probe(make_documents(spark, ["a", "b", "c", *extra_texts]))
            .filter("hit")
            .collect()
        }

    extra_texts = [f"text {i}" for i in range(300)]
    initial_index = DigestIndex.empty(spark, shard_keys=100, **limits).insert(
        make_documents(spark, ["a", "a", "b"])
    )
    resharded_index = initial_index.insert(
        make_documents(spark, extra_texts[:60])
    ).insert(make_documents(spark, extra_texts[60:]))
    resharded_index.save(str(tmp_path / "index"))
    index_after_delete = DigestIndex.load(
        spark, str(tmp_path / "index"), **limits
    ).delete(make_documents(spark, ["a", "b", "c"]))

    assert (
        initial_index.n_shards,
        resharded_index.n_shards,
        index_after_delete.n_shards,
    ) == (1, 4, 4)
    assert collect_hits(initial_index) == {"a", "b"}
    assert collect_hits(resharded_index) == {"a", "b", *extra_texts}
    assert collect_hits(index_after_delete) == {"a", *extra_texts}
    assert collect_hits(resharded_index.repeated()) == {"a"}


@PARAMETRIZE_PROBE_STRATEGIES
def test_keeps_largest_id_per_duplicate_group(spark, limits):
    pairs = [
        (1, "a"),
        (5, "a"),
        (5, "a"),
        (None, "a"),
        (2, "A"),
        (3, "a "),
        (4, None),
        (6, ""),
        (None, "z"),
    ]
    docs = make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        DOCUMENT_SCHEMA,
    )

    marked = mark_exact_duplicates(
        docs, DigestIndex.empty(spark, **limits).insert(docs)
    )

    assert to_multiset(
        marked.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(
        [
            *[(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True), (None, 5, 4, False)],
            *[
                (2, 2, 1, True),
                (3, 3, 1, True),
                (4, 6, 2, False),
                (6, 6, 2, True),
                (None, None, 1, True),
            ],
        ]
    )


def test_digest_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "_digest", lambda: length("text").cast("long")
    )
    corpus = make_documents(spark, ["ab", "cd", "ab", "xyz"])
    index = DigestIndex.empty(spark).insert(corpus)

    marked = mark_exact_duplicates(corpus, index)
    new_docs = filter_new_documents(
        make_documents(spark, ["cd", "ef", "long"]), corpus, index
    )

    assert to_multiset(marked.select("doc_id", "keep_id")) == to_multiset(
        [(0, 2), (1, 1), (2, 2), (3, 3)]
    )
    assert to_multiset(new_docs.select("text")) == to_multiset([("ef",), ("long",)])


def test_job_matches_python_grouping_on_sample(spark, sample):
    groups = defaultdict(list)
    for row in read_sample_table(sample, "documents"):
        groups[row["text"]].append(row["doc_id"])

    assert to_multiset(jobs.exact_duplicates(spark, str(sample))) == to_multiset(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    )
