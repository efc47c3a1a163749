"""Test every operator and pipeline stage with nulls, long texts, duplicates, column name conflicts and empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerfold.llm import bpe, packing, toxicity
from ledgerfold.llm.boilerplate import remove_boilerplate
from ledgerfold.llm.decontamination import find_contamination
from ledgerfold.llm.exact_duplicates import mark_exact_duplicates
from ledgerfold.llm.jobs import read_table
from ledgerfold.llm.near_duplicates import find_near_duplicates
from ledgerfold.llm.passages import remove_repeated_passages
from ledgerfold.llm.personal_data import find_personal_data
from ledgerfold.llm.quality import score_quality
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    random_text,
)
from tests.support import to_dicts, make_df

ROWS = [
    (None, None, None, None, None),
    (None, "no id", "en", "a", 5),
    (1, "", "en", "a", 0),
    (2, " \n\t", None, "a", 3),
    *[(3, "Twice the same row.\n\x00😀", "de", None, None)] * 2,
    (4, "Twice the same row.\n\x00😀", "de", "b", 22),
    (5, random_text(40_000, seed=1), "en", "a", 1),
    (-(2**63), "x" * 100_000, "en", "a", 1),
    *[(doc_id, random_text(20, doc_id), "en", "a", 1) for doc_id in range(10, 30)],
]

CONFLICTING_COLUMN_NAMES = """
    SCORE threshold rejected language site boilerplate document firsts number digest digests hit hit_digest bucket
    content metadata keep_id group_size Kept n_tokens token_ids decoded start length shard ids n_words n_hit item_ids
    passages contaminated findings masked_text removed_spans label toxic quality cell group halves component_id count
    _right_0 _right_1 input_0 col odd.name
""".split()

STEPS = {
    "packing": lambda spark, docs, folder: packing.pack(
        bpe.encode(docs, bpe.Vocabulary.from_file()), 50_256
    ),
    "contamination": lambda spark, docs, folder: find_contamination(
        docs, read_table(spark, folder, "benchmark")
    ),
    "round trip": lambda spark, docs, folder: bpe.round_trip(
        docs, bpe.Vocabulary.from_file()
    ),
    "passages": lambda spark, docs, folder: remove_repeated_passages(docs),
    "personal data": lambda spark, docs, folder: find_personal_data(docs),
    "quality": lambda spark, docs, folder: score_quality(
        docs, read_table(spark, folder, "labels")
    ),
    "toxicity": lambda spark, docs, folder: toxicity.classify_toxicity(
        docs, read_table(spark, folder, "labels")
    ),
    "boilerplate": lambda spark, docs, folder: remove_boilerplate(docs),
    "exact duplicates": lambda spark, docs, folder: mark_exact_duplicates(docs),
    "near duplicates": lambda spark, docs, folder: find_near_duplicates(docs),
} | {f"stage {name}": stage for name, stage in corpus_pipeline.STAGES}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-corpus")
    labels = [
        (None, 1, 1),
        (1, None, None),
        (2, 0, 1),
        (3, 1, 0),
        (3, 0, 0),
        (99, 1, 1),
    ]
    labels += [(doc_id, doc_id % 2, 0) for doc_id in range(10, 25)]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{path}/labels.parquet")
    make_df(
        spark,
        [(1, None), (2, ""), (None, "no id"), *[(3, "same")] * 2],
        BENCHMARK_SCHEMA,
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("name", STEPS)
def test_conflicting_column_names_do_not_change_edge_case_results(spark, folder, name):
    docs = make_df(spark, ROWS, DOCUMENT_SCHEMA)

    baseline = STEPS[name](spark, docs, folder)
    with_conflicts = STEPS[name](
        spark,
        docs.withColumns({column: lit("extra") for column in CONFLICTING_COLUMN_NAMES}),
        folder,
    )

    expected = to_dicts(baseline)
    actual = to_dicts(with_conflicts)
    assert sorted(
        repr([row[column] for column in baseline.columns]) for row in actual
    ) == sorted(repr(list(row.values())) for row in expected)
    assert len({column.lower() for column in with_conflicts.columns}) == len(
        with_conflicts.columns
    )
    if not name.startswith(("stage", "packing")):
        assert len(expected) == len(ROWS)
    if "lang" in baseline.columns and not name.startswith("stage"):
        assert {
            actual[0][column]
            for column in CONFLICTING_COLUMN_NAMES
            if column.lower() not in baseline.columns
        } == {"extra"}


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_no_rows(spark, folder, name):
    assert (
        STEPS[name](spark, make_df(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
    )


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The invalid UTF-8 byte is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")

    assert (
        bpe.round_trip(docs, vocabulary).select("decoded").first()[0] == "a�b".encode()
    )
