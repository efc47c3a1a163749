"""Check that the decontamination automaton matches exactly the words covered by benchmark n-grams."""

import random

import pytest

from ledgerfold.llm import jobs
from ledgerfold.llm.decontamination import find_contamination
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    index_by_doc_id,
    contamination_by_brute_force,
    make_documents,
    random_text,
    read_sample_table,
    sha256,
)
from tests.support import get_final_plan, make_df


def test_passage_offsets_refer_to_original_text(spark):
    text = "😀 Intro:  WHAT is -- the café's name?! And thewhat is the café s name"
    benchmark_df = make_df(
        spark,
        [(7, "What is the café's name", None)],
        "item_id long, question string, answer string",
    )

    actual = index_by_doc_id(
        find_contamination(
            make_documents(spark, [text]), benchmark_df, fields=("question", "answer")
        )
    )[0]

    assert [text[span["start"] : span["end"]] for span in actual["passages"]] == [
        "WHAT is -- the café's name"
    ]
    assert (actual["n_words"], actual["n_hit"], actual["item_ids"]) == (15, 6, ["7"])


def test_match_requires_13_words_and_contamination_requires_5_percent(spark):
    item_words = random_text(30, seed=1).split()
    texts = [
        " ".join(item_words[3:15]),
        *(
            f"{' '.join(item_words[3:16])} {random_text(filler_count, seed=2)}"
            for filler_count in (247, 248)
        ),
    ]

    actual = index_by_doc_id(
        find_contamination(
            make_documents(spark, texts),
            make_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
        )
    )

    assert [
        (actual[doc_id]["n_hit"], actual[doc_id]["contaminated"]) for doc_id in range(3)
    ] == [
        (0, False),
        (13, True),
        (13, False),
    ]


@pytest.mark.parametrize("max_memory_bytes", [10**6, 4000])
def test_overlapping_ngrams_match_brute_force_with_one_or_multiple_automata(
    spark, max_memory_bytes
):
    rng = random.Random(3)

    def generate_text(count):
        return "".join(
            rng.choice(["a", "B", "É", "a1"]) + rng.choice([" ", "_", ", \n"])
            for _ in range(count)
        )

    items = [
        (item_id, generate_text(count))
        for item_id, count in enumerate([0, 3, 4, 12, 13, 14, 20, 25], 5)
    ]
    items += [items[2], (30, items[3][1]), (31, None)]
    texts = [
        generate_text(20)
        + (rng.choice(items)[1] or "")[rng.randrange(12) :]
        + generate_text(5)
        for _ in range(60)
    ]
    texts += [None, "", "...", items[1][1]]

    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    rows_by_doc_id = index_by_doc_id(
        find_contamination(
            make_documents(spark, texts),
            benchmark_df,
            max_memory_bytes=max_memory_bytes,
        )
    )

    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in rows_by_doc_id.items()
    }
    assert actual == contamination_by_brute_force(dict(enumerate(texts)), items)


@pytest.mark.parametrize("window_words", [1, 4, 5, 6, 13])
def test_matches_ngrams_at_every_offset_and_ignores_partial_matches(
    spark, window_words
):
    item_words = [f"w{index}" for index in range(40)]
    ngrams = [
        item_words[start : start + window_words]
        for start in range(len(item_words) - window_words + 1)
    ]
    near_misses = [
        [*ngram[:index], "x", *ngram[index + 1 :]]
        for ngram in ngrams
        for index in range(window_words)
    ]
    docs_df = make_documents(spark, [" ".join(words) for words in ngrams + near_misses])

    actual = index_by_doc_id(
        find_contamination(
            docs_df,
            make_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
            window_words=window_words,
        )
    )

    assert [row["n_hit"] for _, row in sorted(actual.items())] == [window_words] * len(
        ngrams
    ) + [0] * len(near_misses)


def test_benchmark_with_200_000_ngrams_runs_in_single_pass(spark):
    items = [(item_id, random_text(112, seed=item_id)) for item_id in range(2000)]
    leaked_text = " ".join(items[-1][1].split()[-20:])

    contamination_df = find_contamination(
        make_documents(spark, [leaked_text]), make_df(spark, items, BENCHMARK_SCHEMA)
    )

    assert "Join" not in get_final_plan(contamination_df)
    assert (
        index_by_doc_id(contamination_df)[0]["n_hit"],
        index_by_doc_id(contamination_df)[0]["item_ids"],
    ) == (20, ["1999"])


@pytest.mark.parametrize(("items", "n_hit"), [([], 0), ([(None, "two words")], 2)])
def test_handles_empty_benchmark_and_null_item_id(spark, items, n_hit):
    actual = index_by_doc_id(
        find_contamination(
            make_documents(spark, ["Just two words"]),
            make_df(spark, items, BENCHMARK_SCHEMA),
        )
    )[0]

    assert (actual["n_hit"], actual["item_ids"]) == (n_hit, [])


def test_filtering_result_evaluates_udf_once_without_shuffle(spark):
    contamination_df = find_contamination(
        make_documents(spark, ["a b"]), make_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    )

    plan = get_final_plan(contamination_df.filter("contaminated"))

    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_job_matches_brute_force_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample, "documents")
    }
    expected = contamination_by_brute_force(
        texts, [tuple(row.values()) for row in read_sample_table(sample, "benchmark")]
    )

    actual = index_by_doc_id(jobs.benchmark_contamination(spark, str(sample)))

    assert {doc_id: list(row.values())[1:6] for doc_id, row in actual.items()} == {
        doc_id: [
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            0 < n_words <= 20 * n_hit,
        ]
        for doc_id, (n_words, n_hit, item_ids) in expected.items()
    }
    assert any(row["contaminated"] for row in actual.values())
