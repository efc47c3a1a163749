"""Test that passage deduplication keeps the first occurrence and reports offsets into the original text."""

import random
import re

from pyspark.sql.functions import col

from ledgerfold.llm import jobs
from ledgerfold.llm.passages import remove_repeated_passages
from ledgerfold.llm.units import (
    CLAUSE_END,
    LINE_END,
    PARAGRAPH_END,
    SENTENCE_END,
    iter_unit_spans,
)
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents,
    random_text,
    read_sample_table,
)
from tests.support import to_multiset, make_df


def collect_texts(df):
    return [row["text"] for _, row in sorted(index_by_doc_id(df).items())]


def test_sentences_split_on_punctuation_and_line_breaks():
    text = "One. Two!\nv1.2 three\n\n  \n四。五"

    sentences = [text[start:end] for start, end in iter_unit_spans(text, SENTENCE_END)]

    assert sentences == ["One. ", "Two!\n", "v1.2 three\n", "四。", "五"]


def test_clauses_split_on_punctuation_unless_too_short():
    clauses = [
        "Yes. Well, a clause that is long enough, ",
        "and so is this next one?! \n",
        "no, 1.5\n",
        "四。",
        "五",
    ]
    text = "".join(clauses)

    assert [
        text[start:end] for start, end in iter_unit_spans(text, CLAUSE_END)
    ] == clauses


def test_removes_repeated_passage_within_long_sentence(spark):
    passage = "".join(f"{random_text(10, seed)}, " for seed in range(5))
    texts = [
        f"{random_text(9, seed)}; {passage}{random_text(9, seed + 50)}."
        for seed in (20, 21)
    ]

    assert collect_texts(remove_repeated_passages(make_documents(spark, texts))) == [
        texts[0],
        texts[1].replace(passage, ""),
    ]


def test_keeps_reordered_exclamations_but_removes_exact_copy(spark):
    exclamations = [f"NO{i}!! " for i in range(40)]
    texts = [
        "".join(exclamations),
        "".join(reversed(exclamations)),
        "".join(exclamations),
    ]

    assert collect_texts(remove_repeated_passages(make_documents(spark, texts))) == [
        *texts[:2],
        "",
    ]


def test_passage_without_spaces_is_measured_in_characters(spark):
    short = "春夏秋冬。"
    long = "".join(f"{character * 12}。" for character in "山川草木花")

    result = remove_repeated_passages(
        make_documents(spark, [short + long, f"甲。{long}乙。{short}"])
    )

    assert collect_texts(result) == [short + long, f"甲。乙。{short}"]


def test_line_matching_normalizes_case_and_whitespace(spark):
    texts = ["Alpha beta\n\nown\nalpha beta", "😀 new\n  ALPHA \t beta\r\n\nend"]

    results = index_by_doc_id(
        remove_repeated_passages(make_documents(spark, texts), LINE_END, min_words=1)
    )

    assert (results[0]["text"], results[0]["removed_spans"]) == (
        "Alpha beta\n\nown\n",
        [{"start": 16, "end": 26}],
    )
    assert (results[1]["text"], results[1]["removed_spans"]) == (
        "😀 new\n\nend",
        [{"start": 6, "end": 22}],
    )


def test_paragraphs_require_full_match_and_are_kept_by_rank(spark):
    docs = make_documents(spark, ["a\nb\n\nc", "a\nx\n\nd", "e\n \na b"])

    result = remove_repeated_passages(
        docs, PARAGRAPH_END, min_words=1, rank=[-col("doc_id")]
    )

    assert collect_texts(result) == ["c", "a\nx\n\nd", "e\n \na b"]


def test_removes_inline_passage_but_keeps_common_short_sentence(spark):
    passage = "".join(f"{random_text(6, seed)}. " for seed in range(10))
    texts = [
        f"Thank you. {random_text(9, seed)}. {passage}{random_text(9, -seed - 50)}"
        for seed in (20, 21, 22)
    ]

    result = remove_repeated_passages(make_documents(spark, texts))

    assert collect_texts(result) == [
        texts[0],
        texts[1].replace(passage, ""),
        texts[2].replace(passage, ""),
    ]


def test_line_deduplication_matches_sequential_reference_under_skew(spark):
    rng = random.Random(5)
    pages = [
        [rng.choice(["hot", "", f"line {rng.randrange(400)}"]) for _ in range(6)]
        for _ in range(300)
    ]
    seen, expected = set(), []
    for lines in pages:
        marked = ""
        for line in lines:
            marked += "#" if line and line in seen else f"{line}\n"
            seen.add(line)
        expected.append(re.sub(r"#(\n*#)*", "", marked))

    docs = make_documents(
        spark, ["".join(f"{line}\n" for line in lines) for lines in pages]
    ).repartition(5)

    assert (
        collect_texts(remove_repeated_passages(docs, LINE_END, min_words=1)) == expected
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(1, "a\nb\n"), (1, "a\nb\n"), (None, "b\n"), (2, None)]

    result = remove_repeated_passages(
        make_df(spark, rows, "doc_id long, text string"), LINE_END, min_words=1
    )

    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [(1, "a\n"), (1, "a\n"), (None, "b\n"), (2, "")]
    )


def test_job_empties_later_duplicates_and_reports_all_removed_spans(spark, sample):
    results = index_by_doc_id(jobs.repeated_passages(spark, str(sample)))

    seen, n_duplicates = set(), 0
    for row in sorted(
        read_sample_table(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        result = results[row["doc_id"]]
        removed_offsets = {
            offset
            for span in result["removed_spans"]
            for offset in range(span["start"], span["end"])
        }
        assert result["text"] == "".join(
            char
            for offset, char in enumerate(row["text"])
            if offset not in removed_offsets
        )
        assert result["n_removed_chars"] == len(removed_offsets)
        if row["text"] in seen and len(row["text"].split()) >= 25:
            n_duplicates += 1
            assert not result["text"].strip()
        seen.add(row["text"])
    assert (
        n_duplicates
        and sum(not row["removed_spans"] for row in results.values()) > len(results) / 2
    )
