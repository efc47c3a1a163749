"""Tests for per-site boilerplate line removal."""

from collections import Counter

from ledgerfold.llm import jobs
from ledgerfold.llm.boilerplate import extract_host, remove_boilerplate
from tests.llm.corpus import index_by_doc_id, make_documents, read_sample_table
from tests.support import to_multiset, make_df


def test_removes_line_only_on_host_where_it_is_frequent(spark):
    rows = [
        (f"https://WWW.a.example/{page}", f"Home | About\nstory {page}")
        for page in range(3)
    ]
    rows += [("http://a.example:80/x", "story x\n  home  |  ABOUT ")]
    rows += [
        (f"https://b.example/{page}", "Home | About" if page < 3 else f"own {page}")
        for page in range(7)
    ]

    cleaned_df = remove_boilerplate(
        make_df(spark, rows, "url string, text string"),
        extract_host("url"),
        max_share=0.5,
    )

    expected = [
        "story 0",
        "story 1",
        "story 2",
        "story x\n",
        *(text for _, text in rows[4:]),
    ]
    assert to_multiset(cleaned_df.select("text")) == to_multiset(
        [(text,) for text in expected]
    )


def test_line_must_exceed_max_share_and_counts_once_per_page(spark):
    texts = ["half\nhalf\n\nmore\nmore\n"] * 3 + ["é\nmore", None, "other"]

    actual = index_by_doc_id(
        remove_boilerplate(make_documents(spark, texts, source=None), max_share=0.5)
    )

    assert [actual[doc_id]["text"] for doc_id in (0, 3, 4, 5)] == [
        "half\nhalf\n\n",
        "é\n",
        "",
        "other",
    ]
    assert actual[0]["removed_spans"] == [
        {"start": 11, "end": 16},
        {"start": 16, "end": 21},
    ]
    assert actual[3]["removed_spans"] == [{"start": 2, "end": 6}]


def test_keeps_lines_when_site_has_too_few_pages(spark):
    assert to_multiset(
        remove_boilerplate(make_documents(spark, ["same"] * 2)).select("text")
    ) == to_multiset([("same",)] * 2)


def test_job_matches_python_reference_on_sample(spark, sample):
    rows = read_sample_table(sample, "documents")

    def get_keyed_lines(row):
        return [
            (line, (row["source"], *line.lower().split()))
            for line in row["text"].splitlines(keepends=True)
        ]

    pages_per_source = Counter(row["source"] for row in rows)
    pages_per_line = Counter(
        key
        for row in rows
        for key in {key for line, key in get_keyed_lines(row) if line.strip()}
    )
    boilerplate_keys = {
        key
        for key, count in pages_per_line.items()
        if count >= 3 and 10 * count > pages_per_source[key[0]]
    }

    actual = index_by_doc_id(jobs.boilerplate_lines(spark, str(sample)))

    assert boilerplate_keys
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        row["doc_id"]: "".join(
            line for line, key in get_keyed_lines(row) if key not in boilerplate_keys
        )
        for row in rows
    }
