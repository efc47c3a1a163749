"""End-to-end tests for the corpus pipeline stages, run in order. The toxic term is synthetic."""

import re
from pathlib import Path

import numpy as np

import corpus_pipeline
from ledgerfold import llm
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    index_by_doc_id,
    make_documents,
    random_text,
    sha256,
)
from tests.support import make_df


def test_each_stage_removes_only_its_target_content(spark, tmp_path, library_encoding):
    boilerplate = random_text(60, seed=1000)
    question = random_text(20, seed=1001)
    clean_texts = [random_text(80, seed) for seed in range(100)]
    texts = [
        f"{boilerplate}\n{text}" if doc_id % 2 else text
        for doc_id, text in enumerate(clean_texts)
    ]
    texts += [
        f"zorblat {random_text(30, seed)} zorblat {random_text(9, -seed - 500)} zorblat"
        for seed in range(100, 140)
    ]
    # The second text only becomes a near-duplicate after boilerplate is removed from its original.
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} ending",
        f"{random_text(50, seed=1002)} {question.upper().replace('É', 'é')}",
        None,
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in [*range(70), *range(100, 130)]
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(spark, [(1, question)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    results = index_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))

    assert {doc_id: row["text"] for doc_id, row in results.items()} == dict(
        enumerate(clean_texts)
    ) | {143: ""}
    for row in results.values():
        assert np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist() == library_encoding.encode_ordinary(row["text"])
        assert (row["n_chars"], row["decoded_sha256"]) == (
            len(row["text"]),
            sha256(row["text"]),
        )


def test_readme_example_produces_documented_output(spark, library_encoding):
    readme = Path(llm.__file__).with_name("README.md").read_text("utf-8")
    namespace = {"spark": spark}

    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)

    (sequence,) = namespace["sequences"].collect()
    ids = np.frombuffer(sequence.input_ids, "<u4")[: sequence.n_tokens]
    assert (sequence.doc_ids, library_encoding.decode(ids.tolist())) == (
        [1, 3],
        "Write to <EMAIL>.Hello world",
    )
