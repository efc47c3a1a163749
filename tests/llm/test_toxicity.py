"""Tests for the full-text toxicity CNN and per-language thresholds. All toxic terms are synthetic."""

import copy
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerfold.llm import jobs, text_cnn, toxicity
from ledgerfold.llm.text_cnn import TextCnn
from tests.llm.corpus import (
    LABEL_SCHEMA,
    index_by_doc_id,
    make_documents,
    read_sample_table,
    random_words,
)
from tests.support import to_multiset, make_df

COMMON_WORDS = random_words(60, seed=0)


def random_text_containing(seed, *phrases):
    rng = random.Random(seed)
    words = rng.choices(COMMON_WORDS, k=30)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    toxic_words = ["zorblat", "zorblings", "zorbly"]
    texts = [
        random_text_containing(seed, *toxic_words[: seed % 3 + 1] * (seed % 2))
        for seed in range(200)
    ]
    return TextCnn.fit(texts, [seed % 2 for seed in range(200)])


def test_detects_unseen_inflections_at_end_of_long_text(network):
    long_text = " ".join(random_text_containing(seed) for seed in range(1000, 2000))

    assert network.probability(long_text) < 0.3 and network.probability("") < 0.3
    assert network.probability(f"{long_text} ZORBLATS, zorblats, zorblatted!") > 0.7


def test_score_is_independent_of_chunk_size(network, monkeypatch):
    text = random_text_containing(999, "zorbly")
    unchunked_score = network.probability(text)

    monkeypatch.setattr(text_cnn, "_STEP", 2)

    assert network.probability(text) == pytest.approx(unchunked_score, abs=1e-6)


def test_wide_filters_learn_word_order():
    def make_example(seed):
        phrase = "you blorp" if seed % 2 else "blorp you"
        return " ".join(
            [*random.Random(seed).choices(COMMON_WORDS[:5], k=3), phrase, "end"]
        )

    model = TextCnn.fit(
        [make_example(seed) for seed in range(300)],
        [seed % 2 for seed in range(300)],
        epochs=8,
    )

    assert all(
        (model.probability(make_example(seed)) > 0.5) == seed % 2
        for seed in range(300, 340)
    )


def test_training_step_matches_numerical_gradient(network):
    text = " ".join([*COMMON_WORDS[:4], "zorbly", *COMMON_WORDS[4:8]])
    embedding_indices = text_cnn.compute_embedding_indices(text_cnn.tokenize(text))
    perturbed_model = copy.deepcopy(network)
    updated_model = copy.deepcopy(network)
    updated_model._learn(embedding_indices, 0, rate=1.0)

    for weights, updated_weights in zip(perturbed_model, updated_model):
        index = np.unravel_index(
            np.abs(updated_weights - weights).argmax(), weights.shape
        )
        original, losses = weights[index], []
        for epsilon in (1e-4, -1e-4):
            weights[index] = original + epsilon
            losses.append(-np.log1p(-perturbed_model.probability(text)))
        weights[index] = original
        assert original - updated_weights[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-4, rel=0.05
        )


def test_tuned_thresholds_separate_classes_per_language(spark):
    scores_by_lang = {
        "de": (0.1, 0.405),
        "fr": (0.845, 0.95),
        "en": (0.1, 0.9),
        None: (0.05, 0.205),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(200)
    ]
    rows += [("es", 1, 0.2), ("es", 0, 0.1)] * 10

    thresholds = toxicity.tune_language_thresholds(
        make_df(spark, rows, "lang string, label int, score double")
    )

    assert to_multiset(thresholds) == to_multiset(
        [("de", 0.4), ("fr", 0.85), ("en", 0.7), (None, 0.2)]
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(TextCnn, "fit", lambda texts, labels: labels)
    docs = make_documents(
        spark, [f"{doc_id:03}" * (1 + 9 * (doc_id % 2)) for doc_id in range(200)]
    )
    labels = make_df(
        spark, [(doc_id, 1, doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA
    )

    assert (
        toxicity.train(docs, labels, rows_per_class=10, bytes_per_class=100)
        == [0] * 10 + [1] * 3
    )


def test_rejects_nothing_without_toxic_labels(spark):
    labels = make_df(
        spark, [(0, 1, 0), (1, 1, None), (None, 1, 1), (77, 1, 1)], LABEL_SCHEMA
    )

    result = toxicity.classify_toxicity(
        make_documents(spark, ["a b", "c", None]), labels
    )

    assert to_multiset(result.select("threshold", "rejected")) == to_multiset(
        [(0.7, False)] * 3
    )


def test_scores_are_accurate_on_holdout_and_depend_only_on_text_and_training_labels(
    spark, sample, tmp_path
):
    results = index_by_doc_id(jobs.toxicity_scores(spark, str(sample)))
    labelled_results = [
        (row["toxic"], results[row["doc_id"]])
        for row in read_sample_table(sample, "labels")
    ]
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for toxic, row in labelled_results
            if toxic == label and row["held_out"]
        ]
        assert np.mean(correct) >= (0.8 if label else 0.97)

    docs, labels = (
        jobs.read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    masked_docs = docs.withColumns({"lang": lit("xx"), "source": lit("yy")})
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(jobs.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_results = index_by_doc_id(jobs.toxicity_scores(spark, str(tmp_path)))

    assert all(
        rerun_results[doc_id]["score"] == row["score"]
        for doc_id, row in results.items()
    )
