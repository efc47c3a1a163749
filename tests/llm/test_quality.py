"""Tests for two-view co-training and the accuracy and calibration of the combined quality score."""

import random

import numpy as np
import pytest

from ledgerfold.llm import jobs, quality
from ledgerfold.llm.labelled import sigmoid
from ledgerfold.llm.quality import CoTrainingConfig
from ledgerfold.llm.quality_views import Logistic, extract_content_features
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    index_by_doc_id,
    make_documents,
    read_sample_table,
)
from tests.support import to_multiset, make_df


def test_logistic_fit_recovers_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [1.0, -0.5] - 1)

    for model in (
        Logistic.fit(features, labels),
        Logistic(np.array([4.0, -2.0]), 9.0).calibrated(features, labels),
    ):
        assert [*model.weights, model.intercept] == pytest.approx(
            [1, -0.5, -1], abs=0.1
        )


def test_content_features_ignore_layout():
    assert (
        extract_content_features(b"One two\n\n\nthree").tolist()
        == extract_content_features(b"One two three").tolist()
    )


def test_content_view_learns_unseen_words_from_metadata_pseudo_labels(spark):
    rng = random.Random(0)
    labelled_words = [["spam", "junk"], ["fine", "good"]]
    unlabelled_words = [["scam", "blah"], ["neat", "wise"]]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choices(
                    (labelled_words if doc_id < 200 else unlabelled_words)[doc_id % 2],
                    k=30,
                )
            ),
            "en",
            f"site{doc_id % 2}",
            0,
        )
        for doc_id in range(600)
    ]
    features = quality.extract_features(make_df(spark, rows, DOCUMENT_SCHEMA))
    labels = make_df(
        spark, [(doc_id, doc_id % 2, 0) for doc_id in range(200)], LABEL_SCHEMA
    )

    def confident_correct_rate(model):
        results = index_by_doc_id(quality.score(features, model))
        return np.mean(
            [
                abs(results[doc_id]["content_score"] - doc_id % 2) < 0.1
                for doc_id in range(200, 600)
            ]
        )

    baseline = quality.co_train(features, labels, CoTrainingConfig(rounds=0))
    co_trained = quality.co_train(
        features, labels, CoTrainingConfig(rounds=2, picks_per_round=100)
    )

    assert (
        confident_correct_rate(baseline) < 0.6
        and confident_correct_rate(co_trained) > 0.95
    )
    assert (
        baseline.pseudo_labels == (0, 0)
        and co_trained.pseudo_labels[0] == 200
        and co_trained.pseudo_labels[1] > 0
    )


def test_scores_default_to_one_half_without_labels(spark):
    result = quality.score_quality(
        make_documents(spark, ["a", None]), make_df(spark, [(0, None, 0)], LABEL_SCHEMA)
    )

    assert to_multiset(result) == to_multiset([(0, 0.5, 0.5, 0.5), (1, 0.5, 0.5, 0.5)])


def test_holdout_accuracy_and_calibration(spark, data_root):
    results = index_by_doc_id(jobs.quality_scores(spark, str(data_root / "sf0.1")))

    labelled_results = [
        (row["quality"], results[row["doc_id"]])
        for row in read_sample_table(data_root / "sf0.1", "labels")
    ]
    labels, scores = np.array(
        [(label, row["score"]) for label, row in labelled_results if row["held_out"]]
    ).T
    assert len(results) == len(read_sample_table(data_root / "sf0.1", "documents"))
    assert (
        np.mean(scores[labels == 1] >= 0.5) > 0.97
        and np.mean(scores[labels == 0] < 0.5) > 0.9
    )
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
