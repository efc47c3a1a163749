"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page metadata. In each round both score all unlabelled
documents, and each adds its most confident predictions to the other's training set as pseudo-labels. Finally, both
are calibrated on held-out labelled documents, and a third model combines their predictions.

Texts are read once. Their features are materialized, and only bounded samples are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, struct

from ledgerfold.llm.arrays import bytes_and_offsets
from ledgerfold.llm.batches import add_arrow_columns, vectorize, whole_text
from ledgerfold.llm.labelled import (
    sample_deterministically,
    in_calibration_fold,
    get_valid_labels,
    sigmoid,
)
from ledgerfold.llm.quality_views import (
    CONTENT_WIDTH,
    FEATURE_TYPE,
    METADATA_WIDTH,
    Logistic,
    extract_content_features,
    extract_metadata_features,
)
from ledgerfold.operators.combine import join_dimension, union_by_name
from ledgerfold.scratch import materialize

METADATA_FIELDS = ("source", "lang")

_VIEW_DIMENSIONS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sampling limits and pseudo-labelling settings for co-training.

    Training and calibration each use at most `sample_rows` labelled documents. In each of the `rounds`, each view
    pseudo-labels at most `picks_per_round` documents, following the class distribution of the labelled data. A
    pseudo-label requires a predicted probability of at least `confidence`.
    """

    sample_rows: int = 20_000
    rounds: int = 3
    picks_per_round: int = 1000
    confidence: float = 0.95


class QualityModel(NamedTuple):
    """The two calibrated classifiers, the model that combines their logits, and their pseudo-label counts."""

    content: Logistic
    metadata: Logistic
    combined: Logistic = Logistic(np.array([0.5, 0.5]), 0.0)
    pseudo_labels: tuple[int, int] = (0, 0)


def extract_features(
    docs: DataFrame, fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Return each row's `doc_id` with its `content` and `metadata` features, which total 400 bytes."""

    def encode_views(text: bytes, field_values: list[str | None]) -> tuple:
        return (
            extract_content_features(text).tobytes(),
            extract_metadata_features(text, field_values).tobytes(),
        )

    fields_col = array(*(col(field).cast("string") for field in fields)).cast(
        "array<string>"
    )
    features = add_arrow_columns(
        docs,
        "content binary, metadata binary",
        vectorize(encode_views),
        whole_text().cast("binary"),
        fields_col,
    )
    return features.select("doc_id", "content", "metadata")


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the `quality` column of `labels` and all unlabelled documents. `features` is scanned several times."""
    valid_labels = materialize(
        get_valid_labels(features, labels, "quality"), "quality-labels"
    )
    train_labels = valid_labels.filter(~in_calibration_fold())
    calibration_labels = valid_labels.filter(in_calibration_fold())
    examples = dict.fromkeys(
        _VIEW_DIMENSIONS,
        _collect_examples(
            features, sample_deterministically(train_labels, config.sample_rows)
        ),
    )
    n_labelled = len(examples["content"])
    n_positive = int(_labels(examples["content"]).sum())

    model = _fit_views(examples)
    labelled_ids = valid_labels.select("doc_id")
    for _ in range(config.rounds if 0 < n_positive < n_labelled else 0):
        # Materialize the scores first. Otherwise Spark joins before scoring and shuffles the features.
        scores = materialize(
            score(features, model).filter("doc_id IS NOT NULL"), "quality-opinions"
        )
        unlabelled = materialize(
            join_dimension(scores, labelled_ids, "doc_id", "left_anti").distinct(),
            "quality-unlabelled",
        )
        pseudo_labels = materialize(
            _select_pseudo_labels(unlabelled, n_positive / n_labelled, config),
            "quality-picks",
        )
        pseudo_examples = _collect_examples(features, pseudo_labels)
        for view in examples:
            new_examples = pseudo_examples.filter(
                pc.field("pupil") == view
            ).drop_columns("pupil")
            examples[view] = pa.concat_tables(
                [examples[view], new_examples], promote_options="default"
            )
        model = _fit_views(examples)
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))

    model = model._replace(
        pseudo_labels=tuple(len(table) - n_labelled for table in examples.values())
    )
    return _calibrate(
        model,
        _collect_examples(
            features, sample_deterministically(calibration_labels, config.sample_rows)
        ),
    )


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` with its `content_score`, `metadata_score` and combined `score`, all in [0, 1]."""

    def score_batch(content: pa.Array, metadata: pa.Array) -> tuple:
        logits = _stack_view_logits(model, content, metadata)
        return *sigmoid(logits).T, sigmoid(model.combined.logits(logits))

    schema = "content_score double, metadata_score double, score double"
    return add_arrow_columns(
        features, schema, score_batch, col("content"), col("metadata")
    ).drop("content", "metadata")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    fields: Sequence[str] = METADATA_FIELDS,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on the documents and `score` all of them. A higher score means label 1 is more likely.

    Null texts are treated as empty, long texts are not truncated, and a null field is a distinct value. Null labels
    are ignored. Without labels every score is 0.5, and pseudo-labelling and calibration are skipped unless both
    classes are present. Confidence ties are broken by `doc_id`. The output has one row per input row, including
    duplicates, so empty input gives empty output. Other columns are ignored.
    """
    features = materialize(extract_features(docs, fields), "quality-features")
    return score(features, co_train(features, labels, config))


def _select_pseudo_labels(
    scores: DataFrame, positive_fraction: float, config: CoTrainingConfig
) -> DataFrame:
    """Return `doc_id` and `label` for each view's most confident predictions, with the other view in `pupil`."""
    pseudo_label_dfs = []
    for source_view, target_view in _OTHER_VIEW.items():
        for label, fraction in ((1, positive_fraction), (0, 1 - positive_fraction)):
            confidence = (
                col(f"{source_view}_score")
                if label
                else 1 - col(f"{source_view}_score")
            )
            most_confident = scores.filter(confidence >= config.confidence).orderBy(
                confidence.desc(), "doc_id"
            )
            most_confident = most_confident.limit(
                max(1, round(fraction * config.picks_per_round))
            )
            pseudo_label_dfs.append(
                most_confident.select(
                    "doc_id", lit(label).alias("label"), lit(target_view).alias("pupil")
                )
            )
    return union_by_name(pseudo_label_dfs)


def _collect_examples(features: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect one feature row for each row of a bounded sample, in deterministic order."""
    views = F.max(struct("content", "metadata")).alias("views")
    examples = (
        features.join(broadcast(sample), "doc_id").groupBy(*sample.columns).agg(views)
    )
    return (
        examples.select(*sample.columns, "views.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
    )


def _to_feature_matrix(values: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return (
        bytes_and_offsets(values)[0]
        .view(FEATURE_TYPE)
        .reshape(-1, _VIEW_DIMENSIONS[view])
    )


def _labels(examples: pa.Table) -> np.ndarray:
    return examples["label"].to_numpy()


def _stack_view_logits(
    model: QualityModel, content: pa.Array, metadata: pa.Array
) -> np.ndarray:
    return np.column_stack(
        [
            model.content.logits(_to_feature_matrix(content, "content")),
            model.metadata.logits(_to_feature_matrix(metadata, "metadata")),
        ]
    )


def _fit_views(examples: dict[str, pa.Table]) -> QualityModel:
    return QualityModel(
        *(
            Logistic.fit(_to_feature_matrix(table[view], view), _labels(table))
            for view, table in examples.items()
        )
    )


def _calibrate(model: QualityModel, holdout: pa.Table) -> QualityModel:
    labels = _labels(holdout)
    if not 0 < labels.sum() < len(labels):
        return model
    calibrated_models = {
        view: getattr(model, view).calibrated(
            _to_feature_matrix(holdout[view], view), labels
        )
        for view in _VIEW_DIMENSIONS
    }
    model = model._replace(**calibrated_models)
    logits = _stack_view_logits(model, holdout["content"], holdout["metadata"])
    return model._replace(combined=Logistic.fit(logits, labels, penalty=0.1))
