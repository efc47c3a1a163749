"""Prepare binary labels for the classifiers: deduplicate per document, split into two folds, and sample."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_CALIBRATION_MODULUS = 5


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the `doc_id` and `label` of each labelled document.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Conflicting labels resolve to 1.
    """
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )


def in_calibration_fold() -> Column:
    """Return a predicate selecting the documents used to calibrate a model that was not trained on them."""
    return (
        pmod(
            xxhash64(col("doc_id").cast("long"), lit("fold")), lit(_CALIBRATION_MODULUS)
        )
        == 0
    )


def sample_deterministically(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows. The sample depends only on `doc_id`, so it is stable across task retries."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
