"""Document toxicity classification with a convolutional model and per-language thresholds.

The model is trained on a bounded sample of the labelled documents and broadcast. Scoring reads only the text and
needs no shuffle. Thresholds are tuned on per-language score histograms of all calibration documents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ledgerfold.llm.batches import (
    add_arrow_columns,
    vectorize,
    unique_column_name,
    whole_text,
)
from ledgerfold.llm.labelled import (
    sample_deterministically,
    in_calibration_fold,
    get_valid_labels,
)
from ledgerfold.llm.text_cnn import TextCnn
from ledgerfold.operators.combine import join_dimension, union_by_name
from ledgerfold.scratch import materialize

SAMPLE_ROWS_PER_CLASS = 2000
SAMPLE_BYTES_PER_CLASS = 8 << 20

DEFAULT_THRESHOLD = 0.7
MIN_CALIBRATION_ROWS = 20

_THRESHOLD_STEPS = 100


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> TextCnn:
    """Train on the `toxic` column of `labels`, sampling untruncated texts within the per-class row and byte limits.

    Examples are deduplicated by text and label.
    """
    valid_labels = get_valid_labels(docs, labels, "toxic")
    sampled_labels = union_by_name(
        sample_deterministically(
            valid_labels.filter(col("label") == label), rows_per_class
        )
        for label in (0, 1)
    )
    class_window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    sample = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", "text", octet_length("text").alias("bytes"))
        .distinct()
        .filter(col("bytes") <= bytes_per_class)
        .withColumns(
            {
                "rows": row_number().over(class_window),
                "bytes": F.sum("bytes").over(class_window),
            }
        )
        .filter((col("rows") <= rows_per_class) & (col("bytes") <= bytes_per_class))
        .toArrow()
        .sort_by([("label", "ascending"), ("rows", "ascending")])
    )
    return TextCnn.fit(
        (text.as_py() for text in sample["text"]), sample["label"].to_pylist()
    )


def score(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a `score` in [0, 1] for each full text. A null or empty text is scored as a text with no words."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(model))
    score_batch = vectorize(
        lambda text: (TextCnn(*broadcast_weights.value).probability(text),)
    )
    return add_arrow_columns(docs, "score double", score_batch, whole_text())


def tune_language_thresholds(
    scored: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Return the `threshold` per `lang`, in steps of 0.01, that maximises F1 over all `score` and `label` rows.

    Ties go to the threshold closest to the default. Languages with fewer than `min_rows` documents in either class
    are omitted.
    """
    histogram = scored.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(F.sum("label").alias("toxic"), count("*").alias("total"))
    threshold_metrics = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr(
                "try_divide(2 * sum(if(bin >= step, toxic, 0)), sum(toxic + if(bin >= step, total, 0))) AS f1"
            ),
            expr("least(sum(toxic), sum(total - toxic)) AS evidence"),
        )
    )
    sort_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    best_threshold = F.max(sort_key)["threshold"].alias("threshold")
    return (
        threshold_metrics.filter(col("evidence") >= min_rows)
        .groupBy("lang")
        .agg(best_threshold)
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train, calibrate and score, adding `score`, the per-`lang` `threshold` and `rejected` (`score >= threshold`).

    Thresholds are tuned on a held-out fifth of the labelled documents. The final model is then retrained with the
    held-out labels included, which matters for languages with few labels.

    A null language forms its own group, and languages with too few labels use the default threshold. Null texts are
    treated as empty, and long texts are not truncated. Null labels are ignored, and nothing is rejected if there are
    no toxic labels. The output has one row per input row, including duplicates. Other columns are preserved unless
    an output column has the same name.
    """
    holdout = docs.filter(in_calibration_fold()).select("doc_id", "lang", "text")
    holdout = join_dimension(
        holdout,
        materialize(get_valid_labels(holdout, labels, "toxic"), "toxicity-labels"),
        "doc_id",
    )
    scored_holdout = score(holdout, train(docs, labels.filter(~in_calibration_fold())))
    join_key = unique_column_name(docs, "language")
    thresholds = tune_language_thresholds(scored_holdout).select(
        struct("lang").alias(join_key), "threshold"
    )

    scored = (
        score(docs, train(docs, labels))
        .drop("threshold")
        .withColumn(join_key, struct("lang"))
    )
    return (
        join_dimension(
            scored, materialize(thresholds, "toxicity-thresholds"), join_key, "left"
        )
        .drop(join_key)
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
    )
