"""Small models that are trained with Spark ML, saved as JSON and scored with native column expressions.

Scoring therefore uses Spark's code generation and works in any batch or streaming query.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, stddev_pop

from ledgerfold.folders import Folder
from ledgerfold.functions.sql import identifier
from ledgerfold.operators.combine import create_literal_df, union_by_name
from ledgerfold.scratch import materialize

_MODEL_FILE = "model.json"


def build_feature_columns(feature_exprs: Mapping[str, str]) -> list[Column]:
    """Build feature columns from a mapping of names to SQL expressions. Booleans are cast to 1 or 0."""
    return [
        F.expr(f"double({expr})").alias(name) for name, expr in feature_exprs.items()
    ]


@dataclass(frozen=True)
class _StoredModel:
    features: list[str]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as JSON. The folder must not already contain a model."""
        Folder(spark, folder).write_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        return cls(**json.loads(Folder(spark, folder).read_text(_MODEL_FILE)))


@dataclass(frozen=True)
class Scorecard(_StoredModel):
    """A logistic regression over numeric feature columns."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], label_col: str
    ) -> Self:
        """Fit the model to a boolean label.

        Duplicate examples are aggregated and materialized first, so each solver iteration reads weighted distinct rows.
        A pseudo-count of 0.5 per class acts as a prior, which keeps the fit well defined with little training data.
        """
        label = col(label_col).cast("double").alias("label")
        weighted_df = materialize(
            training_df.groupBy(*features, label).agg(count("*").alias("weight")),
            "training-cells",
        )
        prior_df = create_literal_df(
            training_df.sparkSession,
            [(0.0, 0.5), (1.0, 0.5)],
            "label double, weight double",
        )
        vector = array_to_vector(
            array(*(coalesce(name, lit(0.0)) for name in features))
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-4, maxIter=50, tol=1e-4
        )
        model = estimator.fit(
            union_by_name([weighted_df, prior_df]).select(
                vector.alias("features"), "label", "weight"
            )
        )
        return cls(
            list(features), model.coefficients.toArray().tolist(), model.intercept
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. Requires the feature columns."""
        terms = " + ".join(
            f"{weight!r}D * {identifier(name)}"
            for name, weight in zip(self.features, self.weights)
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D + {terms})))")


@dataclass(frozen=True)
class Segmentation(_StoredModel):
    """A k-means model over features standardized to mean 0 and variance 1."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        segments: int,
        seed: int = 1,
    ) -> Self:
        """Fit the feature scaling and at most `segments` centroids. Constant features are scaled to 0."""
        row_count, means, stddevs = training_df.agg(
            count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
        ).first()
        means = [mean or 0.0 for mean in means]
        # Floating-point rounding can give a constant feature a tiny non-zero standard deviation.
        stddevs = [stddev if stddev and stddev > 1e-9 else 1.0 for stddev in stddevs]
        baseline_model = cls(list(features), means, stddevs, [[0.0] * len(features)])
        if not row_count:
            return baseline_model
        vectors = training_df.select(
            array_to_vector(
                F.expr(f"array({', '.join(baseline_model._scaled())})")
            ).alias("features")
        )
        model = KMeans(k=segments, seed=seed, maxIter=40, tol=0.02).fit(vectors)
        return cls(
            list(features),
            means,
            stddevs,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    def segment(self) -> Column:
        """Return the zero-based index of the nearest centroid. Requires the feature columns."""
        distances = ", ".join(
            " + ".join(
                f"pow({feature_expr} - {coordinate!r}D, 2)"
                for feature_expr, coordinate in zip(self._scaled(), centroid)
            )
            for centroid in self.centres
        )
        return F.expr(
            f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
        )

    def _scaled(self) -> list[str]:
        return [
            f"({identifier(name)} - {mean!r}D) / {stddev!r}D"
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
