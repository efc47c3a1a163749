"""Customer segmentation using k-means clustering on the behaviour report."""

from pyspark.sql import DataFrame

from ledgerfold.operators.learning import Segmentation

# Feature name -> source column in the behaviour report. Each feature is log1p of the column's absolute value.
FEATURES = {
    "log_balance": "total_balance",
    "log_accounts": "total_accounts",
    "log_transactions": "total_transactions",
    "log_amount": "avg_transaction_amount",
}


def features(behavior: DataFrame) -> DataFrame:
    """Return each customer's ID and log-transformed features, treating nulls as 0."""
    feature_exprs = (
        f"log1p(abs(double(coalesce({source_column}, 0)))) AS {name}"
        for name, source_column in FEATURES.items()
    )
    return behavior.selectExpr("customer_id", *feature_exprs)


def train(customer_features: DataFrame, model_dir: str, num_segments: int = 5) -> None:
    """Fit and save the feature scaling and centroids. Takes the output of `features` and scans it several times."""
    Segmentation.fit(customer_features, list(FEATURES), num_segments).save(
        customer_features.sparkSession, model_dir
    )


def score(customer_features: DataFrame, model_dir: str) -> DataFrame:
    """Assign each row from `features` to the `segment` with the nearest saved centroid."""
    return customer_features.withColumn(
        "segment",
        Segmentation.load(customer_features.sparkSession, model_dir).segment(),
    )
