"""Predict the risk that a new transaction will be reversed, based on its attributes and its merchant's history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, ln, struct

from ledgerfold.banking import silver
from ledgerfold.banking.feeds import TRANSACTIONS
from ledgerfold.functions import utc
from ledgerfold.operators.combine import join_dimension, union_by_name
from ledgerfold.operators.learning import Scorecard, build_feature_columns
from ledgerfold.sources.tables import SnapshotTable

LABEL_MATURITY_PERIOD = timedelta(days=14)

# The two continuous features are binned, so there are few distinct feature vectors at any data volume.
_FEATURES = {
    "is_posted": "status <=> 'POSTED'",
    "is_withdrawal": "transaction_type <=> 'WITHDRAWAL'",
    "is_card_payment": "merchant IS NOT NULL",
    "at_night": "(hour < 6) IS TRUE",
    "log_amount": "rint(4 * ln(1 + abs(amount))) / 4",
    "merchant_lift": "rint(10 * merchant_lift) / 10",
}

# Pseudo-count that smooths each merchant's reversal rate towards the average for all card payments.
_PRIOR_PAYMENTS = 50


def label_reversals(raw: DataFrame) -> DataFrame:
    """Return the first insert of each transaction, with a `reversed` label and the `reversed_at` time if known."""
    insert_struct = struct(
        "op_ts",
        "amount",
        "status",
        "transaction_type",
        expr("nullif(upper(merchant), '') AS merchant"),
        utc.hour("transaction_date").alias("hour"),
    )
    inserts = silver.build_ledger_entries(raw).filter("op_ts IS NOT NULL")
    reversals = TRANSACTIONS.normalized(raw).filter(
        "op_type = 'U' AND status = 'REVERSED'"
    )
    events = [
        inserts.select("transaction_id", insert_struct.alias("inserted")),
        reversals.selectExpr("transaction_id", "op_ts AS reversed_at"),
    ]
    return (
        union_by_name(events)
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            expr("min(inserted) AS inserted"),
            expr("any(inserted IS NULL) AS reversed"),
            expr("min(reversed_at) AS reversed_at"),
        )
        .filter("inserted IS NOT NULL")
        .selectExpr("transaction_id", "inserted.*", "reversed", "reversed_at")
    )


def train(
    transactions: DataFrame,
    cutoff: datetime,
    model_dir: str,
    maturity_period: timedelta = LABEL_MATURITY_PERIOD,
) -> None:
    """Fit on the output of `label_reversals` as of the cutoff, and save the scorecard and merchant statistics.

    Only transactions older than `maturity_period` at the cutoff are used, so each has had time to be reversed.
    """
    spark = transactions.sparkSession
    mature_transactions = transactions.filter(
        col("op_ts") < lit(cutoff - maturity_period)
    ).withColumn("reversed", (col("reversed_at") < lit(cutoff)).eqNullSafe(True))
    merchant_stats = SnapshotTable(spark, f"{model_dir}/merchants").replace(
        mature_transactions.filter("merchant IS NOT NULL")
        .groupBy("merchant")
        .agg(expr("count(*) AS payments"), expr("count_if(reversed) AS reversals"))
    )
    # Exclude each example from its own merchant's statistics to avoid target leakage.
    leave_one_out = {
        "payments": expr("payments - 1"),
        "reversals": expr("reversals - int(reversed)"),
    }
    examples = _build_examples(
        join_dimension(
            mature_transactions, merchant_stats, "merchant", "left"
        ).withColumns(leave_one_out),
        merchant_stats,
    )
    Scorecard.fit(examples, list(_FEATURES), "reversed").save(spark, model_dir)


def score(transactions: DataFrame, model_dir: str) -> DataFrame:
    """Apply the saved model to the output of `label_reversals`, returning each row's `score` and `reversed` label."""
    spark = transactions.sparkSession
    merchant_stats = SnapshotTable(spark, f"{model_dir}/merchants").read()
    examples = _build_examples(
        join_dimension(transactions, merchant_stats, "merchant", "left"), merchant_stats
    )
    return examples.select(
        "transaction_id",
        "reversed",
        Scorecard.load(spark, model_dir).probability().alias("score"),
    )


def _build_examples(transactions: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Build features for transactions already joined to their merchant's `payments` and `reversals` counts."""
    (prior_rate,) = merchant_stats.selectExpr(
        "(coalesce(sum(reversals), 0) + 1) / (coalesce(sum(payments), 0) + 2)"
    ).first()
    smoothed_rate = (col("reversals") + _PRIOR_PAYMENTS * prior_rate) / (
        col("payments") + _PRIOR_PAYMENTS
    )
    with_lift = transactions.withColumn(
        "merchant_lift", coalesce(ln(smoothed_rate / prior_rate), lit(0.0))
    )
    return with_lift.select(
        "transaction_id", "reversed", *build_feature_columns(_FEATURES)
    )
