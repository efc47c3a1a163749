"""Predict the risk that an active account will close soon, based on its balances and activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerfold.banking import gold
from ledgerfold.banking.books import Books
from ledgerfold.banking.feeds import ACCOUNTS
from ledgerfold.operators import cdc
from ledgerfold.operators.learning import Scorecard, build_feature_columns

PREDICTION_HORIZON = timedelta(days=60)

_FEATURES = {
    "log_balance": "ln(1 + balance)",
    "usual_log_balance": "usual_log_balance",
    "log_transaction_rate": "ln((1 + coalesce(transactions, 0)) / (20 + days_known))",
    "log_recent_transactions": "ln(1 + coalesce(recent_transactions, 0))",
    "log_idle_days": "ln(1 + least(idle_days, days_known, 60))",
    "is_business": "account_type <=> 'BUSINESS'",
    "is_savings": "account_type <=> 'SAVINGS'",
    "is_fixed_term": "account_type <=> 'FIXED TERM'",
}


def train(books: Books, cutoff: datetime, model_dir: str) -> None:
    """Fit and save a model on the accounts active one horizon before the cutoff, whose labels are known by the cutoff."""
    examples = _build_examples(books, cutoff - PREDICTION_HORIZON)
    Scorecard.fit(examples, list(_FEATURES), "closed").save(
        examples.sparkSession, model_dir
    )


def score(books: Books, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return a `score` from pre-cutoff data and the actual `closed` label for each account active at the cutoff."""
    examples = _build_examples(books, cutoff)
    probability = Scorecard.load(examples.sparkSession, model_dir).probability()
    return examples.select("account_id", "closed", probability.alias("score"))


def _build_examples(books: Books, cutoff: datetime) -> DataFrame:
    """Build pre-cutoff features for accounts active at the cutoff, labelled by whether they `closed` within the horizon."""
    days_ago = expr(f"({cutoff.timestamp()} - double(op_ts)) / 86400").alias("days_ago")
    before_cutoff = col("op_ts") < lit(cutoff)
    closed_in_horizon = (
        ~before_cutoff
        & (col("op_ts") < lit(cutoff + PREDICTION_HORIZON))
        & expr("status <=> 'CLOSED'")
    )
    changes = cdc.prune_columns(
        books.account_changes, ACCOUNTS.spec, ["account_type", "balance", "status"]
    )
    accounts = (
        cdc.deduplicate_changes(changes, ACCOUNTS.spec)
        .select(
            "*",
            days_ago,
            before_cutoff.alias("known"),
            closed_in_horizon.alias("closes"),
        )
        .groupBy("account_id")
        .agg(
            expr(
                "max(struct(op_ts, is_delete, status, account_type, balance)) FILTER (WHERE known) AS state"
            ),
            expr("avg(ln(1 + balance)) FILTER (WHERE known) AS usual_log_balance"),
            expr("max(days_ago) AS days_known"),
            expr("any(closes) AS closed"),
        )
        .selectExpr("*", "state.*")
    )
    activity = (
        books.ledger.filter(before_cutoff)
        .select("account_id", days_ago)
        .groupBy("account_id")
        .agg(
            expr("count(*) AS transactions"),
            expr("count_if(days_ago <= 30) AS recent_transactions"),
            expr("min(days_ago) AS idle_days"),
        )
    )
    active_accounts = gold.filter_open_accounts(cdc.drop_deletes(accounts)).join(
        activity, "account_id", "left"
    )
    return active_accounts.select(
        "account_id", "closed", *build_feature_columns(_FEATURES)
    )
