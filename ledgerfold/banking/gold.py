"""Gold layer aggregates: customer summary, daily transaction summary and customer behavior."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, datediff, expr, lit, try_divide, when

from ledgerfold.functions import utc

# Minimum total balance for each tier.
TIER_THRESHOLDS = {"PREMIUM": 100_000, "GOLD": 50_000, "SILVER": 10_000}

# Exclusive lower bound on the activity ratio for each frequency category.
FREQUENCY_THRESHOLDS = {"HIGH": 1, "MEDIUM": 0.5}


def customer_tier(balance_column: str) -> Column:
    """Return the customer tier for a total balance. A null balance maps to STANDARD."""
    when_clauses = " ".join(
        f"WHEN {balance_column} >= {threshold} THEN '{tier}'"
        for tier, threshold in TIER_THRESHOLDS.items()
    )
    return expr(f"CASE {when_clauses} ELSE 'STANDARD' END")


def transaction_frequency(
    count_column: str, last_transaction_column: str, as_of: datetime
) -> Column:
    """Classify activity by the ratio of lifetime transactions to calendar days since the last transaction.

    The ratio is undefined when the last transaction falls on the `as_of` date, so that customer is classified as LOW.
    """
    ratio = try_divide(
        count_column, datediff(lit(utc.today(as_of)), utc.day(last_transaction_column))
    )
    return coalesce(
        *(
            when(ratio > threshold, name)
            for name, threshold in FREQUENCY_THRESHOLDS.items()
        ),
        lit("LOW"),
    )


def filter_open_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts with ACTIVE status, which count towards the customer's total balance."""
    return accounts.filter("status = 'ACTIVE'")


def customer_summary(
    customers: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize each active customer's open accounts, total balance and tier.

    Accounts are pre-aggregated by customer, so the join is one-to-one however many accounts a customer owns.
    """
    account_totals = (
        filter_open_accounts(accounts)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS accounts"),
            expr("sum(balance) AS total_balance"),
            expr("max(opened_date) AS latest_account_open_date"),
            expr("sort_array(collect_set(account_type)) AS types"),
        )
    )
    summary = customers.join(account_totals, "customer_id", "left").selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "coalesce(accounts, 0) AS total_accounts",
        "total_balance",
        "latest_account_open_date",
        "coalesce(types, array()) AS account_types",
    )
    return summary.withColumns(
        {"customer_tier": customer_tier("total_balance"), "last_updated": lit(as_of)}
    )


def build_daily_transaction_summary(analytics: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate transaction counts and amounts by UTC day, account type and transaction type."""
    day = utc.day("transaction_date").alias("transaction_date")
    return analytics.groupBy(day, "account_type", "transaction_type").agg(
        expr("count(transaction_id) AS transaction_count"),
        expr("sum(amount) AS total_amount"),
        expr("avg(amount) AS average_amount"),
        expr("min(amount) AS min_amount"),
        expr("max(amount) AS max_amount"),
        lit(as_of).alias("last_updated"),
    )


def customer_behavior(
    summary: DataFrame, accounts: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich the customer summary with lifetime transaction statistics for current accounts and a frequency category.

    Statistics are null for customers with no transactions. The ledger is pre-aggregated by account and transaction
    type to avoid join skew, so even a high-volume settlement account contributes only a few rows.
    """
    account_stats = ledger.groupBy("account_id", "transaction_type").agg(
        expr("count(*) AS entries"),
        expr("count(transaction_id) AS transactions"),
        expr("sum(amount) AS amount"),
        expr("max(transaction_date) AS last_date"),
    )
    customer_stats = (
        account_stats.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(
            expr("sum(transactions) AS total_transactions"),
            expr("cast(sum(amount) AS decimal(25, 2)) AS total_transaction_amount"),
            expr(
                "cast(total_transaction_amount / sum(entries) AS decimal(19, 6)) AS avg_transaction_amount"
            ),
            expr("count(DISTINCT transaction_type) AS unique_transaction_types"),
            expr("max(last_date) AS last_transaction_date"),
        )
    )
    frequency = transaction_frequency(
        "total_transactions", "last_transaction_date", as_of
    )
    return summary.join(customer_stats, "customer_id", "left").withColumn(
        "transaction_frequency", frequency
    )
