"""Reporting, approximate aggregation, risk and ML jobs built on the derived banking datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerfold.banking import estimates, reports, risk
from ledgerfold.banking.feeds import TRANSACTIONS
from ledgerfold.banking.models import closure, forecast, reversal, segments
from ledgerfold.plans.extract import (
    APRIL,
    JUNE,
    MAY,
    TODAY,
    Extract,
    create_scratch_snapshot_table,
)
from ledgerfold.scratch import materialize, new_scratch_path


def tier_frequency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers by balance tier and activity class.

    Returns one row per combination with its share of customers and balances, showing where balances are inactive.
    """
    return reports.build_tier_frequency_matrix(
        Extract(spark, data_dir).books().customer_behavior()
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how customers and their balances moved between tiers since the start of the quarter.

    Returns one row per pair of tiers. NONE marks customers who have joined or left.
    """
    books = Extract(spark, data_dir).books()
    return reports.tier_migration(
        books.before("op_ts", APRIL).customer_summary(), books.customer_summary()
    )


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction totals and distinct customers by year, month, account type and transaction type.

    Includes subtotals at every level, because distinct counts are not additive.
    """
    return reports.transaction_rollup(Extract(spark, data_dir).books().analytics())


def account_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statement lines: each account's transactions with the running net cash flow.

    Deposits are inflows; withdrawals and transfers are outflows. Lines with the same timestamp show the same total.
    """
    return reports.build_statement_lines(Extract(spark, data_dir).books().ledger)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are still marked active but have had no transactions for 90 days.

    These are candidates for a reminder or a status change.
    """
    books = Extract(spark, data_dir).books()
    accounts_df = books.accounts(
        "customer_id", "account_type", "balance", "status", "opened_date"
    )
    return reports.dormant_accounts(accounts_df, books.ledger, TODAY)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by spending in each month.

    Spending is the sum of withdrawals that name the merchant, matched case-insensitively.
    """
    return reports.top_merchants(Extract(spark, data_dir).books().ledger)


def outflow_after_contact_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible account takeovers: large outflows soon after a customer's email or phone changed.

    Returns one row per change followed by outflows of at least 500 from the customer's accounts within 72 hours.
    """
    books = Extract(spark, data_dir).books()
    return risk.find_outflows_after_contact_change(
        books.customer_changes, books.analytics()
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records linked by a shared email or phone, current or historical.

    Returns one row per customer. A cluster may indicate duplicate records, a household or a fraud ring.
    """
    return risk.find_identity_clusters(
        Extract(spark, data_dir).books().customer_changes
    )


def frozen_account_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse transfers outward from frozen accounts to find connected accounts and their distance.

    Returns one row per account reached, with its nearest frozen origin, to guide further investigation.
    """
    books = Extract(spark, data_dir).books()
    return risk.trace_transfers_from_frozen_accounts(
        books.accounts("account_number", "status"), books.ledger
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one customer sketch per day, and estimate daily, monthly and overall distinct customers from them.

    Sketches are mergeable, so any period can be estimated without rescanning the ledger.
    """
    sketches_df = estimates.build_daily_customer_sketches(
        Extract(spark, data_dir).books().analytics()
    )
    return estimates.estimate_active_customers(
        create_scratch_snapshot_table(spark, "daily_customer_sketches").replace(
            sketches_df
        )
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per month and type.

    The estimates provide outlier thresholds without sorting the ledger.
    """
    return estimates.compute_amount_percentiles(Extract(spark, data_dir).books().ledger)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts and merchants in the ledger, with estimated transaction counts.

    These are concentration risks for the business, and hot keys for any job that groups by them.
    """
    return estimates.find_heavy_hitters(Extract(spark, data_dir).books().ledger)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments, as an alternative to the fixed tiers.

    Returns one row per customer with its features. Scaling parameters and centroids are saved to score new customers.
    """
    behavior_df = Extract(spark, data_dir).books().customer_behavior()
    features_df = materialize(segments.features(behavior_df), "features")
    model_path = new_scratch_path(spark, "segment-model")
    segments.train(features_df, model_path)
    return segments.score(features_df, model_path)


def account_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts active on May 1 for the risk of closing within 60 days, alongside actual outcomes.

    High scores identify customers to target for retention. The model is saved for later scoring.
    """
    books = Extract(spark, data_dir).books()
    model_path = new_scratch_path(spark, "closure-model")
    closure.train(books, MAY, model_path)
    return closure.score(books, MAY, model_path)


def transaction_reversal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions inserted since May 1 for reversal risk, alongside actual outcomes.

    High scores identify payments to review. The model is saved for later scoring.
    """
    raw_df = Extract(spark, data_dir).raw(TRANSACTIONS)
    model_path = new_scratch_path(spark, "reversal-model")
    labeled_df = materialize(reversal.label_reversals(raw_df), "outcomes")
    reversal.train(labeled_df, MAY, model_path)
    return reversal.score(labeled_df.filter(col("op_ts") >= lit(MAY)), model_path)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transaction counts per type for the first four weeks of June, alongside actual counts.

    Used for capacity planning. A day far below its forecast also suggests a stalled feed.
    """
    return forecast.forecast_daily_volumes(
        Extract(spark, data_dir).books().ledger, JUNE.date()
    )
