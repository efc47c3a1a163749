"""Business reports beyond the three gold tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    isnull,
    lit,
    month,
    row_number,
    upper,
    year,
)

from ledgerfold.banking import gold
from ledgerfold.banking.feeds import KNOWN_TRANSACTION_TYPES
from ledgerfold.functions import utc
from ledgerfold.operators.combine import join_snapshots
from ledgerfold.operators.timeline import (
    RunningAggregate,
    Timeline,
    apply_over_timelines,
)


def build_tier_frequency_matrix(behavior: DataFrame) -> DataFrame:
    """Aggregate customers, balances and transactions by tier and frequency, with customer and balance shares."""
    cells = behavior.groupBy("customer_tier", "transaction_frequency").agg(
        expr("count(*) AS customers"),
        expr(
            "cast(coalesce(sum(total_balance), 0) AS decimal(25, 2)) AS total_balance"
        ),
        expr("coalesce(sum(total_transactions), 0) AS total_transactions"),
    )
    # Four tiers and three frequency classes give at most twelve cells, which fit in one row with the grand totals.
    matrix = cells.selectExpr(
        "collect_list(struct(*)) AS cells",
        "sum(customers) AS everyone",
        "sum(total_balance) AS everything",
    )
    return matrix.selectExpr("inline(cells)", "everyone", "everything").selectExpr(
        *cells.columns,
        "customers / everyone AS customer_share",
        "try_divide(double(total_balance), double(everything)) AS balance_share",
    )


def tier_migration(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Aggregate customers and balances by tier transition between two summaries. Missing customers get tier NONE."""
    columns = ["customer_id", "customer_tier", "total_balance"]
    return (
        join_snapshots(
            old_summary.selectExpr(*columns),
            new_summary.selectExpr(*columns),
            ["customer_id"],
        )
        .groupBy(
            expr("coalesce(old.customer_tier, 'NONE') AS from_tier"),
            expr("coalesce(new.customer_tier, 'NONE') AS to_tier"),
        )
        .agg(
            expr("count(*) AS customers"),
            expr(
                "cast(coalesce(sum(old.total_balance), 0) AS decimal(25, 2)) AS balance_before"
            ),
            expr(
                "cast(coalesce(sum(new.total_balance), 0) AS decimal(25, 2)) AS balance_after"
            ),
        )
    )


def transaction_rollup(analytics: DataFrame) -> DataFrame:
    """Roll up totals and distinct customer counts by year, month, account type and transaction type.

    `depth` is the number of dimensions a row is grouped by, which distinguishes subtotals from null values.
    Rollup duplicates its input once per grouping level, so transactions are pre-aggregated per customer.
    """
    day = utc.day("transaction_date")
    dimensions = ["year", "month", "account_type", "transaction_type"]
    per_customer = (
        analytics.withColumns({"year": year(day), "month": month(day)})
        .groupBy(*dimensions, "customer_id")
        .agg(
            expr("count(transaction_id) AS transactions"), expr("sum(amount) AS amount")
        )
    )
    totals = per_customer.rollup(*dimensions).agg(
        expr(f"{len(dimensions)} - bit_count(grouping_id()) AS depth"),
        expr("sum(transactions) AS transaction_count"),
        expr("cast(sum(amount) AS decimal(25, 2)) AS total_amount"),
        expr("count(DISTINCT customer_id) AS customers"),
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def build_statement_lines(ledger: DataFrame) -> DataFrame:
    """Return each account's deposits, withdrawals and transfers with the running net cash flow."""
    lines = ledger.filter(
        f"account_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type IN {KNOWN_TRANSACTION_TYPES}"
    ).selectExpr(
        "account_id",
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "if(transaction_type = 'DEPOSIT', amount, -amount) AS signed_amount",
    )

    def add_running_net(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.running(
            df, running_net=RunningAggregate("sum", "signed_amount")
        )

    return apply_over_timelines(
        lines, ["account_id"], "transaction_date", add_running_net
    )


def dormant_accounts(
    accounts: DataFrame, ledger: DataFrame, as_of_date: date, inactivity_days: int = 90
) -> DataFrame:
    """Return accounts still marked active that were opened before the inactivity period and had no transactions in it."""
    cutoff = lit(as_of_date - timedelta(days=inactivity_days))
    activity = ledger.groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction_date")
    )
    last_active_day = utc.day("last_transaction_date")
    return (
        gold.filter_open_accounts(accounts)
        .filter(isnull("opened_date") | (col("opened_date") < cutoff))
        .join(activity, "account_id", "left")
        .filter(last_active_day.isNull() | (last_active_day < cutoff))
        .selectExpr(
            "account_id",
            "customer_id",
            "account_type",
            "balance",
            "last_transaction_date",
        )
        .withColumn("idle_days", datediff(lit(as_of_date), last_active_day))
    )


def top_merchants(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by card spending in each month, grouping names case-insensitively.

    Spark limits each partition to its local top N before shuffling for the ranking window.
    """
    spending = (
        ledger.filter(
            "transaction_type = 'WITHDRAWAL' AND transaction_date IS NOT NULL AND merchant != ''"
        )
        .groupBy(
            utc.month("transaction_date").alias("month_start"),
            upper("merchant").alias("merchant"),
        )
        .agg(
            expr("sum(amount) AS total_amount"),
            expr("count(*) AS payments"),
            expr("count(DISTINCT account_id) AS accounts"),
        )
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("total_amount"), "merchant"
    )
    return (
        spending.withColumn("merchant_rank", row_number().over(rank_window))
        .filter(f"merchant_rank <= {top_n}")
        .selectExpr(
            "month_start",
            "merchant_rank",
            "merchant",
            "total_amount",
            "payments",
            "accounts",
        )
    )
