"""Historical queries: audit trails, monthly balances and point-in-time transaction enrichment."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
)

from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS
from ledgerfold.functions import utc
from ledgerfold.operators import cdc
from ledgerfold.scratch import materialize

AUDITED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "date_of_birth",
)

# Account and owner attributes added to each transaction, as output column -> source column.
_ACCOUNT_DETAILS = {
    "account_type": "account_type",
    "account_status": "status",
    "account_balance": "balance",
    "customer_id": "customer_id",
}
_OWNER_DETAILS = {
    "last_name": "last_name",
    "email": "email",
    "customer_valid_from": "op_ts",
}


def customer_field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per changed field in each customer version, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(previous_{name}), string({name})" for name in AUDITED_FIELDS
    )
    return (
        cdc.add_before_images(changes, CUSTOMERS.spec, AUDITED_FIELDS)
        .selectExpr(
            "customer_id",
            "op_ts AS changed_at",
            f"stack({len(AUDITED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
            "after_delete",
        )
        .filter("NOT old_value <=> new_value")
    )


def build_account_status_periods(changes: DataFrame) -> DataFrame:
    """Return each account's periods of unchanged owner, type and status, with opening and closing balances."""
    return cdc.build_tracked_history(
        changes,
        ACCOUNTS.spec,
        tracked=["customer_id", "account_type", "status"],
        measured=["balance"],
    )


def month_end_balances(
    changes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the month-end state and monthly balance change of every non-deleted account.

    Changes are first reduced to the latest one per account and month, so each window partition holds
    at most one row per reported month, even for high-volume accounts.
    """
    start_month = lit(first_month.replace(day=1))
    end_month = lit(last_month.replace(day=1))
    state_columns = ["customer_id", "account_type", "status", "balance"]
    with_month = cdc.prune_columns(changes, ACCOUNTS.spec, state_columns).withColumn(
        "month", greatest(utc.month("op_ts"), start_month)
    )
    latest_per_month = cdc.get_latest_changes(
        with_month.filter(col("month") <= end_month), ACCOUNTS.spec, per=["month"]
    )
    account_window = Window.partitionBy("account_id").orderBy("month")
    periods = latest_per_month.withColumns(
        {
            "until": coalesce(
                add_months(lead("month").over(account_window), -1), end_month
            ),
            "earlier_balance": lag(expr("if(is_delete, NULL, balance)")).over(
                account_window
            ),
        }
    )
    return (
        cdc.drop_deletes(periods)
        .selectExpr(
            "*",
            "explode(sequence(0, int(timestampdiff(MONTH, month, until)))) AS months_on",
        )
        .selectExpr(
            "account_id",
            "last_day(add_months(month, months_on)) AS month_end",
            *state_columns,
            "balance - if(months_on = 0, earlier_balance, balance) AS balance_change",
        )
    )


def average_monthly_balances(
    changes: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return each account's minimum, maximum and time-weighted average balance per UTC month in [since, until).

    Interest and fee waivers are based on these rather than on the month-end balance. `open_seconds` is
    how long the account existed during the month.
    """
    versions = cdc.build_scd2_history(
        cdc.prune_columns(changes, ACCOUNTS.spec, ["balance"]), ACCOUNTS.spec
    )
    balance_intervals = versions.select(
        "account_id",
        "balance",
        greatest("valid_from", lit(since)).alias("held_from"),
        least("valid_to", lit(until)).alias("held_to"),
    ).filter("held_from < held_to")
    months = explode(
        sequence(utc.month("held_from"), utc.month("held_to"), expr("INTERVAL 1 MONTH"))
    )
    overlap_end = least("held_to", utc.midnight(add_months("month_start", 1)))
    overlap_start = greatest("held_from", utc.midnight(col("month_start")))
    return (
        balance_intervals.withColumn("month_start", months)
        .withColumn("micros", unix_micros(overlap_end) - unix_micros(overlap_start))
        .filter("micros > 0")
        .groupBy("account_id", "month_start")
        .agg(
            expr("sum(micros) div 1000000 AS open_seconds"),
            expr("min(balance) AS lowest_balance"),
            expr("max(balance) AS highest_balance"),
            # Integer division avoids precision loss and truncates the average to whole cents.
            expr(
                "cast(sum(balance * micros) div (sum(micros) * 0.01) * 0.01 AS decimal(15, 2)) AS average_balance"
            ),
        )
    )


def enrich_transactions_as_of(
    ledger: DataFrame, account_changes: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Join each ledger row to the account and customer versions that were valid at the transaction time."""
    transactions = ledger.selectExpr(
        "transaction_id", "account_id", "transaction_date", "amount"
    )
    with_account = cdc.join_as_of(
        transactions,
        account_changes,
        ACCOUNTS.spec,
        "transaction_date",
        _ACCOUNT_DETAILS,
    )
    materialized = materialize(with_account, "as-of")
    return cdc.join_as_of(
        materialized,
        customer_changes,
        CUSTOMERS.spec,
        "transaction_date",
        _OWNER_DETAILS,
    )
