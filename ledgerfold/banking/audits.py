"""Audits for records that the reports omit or double-count, and reconciliation against the source system."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerfold.banking import schemas
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS
from ledgerfold.functions import utc
from ledgerfold.operators import cdc, quality
from ledgerfold.operators.combine import diff_snapshots, join_dimension, union_by_name
from ledgerfold.scratch import materialize


def find_orphan_transactions(
    ledger: DataFrame, account_changes: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Return ledger rows that reports omit for lack of an active customer, with the first failed referential check."""
    customers = (
        cdc.deduplicate_changes(
            cdc.prune_columns(customer_changes, CUSTOMERS.spec, []), CUSTOMERS.spec
        )
        .groupBy("customer_id")
        .agg(
            expr("any(NOT is_delete) AS ever_lived"),
            expr("max_by(is_delete, op_ts) AS owner_deleted"),
        )
    )
    accounts = cdc.get_latest_changes(
        cdc.prune_columns(account_changes, ACCOUNTS.spec, ["customer_id"]),
        ACCOUNTS.spec,
    )
    account_checks = join_dimension(
        accounts, customers, "customer_id", "left"
    ).selectExpr(
        "account_id",
        "if(is_delete, NULL, customer_id) AS customer_id",
        """CASE WHEN is_delete THEN 'ACCOUNT_DELETED'
                WHEN customer_id IS NULL THEN 'NO_CUSTOMER_ID'
                WHEN ever_lived IS NOT TRUE THEN 'CUSTOMER_UNKNOWN'
                WHEN owner_deleted THEN 'CUSTOMER_DELETED'
                ELSE 'INTACT' END AS verdict""",
    )
    classified = join_dimension(
        ledger, account_checks, "account_id", "left"
    ).selectExpr(
        "transaction_id",
        "account_id",
        "customer_id",
        "amount",
        "transaction_date",
        "coalesce(verdict, if(account_id IS NULL, 'NO_ACCOUNT_ID', 'ACCOUNT_UNKNOWN')) AS reason",
    )
    return classified.filter("reason != 'INTACT'")


def duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Return transactions inserted more than once, with the amount by which the duplicates overstate the ledger.

    A plain count finds the few duplicate IDs first, so the expensive distinct counts run only on their rows.
    Materializing those IDs gives Spark size statistics, which often lets it filter the ledger without a shuffle.
    """
    duplicate_ids = (
        ledger.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .select("transaction_id")
    )
    first_loaded_expr = "min(struct(_load_timestamp, amount))"
    return (
        join_dimension(
            ledger,
            materialize(duplicate_ids, "repeated-ids"),
            "transaction_id",
            "left_semi",
        )
        .groupBy("transaction_id")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT amount) AS distinct_amounts"),
            expr("count(DISTINCT _file_name) AS distinct_files"),
            expr("min(_load_timestamp) AS first_loaded_at"),
            expr("max(_load_timestamp) AS last_loaded_at"),
            expr(
                f"cast(sum(amount) - {first_loaded_expr}.amount AS decimal(25, 2)) AS excess_amount"
            ),
        )
    )


def stale_accounts(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return current accounts that are stale because the balance rule dropped a newer change."""
    spec = ACCOUNTS.spec
    published = accounts.selectExpr(
        "account_id", "balance AS published_balance", "op_ts AS published_op_ts"
    )
    quarantined = cdc.prepare_changes(
        quality.get_quarantined_rows(ACCOUNTS.normalized(raw), ACCOUNTS.rules), spec
    )
    stale_accounts = (
        join_dimension(quarantined, published, "account_id")
        .filter("op_ts > published_op_ts")
        .groupBy(*published.columns)
        .agg(
            expr("count(DISTINCT op_ts) AS missed_changes"),
            expr("max(struct(op_ts, source_ts, is_delete, balance)) AS latest"),
        )
    )
    return stale_accounts.selectExpr(
        *published.columns,
        "missed_changes",
        "latest.op_ts AS latest_op_ts",
        "latest.balance AS latest_balance",
        """CASE WHEN latest.is_delete THEN 'MISSED_DELETE'
                WHEN latest.balance < 0 THEN 'OVERDRAWN'
                ELSE 'NO_BALANCE' END AS reason""",
    )


def reconcile_accounts(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts that differ between a source snapshot and the state built from the CDC feed."""
    diff = diff_snapshots(
        ACCOUNTS.tidy(snapshot),
        accounts,
        ["account_id"],
        schemas.ACCOUNT.names[1:],
        added="ONLY_IN_FEED",
        removed="ONLY_IN_SOURCE",
        changed="DIFFERENT",
    )
    return diff.selectExpr(
        "account_id",
        "difference AS finding",
        "differing_columns",
        "old.balance AS source_balance",
        "new.balance AS feed_balance",
    )


def build_account_corrections(
    snapshot: DataFrame, accounts: DataFrame, snapshot_ts: datetime
) -> DataFrame:
    """Build the changes, timestamped at `snapshot_ts`, that would sync the account state with the source snapshot.

    `blocked_by` names the drop rule that would reject a change, such as one with a negative balance. Those accounts
    can only be fixed at the source. The remaining changes match the account feed's schema once that column is
    dropped, and applying them repairs missing changes without a full snapshot reload.
    """
    corrections = cdc.derive_changes_from_snapshots(
        accounts, ACCOUNTS.tidy(snapshot), [ACCOUNTS.key]
    )
    timestamped = corrections.withColumns(
        {name: lit(snapshot_ts) for name in schemas.CHANGE_TIMES.names}
    )
    return timestamped.withColumn(
        "blocked_by", quality.first_violated_drop_rule(ACCOUNTS.rules)
    )


def reconcile_ledger(snapshot: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare daily control totals between a source snapshot and the ledger, counting rows missing from each side."""
    day = utc.day("transaction_date").alias("transaction_day")
    sides = {"source": snapshot.filter("amount != 0"), "ledger": ledger}
    combined = union_by_name(
        df.select("transaction_id", day, col("amount").alias(side))
        for side, df in sides.items()
    )
    per_id_and_day = combined.groupBy("transaction_id", "transaction_day").agg(
        *(count(side).alias(f"{side}_rows") for side in sides),
        *(F.sum(side).alias(side) for side in sides),
    )
    # Pre-aggregation avoids skew in this window: even an ID with millions of duplicates has only one row per day.
    id_window = Window.partitionBy("transaction_id")
    flagged = per_id_and_day.withColumns(
        {f"in_{side}": F.max(f"{side}_rows").over(id_window) > 0 for side in sides}
    )
    totals = flagged.groupBy("transaction_day").agg(
        *(expr(f"sum({side}_rows) AS {side}_rows") for side in sides),
        *(
            expr(f"cast(coalesce(sum({side}), 0) AS decimal(25, 2)) AS {side}_amount")
            for side in sides
        ),
        expr(
            "sum(if(in_ledger AND transaction_id IS NOT NULL, 0, source_rows)) AS missing_in_ledger"
        ),
        expr(
            "sum(if(in_source AND transaction_id IS NOT NULL, 0, ledger_rows)) AS missing_in_source"
        ),
    )
    return totals.selectExpr(
        "*",
        "source_rows = ledger_rows AND source_amount = ledger_amount "
        "AND missing_in_ledger = 0 AND missing_in_source = 0 AS balanced",
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the accounts that a merge inserted, updated or deleted, with their old and new values."""
    compare_columns = [*schemas.ACCOUNT.names[1:], "op_ts"]
    diff = diff_snapshots(
        before,
        after,
        ["account_id"],
        compare_columns,
        added="INSERT",
        removed="DELETE",
        changed="UPDATE",
    )
    output_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in ("balance", "status", "op_ts")
        for side in ("old", "new")
    ]
    return diff.selectExpr("account_id", "difference AS merge_action", *output_exprs)


def find_restated_days(
    old_report: DataFrame, new_report: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the groups dated before `cutoff_date` whose count or amount differs between two daily summaries."""
    group_keys = ["transaction_date", "account_type", "transaction_type"]
    date_filter = f"transaction_date < DATE '{cutoff_date}'"
    diff = diff_snapshots(
        old_report.filter(date_filter),
        new_report.filter(date_filter),
        group_keys,
        ["transaction_count", "total_amount"],
    )
    return diff.selectExpr(
        *group_keys,
        "difference AS change_kind",
        "old.transaction_count AS old_count",
        "new.transaction_count AS new_count",
        "old.total_amount AS old_amount",
        "new.total_amount AS new_amount",
    )
