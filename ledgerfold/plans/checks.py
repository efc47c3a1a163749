"""Jobs that measure and enforce data quality, and reconcile the derived datasets with the source."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.banking import arrivals, audits, schemas, screening, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from ledgerfold.operators import cdc, profile, quality
from ledgerfold.operators.combine import union_with_labels, union_by_name
from ledgerfold.plans.extract import (
    RUN_CLOCK,
    SNAPSHOT_TIME,
    TODAY,
    Extract,
    run_per_feed,
    create_scratch_append_table,
    create_scratch_snapshot_table,
)
from ledgerfold.session import run_concurrently


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw feeds for nulls, distinct values and text formatting issues.

    Returns one row per feed and column, with exact counts. Use it as the basis for new data quality rules.
    """
    extract = Extract(spark, data_dir)
    return run_per_feed(
        spark,
        lambda feed: profile.profile_columns(
            extract.raw(feed).selectExpr(*feed.change_schema.names)
        ),
    )


def feed_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(hours=4)
) -> DataFrame:
    """List gaps in which a feed had no changes or heartbeats, to detect CDC reader outages.

    Returns one row per gap, including ongoing gaps. An idle feed still sends heartbeats, which count as activity.
    """
    extract = Extract(spark, data_dir)
    return arrivals.find_feed_gaps(
        {feed.name: extract.raw(feed) for feed in FEEDS}, longer_than, RUN_CLOCK
    )


def feed_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes that imply the source lost an earlier insert or delete of the record.

    Unlike a reconciliation, this needs no snapshot, so it can run after every load.
    """
    extract = Extract(spark, data_dir)
    return run_per_feed(
        spark, lambda feed: arrivals.find_lifecycle_violations(feed, extract.raw(feed))
    )


def quality_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked and violating row counts for all twelve rules, without dropping rows or failing.

    This dry run shows how the drop and fail rules would affect the feeds.
    """
    extract = Extract(spark, data_dir)
    counts_df = union_by_name(
        screening.count_rule_violations(feed, extract.raw(feed), TODAY)
        for feed in FEEDS
    )
    return create_scratch_snapshot_table(spark, "rule_counts").replace(counts_df)


def quality_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed into a table of valid rows and a quarantine table, and list what was rejected and why.

    The quarantine table keeps each dropped change in full, so it can be inspected, corrected and replayed.
    """

    def quarantine_invalid_rows(feed: Feed) -> DataFrame:
        changes_df = feed.normalized(Extract(spark, data_dir).raw(feed))
        rules = screening.business_rules(feed, TODAY)
        outputs = {
            "passed": quality.filter_valid_rows(changes_df, rules),
            "quarantine": quality.get_quarantined_rows(changes_df, rules),
        }
        _, quarantine_df = run_concurrently(
            spark,
            lambda name: create_scratch_snapshot_table(
                spark, f"{feed.entity}_{name}"
            ).replace(outputs[name]),
            outputs,
        )
        return screening.get_rejected_values(feed, quarantine_df)

    return run_per_feed(spark, quarantine_invalid_rows)


def quality_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each customer backfill file as a whole, and report the validation result per file.

    An invalid file does not block the others, and no file is ever partially loaded.
    """
    backfill_df = Extract(spark, data_dir).table(
        "customer_backfill", CUSTOMERS.raw_schema
    )
    target_table = create_scratch_append_table(spark, "admitted_customers")
    log_table = create_scratch_append_table(spark, "delivery_verdicts")
    screening.ingest_valid_files(
        backfill_df, TODAY, target_table, log_table, "backfill"
    )
    return screening.build_file_validation_report(log_table.read(), target_table.read())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three silver tables with their declared schemas, and report nulls in required columns.

    Returns one row per table and column, showing whether each table meets its schema contract with consumers.
    """
    books = Extract(spark, data_dir).books()
    silver_dfs = {
        "customer_silver": cdc.build_scd2_history(
            books.customer_changes, CUSTOMERS.spec
        ),
        "account_silver": books.accounts(*schemas.ACCOUNT.names),
        "transaction_silver": books.ledger,
    }

    def conform_and_validate(table_name: str) -> tuple[str, DataFrame]:
        declared_schema = schemas.DECLARED_SILVER[table_name]
        conformed_df = profile.conform_to_schema(
            silver.add_cdc_timestamp(silver_dfs[table_name], RUN_CLOCK), declared_schema
        )
        return table_name, profile.check_nullability(
            create_scratch_snapshot_table(spark, table_name).replace(conformed_df),
            declared_schema,
        )

    return union_with_labels(
        "dataset", dict(run_concurrently(spark, conform_and_validate, silver_dfs))
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger rows that the reports silently drop, with the broken reference that explains each.

    These rows and those of `transaction_analytics` together make up the full ledger.
    """
    books = Extract(spark, data_dir).books()
    return audits.find_orphan_transactions(
        books.ledger, books.account_changes, books.customer_changes
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions inserted more than once, and the amount by which they inflate the ledger.

    Returns one row per duplicated ID. The feed has at-least-once delivery, and the ledger does not deduplicate.
    """
    return audits.duplicate_transactions(Extract(spark, data_dir).books().ledger)


def stale_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose published state is stale because the balance rule dropped a newer change.

    Returns one row per account, with its latest dropped change. The reports still use the stale balances.
    """
    books = Extract(spark, data_dir).books()
    return audits.stale_accounts(
        books.raw(ACCOUNTS), books.accounts("balance", "op_ts")
    )


def reconcile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that differ between the source snapshot and the CDC state as of the snapshot time.

    A mismatch means that a change was lost, was dropped by a rule, or bypassed the change log.
    """
    extract = Extract(spark, data_dir)
    accounts_df = (
        extract.books().before("op_ts", SNAPSHOT_TIME).accounts(*schemas.ACCOUNT.names)
    )
    return audits.reconcile_accounts(extract.snapshot(ACCOUNTS), accounts_df)


def account_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes that would make the accounts match the source snapshot.

    Returns one row per mismatched account, in the feed's schema. It can be applied unless `blocked_by` names a rule.
    """
    extract = Extract(spark, data_dir)
    accounts_df = (
        extract.books().before("op_ts", SNAPSHOT_TIME).accounts(*schemas.ACCOUNT.names)
    )
    corrections_df = audits.build_account_corrections(
        extract.snapshot(ACCOUNTS), accounts_df, SNAPSHOT_TIME
    )
    return create_scratch_snapshot_table(spark, "account_corrections").replace(
        corrections_df
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily control totals between the source snapshot and the ledger as of the snapshot time.

    Returns one row per day. A day is balanced if counts and amounts match and neither side is missing a transaction.
    """
    extract = Extract(spark, data_dir)
    ledger_df = extract.books().before("op_ts", SNAPSHOT_TIME).ledger
    return audits.reconcile_ledger(extract.snapshot(TRANSACTIONS), ledger_df)
