"""Jobs that apply CDC feeds or query their history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerfold.banking import audits, daily_loads, history, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from ledgerfold.banking.run import BankingRun
from ledgerfold.operators import cdc
from ledgerfold.operators.combine import union_with_labels
from ledgerfold.plans.extract import (
    APRIL,
    FEED_START,
    JUNE,
    RUN_CLOCK,
    SNAPSHOT_TIME,
    TODAY,
    Extract,
    create_scratch_settings,
    create_scratch_snapshot_table,
)
from ledgerfold.sources.snapshot import as_inserts
from ledgerfold.streaming import writers

# Treat a clickstream as a CDC feed: each event upserts its user's record, and an error event deletes it.
_EVENT_SCHEMA = "user_id bigint, ts timestamp, event_id bigint, event_type string, value double, props string"
_EVENTS = cdc.ChangeSpec(
    keys=["user_id"],
    sequence="ts",
    delete_when="event_type = 'error'",
    exclude=["props"],
)

# Change spec for the union of the customer and account feeds.
_RECORDS = replace(CUSTOMERS.spec, keys=["feed", "record_id"])


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).table("events", _EVENT_SCHEMA)


def _union_feed_records(rows: dict[Feed, DataFrame], *columns: str) -> DataFrame:
    return union_with_labels(
        "feed",
        {
            feed.name: rows[feed].selectExpr(f"{feed.key} AS record_id", *columns)
            for feed in rows
        },
    )


def cdc_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 1 state of a non-banking feed: the latest event for each user.

    The operator works on any feed, given a `ChangeSpec` with the key, sequence column and delete condition.
    """

    def build_state(events_df: DataFrame) -> DataFrame:
        return cdc.build_scd1_state(cdc.prepare_changes(events_df, _EVENTS), _EVENTS)

    table = create_scratch_snapshot_table(spark, "user_state")
    return writers.validate_and_replace(
        table, _read_events(spark, data_dir), [_EVENTS.placement_rule], build_state
    )


def cdc_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of a non-banking feed: each user's events.

    Each event is valid until the user's next one. The active versions equal the result of `cdc_scd1`.
    """
    table = create_scratch_snapshot_table(spark, "user_history")
    events_df, _ = writers.validate_batch(
        table, _read_events(spark, data_dir), "rebuild", [_EVENTS.placement_rule]
    )
    versions_df = cdc.build_scd2_history(
        cdc.prepare_changes(events_df, _EVENTS), _EVENTS
    )
    return table.replace(
        versions_df.selectExpr(
            "user_id", *cdc.VALIDITY_COLUMNS, "event_id", "event_type", "value"
        )
    )


def cdc_merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge June's loads into the stored account table, and list the inserted, updated and deleted rows.

    A late-arriving older change neither overwrites a newer row nor restores a deleted account, so it is not listed.
    """
    raw_df = Extract(spark, data_dir).raw(ACCOUNTS)
    run = BankingRun(spark, create_scratch_settings(spark))
    is_new = col("_load_timestamp") >= lit(JUNE)
    run.flows[ACCOUNTS].apply_once(raw_df.filter(~is_new), "earlier")
    run.flows[ACCOUNTS].apply_once(raw_df.filter(is_new), "june")
    return audits.classify_merge_actions(
        *run.tables.silver(ACCOUNTS).before_and_after("june")
    )


def cdc_many_small_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account feed into its table in one batch per load date, logging each merge's row count and duration.

    The result equals `account_silver`. The log shows whether continuous mode is cost-effective at this table size.
    """
    run = BankingRun(spark, create_scratch_settings(spark))
    daily_loads.apply_daily_batches(
        run, ACCOUNTS, Extract(spark, data_dir).raw(ACCOUNTS)
    )
    return run.tables.silver(ACCOUNTS).read()


def cdc_bootstrap_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the customer history from the source snapshot, then apply changes from the snapshot time onward.

    This initializes the history without gaps or overlaps when the source database predates the CDC feed.
    """
    extract = Extract(spark, data_dir)
    run = BankingRun(spark, create_scratch_settings(spark, stop_on_failure=False))
    run.flows[CUSTOMERS].apply_once(
        as_inserts(extract.snapshot(CUSTOMERS), SNAPSHOT_TIME), "snapshot"
    )
    run.flows[CUSTOMERS].apply_once(
        extract.raw(CUSTOMERS).filter(col("op_ts") >= lit(SNAPSHOT_TIME)), "feed"
    )
    return run.tables.silver(CUSTOMERS).read().drop("cdc_timestamp")


def cdc_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and account changes that were loaded after a newer change, and how far behind they were.

    If applied in arrival order, each of these would have overwritten newer data.
    """
    extract = Extract(spark, data_dir)
    changes_by_feed = {
        feed: feed.normalized(extract.raw(feed)) for feed in (CUSTOMERS, ACCOUNTS)
    }
    late_df = cdc.find_out_of_order_changes(
        _union_feed_records(changes_by_feed, "op_ts", "_load_timestamp AS loaded_at"),
        _RECORDS,
        "loaded_at",
    )
    return late_df.selectExpr(
        "* EXCEPT (newest_known)",
        "newest_known AS newest_known_op_ts",
        "(unix_micros(newest_known) - unix_micros(op_ts)) div 1000000 AS seconds_behind",
    )


def cdc_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each applied customer and account delete, whether it matched a live record, and when the key reappeared.

    Deletes leave no row in the silver tables, so this provides their audit trail.
    """
    books = Extract(spark, data_dir).books()
    changes_by_feed = {
        CUSTOMERS: books.customer_changes,
        ACCOUNTS: books.account_changes,
    }
    return cdc.get_applied_deletes(
        _union_feed_records(changes_by_feed, "op_ts", "source_ts", cdc.IS_DELETE),
        _RECORDS,
    )


def cdc_key_only_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer summary with key-only deletes applied instead of dropped.

    Compare with `customer_summary_gold` to find customers who remain in reports only because a delete was dropped.
    """
    return Extract(spark, data_dir).books(key_only_deletes=True).customer_summary()


def account_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an account history that starts a new version only when the owner, type or status changes.

    Returns one row per period, with its first and last balance. Balance updates would otherwise obscure these events.
    """
    return history.build_account_status_periods(
        Extract(spark, data_dir).books().account_changes
    )


def transaction_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each transaction's final status and amount, applying the updates and deletes that the ledger ignores.

    Returns one row per non-deleted transaction. Use this where settlements and reversals matter.
    """
    latest_df = silver.get_latest_transactions(
        Extract(spark, data_dir).raw(TRANSACTIONS)
    )
    return create_scratch_snapshot_table(spark, "transaction_state").replace(latest_df)


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of customer changes, with the change time and the old and new values.

    The feed has no before-images, so each version is compared with the previous one.
    """
    return history.customer_field_changes(
        Extract(spark, data_dir).books().customer_changes
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = APRIL
) -> DataFrame:
    """Return the customer versions valid at a point in time, including when each was later superseded.

    Validity is based on event time, so earlier changes are included even if they were loaded after `instant`.
    """
    attribute_cols = ["first_name", "last_name", "email", "phone", "address"]
    changes_df = cdc.prune_columns(
        Extract(spark, data_dir).books().customer_changes,
        CUSTOMERS.spec,
        attribute_cols,
    )
    versions_df = cdc.filter_valid_at(
        cdc.build_scd2_history(changes_df, CUSTOMERS.spec), instant
    )
    return versions_df.selectExpr(
        "customer_id", *attribute_cols, "valid_from", "valid_to"
    )


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the account state and customer version valid at transaction time (as-of join).

    Returns one row per ledger row. Unlike `transaction_analytics`, it is unaffected by later changes and deletes.
    """
    books = Extract(spark, data_dir).books()
    return history.enrich_transactions_as_of(
        books.ledger, books.account_changes, books.customer_changes
    )


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each account's balance and status at every month end since the feeds began.

    Returns one row per live account and month, for period-end reporting. Months without changes are forward-filled.
    """
    return history.month_end_balances(
        Extract(spark, data_dir).books().account_changes, FEED_START.date(), TODAY
    )


def average_monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's time-weighted average monthly balance, on which interest is paid.

    Returns one row per account and month, including min and max balance. The average is rounded down to the cent.
    """
    return history.average_monthly_balances(
        Extract(spark, data_dir).books().account_changes, FEED_START, RUN_CLOCK
    )
