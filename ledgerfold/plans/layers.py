"""Standalone jobs for each bronze, silver and gold dataset."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.banking import day_end, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from ledgerfold.banking.run import BankingRun
from ledgerfold.banking.warehouse import Warehouse
from ledgerfold.operators import cdc
from ledgerfold.plans.extract import (
    RUN_CLOCK,
    TODAY,
    Extract,
    create_scratch_append_table,
    create_scratch_settings,
    create_scratch_snapshot_table,
)
from ledgerfold.streaming import writers
from ledgerfold.streaming.flows import FlowRunner


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    with Extract(spark, data_dir).replay_files([feed]) as replay:
        replay.release()
        run = BankingRun(spark, create_scratch_settings(spark, sources=replay.folders))
        run.flows[feed].ingest().wait()
    return run.tables.raw(feed).read().selectExpr(*feed.raw_schema.names)


def _clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    run = BankingRun(spark, create_scratch_settings(spark))
    run.flows[feed].clean(Extract(spark, data_dir).raw_stream(feed)).wait()
    return run.tables.cleaned(feed).read()


def _refresh(name: str, rows: DataFrame) -> DataFrame:
    return Warehouse(rows.sparkSession, create_scratch_settings(rows.sparkSession))[
        name
    ].replace(rows)


def _write_summary_with_details(
    name: str, summary_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    table = create_scratch_append_table(summary_df.sparkSession, name)
    table.append(summary_df, "summary")
    table.append(details_df, "details")
    return table.read()


def customer_bronze_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer JSON files into a raw table with file lineage and rescued data.

    Returns one row per non-blank line. Ingestion is lossless, so all downstream tables can be rebuilt from this one.
    """
    return _ingest(spark, data_dir, CUSTOMERS)


def account_bronze_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the account JSON files into a raw table with exact decimal balances, file lineage and rescued data.

    Returns one row per non-blank line. Balances that cannot be stored exactly to the cent are rescued, not rounded.
    """
    return _ingest(spark, data_dir, ACCOUNTS)


def transaction_bronze_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction JSON files into a raw table with exact decimal amounts, file lineage and rescued data.

    Returns one row per non-blank line, including duplicates. Malformed lines are rescued and never fail the load.
    """
    return _ingest(spark, data_dir, TRANSACTIONS)


def customer_bronze_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered, uncleaned customer changes from the streaming inspection view.

    The view is not materialized and a stream cannot be collected, so this job captures its output in a table.
    """
    settings = create_scratch_settings(spark)
    sink_table = create_scratch_append_table(spark, "inspected")
    view_df = BankingRun(spark, settings).inspection_view(
        Extract(spark, data_dir).raw_stream(CUSTOMERS)
    )
    FlowRunner(settings.checkpoints).append(view_df, sink_table).wait()
    return sink_table.read()


def customer_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the customer stream, drop changes without an email, and fail on a missing timestamp.

    Returns one row per remaining change. A change without a timestamp cannot be ordered, so its batch is rejected.
    """
    return _clean(spark, data_dir, CUSTOMERS)


def account_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the account stream, count missing IDs, and drop changes with a null or negative balance.

    Returns one row per remaining change. Types and statuses are uppercased so reports can group by them.
    """
    return _clean(spark, data_dir, ACCOUNTS)


def transaction_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the transaction stream, count missing IDs and unknown types, and drop changes without an amount.

    Returns one row per remaining insert or update. Negative amounts are kept because refunds are valid transactions.
    """
    return _clean(spark, data_dir, TRANSACTIONS)


def customer_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history in a single batch. An underage customer fails the job.

    Returns one row per version with its validity interval, to support point-in-time lookups.
    """
    table = create_scratch_snapshot_table(spark, "customer_silver")
    spec = CUSTOMERS.spec
    cleaned_df = CUSTOMERS.cleaned(Extract(spark, data_dir).raw(CUSTOMERS))
    valid_df, _ = writers.validate_batch(
        table, cleaned_df, "rebuild", silver.rules(CUSTOMERS, TODAY)
    )
    return table.replace(
        silver.add_cdc_timestamp(
            cdc.build_scd2_history(cdc.prepare_changes(valid_df, spec), spec), RUN_CLOCK
        )
    )


def account_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current state (SCD Type 1) of every account in a single batch.

    Returns one row per account whose latest valid change is not a delete. All report balances come from this table.
    """
    table = create_scratch_snapshot_table(spark, "account_silver")
    spec = ACCOUNTS.spec
    cleaned_df = ACCOUNTS.cleaned(Extract(spark, data_dir).raw(ACCOUNTS))

    def build_current_state(valid_df: DataFrame) -> DataFrame:
        return silver.add_cdc_timestamp(
            cdc.build_scd1_state(cdc.prepare_changes(valid_df, spec), spec), RUN_CLOCK
        )

    return writers.validate_and_replace(
        table, cleaned_df, silver.rules(ACCOUNTS, TODAY), build_current_state
    )


def transaction_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transaction inserts into the ledger, adding calendar columns.

    The ledger is append-only and partitioned by month, so queries for a period benefit from partition pruning.
    """
    settings = create_scratch_settings(spark)
    ledger_table = Warehouse(spark, settings).silver(TRANSACTIONS)
    cleaned_df = TRANSACTIONS.cleaned(Extract(spark, data_dir).raw_stream(TRANSACTIONS))
    FlowRunner(settings.checkpoints).append(
        silver.ledger(cleaned_df, RUN_CLOCK), ledger_table
    ).wait()
    return ledger_table.read()


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current version of every non-deleted customer to a table protected against resets.

    The reports depend on this table, so a full refresh must never truncate it.
    """
    return _refresh(
        "active_customers",
        Extract(spark, data_dir).books().customers(*silver.ACTIVE_CUSTOMER_COLUMNS),
    )


def transaction_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the `transaction_analytics` view, joining each ledger row to its current account and active customer.

    The transaction reports are built on this view. Rows with no matching account or customer are excluded.
    """
    Extract(spark, data_dir).books().analytics().createOrReplaceTempView(
        "transaction_analytics"
    )
    return spark.table("transaction_analytics")


def customer_summary_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of each active customer's open accounts, total balance and tier.

    Customers without an open account are included with no balance and the STANDARD tier.
    """
    return _refresh(
        "customer_summary_gold", Extract(spark, data_dir).books().customer_summary()
    )


def daily_transaction_summary_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily transaction counts and amounts by account type and transaction type.

    Transactions are grouped by their effective date in UTC, regardless of arrival time.
    """
    return _refresh(
        "daily_transaction_summary_gold",
        Extract(spark, data_dir).books().daily_summary(),
    )


def customer_behavior_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each active customer's balances, lifetime transaction statistics and activity class.

    This report combines all three feeds to show customer value and activity.
    """
    return _refresh(
        "customer_behavior_gold", Extract(spark, data_dir).books().customer_behavior()
    )


def update_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append active customer details to a customer summary table, adding any missing columns.

    The table then holds one summary row and one detail row per customer. The append is idempotent.
    """
    books = Extract(spark, data_dir).books()
    return _write_summary_with_details(
        "customer_summary",
        books.customer_summary(),
        books.customers(*silver.ACTIVE_CUSTOMER_COLUMNS),
    )


def update_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append day-level transaction details to a daily summary table, adding any missing columns.

    The table then holds both the totals and their underlying rows. The append is idempotent.
    """
    books = Extract(spark, data_dir).books()
    return _write_summary_with_details(
        "daily_summary",
        books.daily_summary(),
        day_end.build_transaction_details(books.analytics()),
    )
