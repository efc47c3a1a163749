"""End-to-end pipeline runs: initial load, scheduled updates, restart after failure and continuous mode."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerfold.banking import day_end, quarantine, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS
from ledgerfold.banking.run import BankingRun
from ledgerfold.banking.schemas import STORED_SILVER
from ledgerfold.banking.warehouse import APPEND_TABLES, DERIVED_TABLES, Warehouse
from ledgerfold.functions import utc
from ledgerfold.operators.combine import union_with_labels
from ledgerfold.operators.quality import RuleViolationError
from ledgerfold.plans.extract import (
    APRIL,
    FEBRUARY,
    JUNE,
    Extract,
    create_scratch_settings,
)
from ledgerfold.scratch import materialize
from ledgerfold.sources.replay import land_rows
from ledgerfold.streaming.recovery import stopping

_MONTH_END_CLOCK = utc.instant("2024-07-31T06:00:00")


def banking_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the JSON change files through all thirteen tables and return the customer behavior report."""
    with Extract(spark, data_dir).replay_files(FEEDS) as replay:
        replay.release()
        run = BankingRun(spark, create_scratch_settings(spark, sources=replay.folders))
        run.update()
    return run.tables["customer_behavior_gold"].read()


def banking_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the files through May, then June's files incrementally, and return the daily summary.

    The result matches a single full run: late-arriving changes are applied in order and restate earlier days.
    """
    with Extract(spark, data_dir).replay_files(FEEDS, [JUNE]) as replay:
        settings = create_scratch_settings(spark, sources=replay.folders)
        for _ in replay:
            BankingRun(spark, settings).update()
    return Warehouse(spark, settings)["daily_transaction_summary_gold"].read()


def banking_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run between the ledger write and its commit, restart it, and return all control totals.

    This recovery drill must produce the same totals as an uninterrupted run.
    """
    with Extract(spark, data_dir).replay_files(FEEDS) as replay:
        replay.release()
        settings = create_scratch_settings(spark, sources=replay.folders)
        with stopping(Warehouse(spark, settings).silver(TRANSACTIONS)) as stop_hook:
            BankingRun(spark, settings, stop_hook).update()
        BankingRun(spark, settings).update()
    return Warehouse(spark, settings).control_totals()


def banking_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a failed customer backfill by quarantining the bad files, and return the customer summary.

    The result matches a run without those files, and no full refresh is needed.
    """
    extract = Extract(spark, data_dir)
    backfill_df = extract.table("customer_backfill", CUSTOMERS.raw_schema)
    with extract.replay_files(FEEDS) as replay:
        settings = create_scratch_settings(spark, sources=replay.folders)

        def update_or_recover() -> None:
            try:
                BankingRun(spark, settings).update()
            except RuleViolationError:
                BankingRun(spark, settings).recover()

        replay.release()
        update_or_recover()
        land_rows(
            backfill_df,
            CUSTOMERS.change_schema.names,
            replay.folders[CUSTOMERS.name],
            "backfill",
        )
        update_or_recover()
    return Warehouse(spark, settings)["customer_summary_gold"].read()


def banking_run_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all flows running while June's files land, then join the published silver tables.

    The reports are only refreshed before June, but silver readers see every committed batch.
    """
    with Extract(spark, data_dir).replay_files(FEEDS, [JUNE]) as replay:
        replay.release()
        run = BankingRun(
            spark,
            create_scratch_settings(
                spark, sources=replay.folders, interval="100 milliseconds"
            ),
        )
        with run.always_on() as flows:
            flows.catch_up()
            run.refresh_reports()
            replay.release()
            flows.catch_up()
            customer_history_df, accounts_df, ledger_df = (
                run.tables.published(f"{feed.entity}_silver") for feed in FEEDS
            )
            entries_df = ledger_df.select(*silver.ENTRY_COLUMNS)
            customers_df = silver.active_customers(customer_history_df)
            return materialize(
                silver.transaction_analytics(entries_df, accounts_df, customers_df),
                "analytics",
            )


def banking_run_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twice while the source schema evolves and return each silver row's value for every added column.

    New fields propagate to silver automatically and are null for previously written rows.
    """
    with Extract(spark, data_dir).replay_files(FEEDS, [APRIL]) as replay:
        settings = create_scratch_settings(spark, sources=replay.folders)
        for _ in replay:
            BankingRun(spark, settings).update()
    warehouse = Warehouse(spark, settings)
    added_field_dfs = {
        warehouse.silver(feed).name: silver.unpivot_added_fields(
            feed, warehouse.silver(feed).read(), warehouse.raw(feed).schema
        )
        for feed in FEEDS
    }
    return union_with_labels("dataset", added_field_dfs)


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the seven append-only tables after three updates, update again, and return file counts and totals.

    The control totals match a single full run because no flow reprocesses compacted rows.
    """
    with Extract(spark, data_dir).replay_files(
        FEEDS, [FEBRUARY, APRIL, JUNE]
    ) as replay:
        settings = create_scratch_settings(spark, sources=replay.folders)
        for run_no in replay:
            BankingRun(spark, settings).update()
            if run_no == 3:
                compaction_stats_df = Warehouse(spark, settings).compact()
    return compaction_stats_df.join(
        Warehouse(spark, settings).control_totals(APPEND_TABLES), "dataset"
    )


def warehouse_day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse as of the end of July, run the day-end job, and return its output.

    Unions the rows of the two append flows and four audits. Each dataset populates only the columns it has.
    """
    with Extract(spark, data_dir).replay_files(FEEDS) as replay:
        replay.release()
        settings = replace(
            create_scratch_settings(spark, sources=replay.folders),
            clock=_MONTH_END_CLOCK,
        )
        BankingRun(spark, settings).update()
    warehouse = Warehouse(spark, settings)
    return union_with_labels(
        "dataset",
        {name: warehouse[name].read() for name in day_end.run_day_end(warehouse)},
    ).select(
        *(
            "dataset",
            "customer_id",
            "account_id",
            "transaction_id",
            "account_type",
            "transaction_type",
            "amount",
        ),
        *(
            "total_amount",
            "total_balance",
            "excess_amount",
            "reason",
            "idle_days",
            "last_updated",
        ),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dropped changes, replay the valid ones into silver, and return the affected report rows.

    Amounts and dates are restored from rescued data, and key-only deletes are accepted.
    """
    extract = Extract(spark, data_dir)
    run = BankingRun(spark, create_scratch_settings(spark, stop_on_failure=False))
    run.load_history({feed: extract.raw(feed) for feed in FEEDS}, "extract")
    run.derive()
    return quarantine.replay(run)


def banking_cdc_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three CDC streams to their silver tables in two runs and return the union of those tables.

    A batch that violates a fail rule raises `RuleViolationError` and writes nothing to the customer history.
    """
    run = BankingRun(spark, create_scratch_settings(spark))
    with Extract(spark, data_dir).replay_loads(FEEDS, [JUNE]) as (replay, streams):
        for _ in replay:
            run.apply_streams(streams)
    extra_columns = {
        CUSTOMERS: ["email", "valid_to"],
        ACCOUNTS: ["balance AS money"],
        TRANSACTIONS: ["amount AS money"],
    }
    tables = {feed: run.tables.silver(feed) for feed in FEEDS}
    return union_with_labels(
        "dataset",
        {
            table.name: table.read().selectExpr(
                f"{feed.key} AS record_id", "op_ts", "source_ts", *extra_columns[feed]
            )
            for feed, table in tables.items()
        },
    )


def transaction_feed_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the transaction flows running while June's files land and return the resulting ledger.

    In continuous mode, the raw, cleaned and ledger tables pick up new rows without a restart.
    """
    with Extract(spark, data_dir).replay_files([TRANSACTIONS], [JUNE]) as replay:
        replay.release()
        run = BankingRun(
            spark,
            create_scratch_settings(
                spark, sources=replay.folders, interval="100 milliseconds"
            ),
        )
        with run.always_on([TRANSACTIONS]) as flows:
            flows.catch_up()
            replay.release()
            flows.catch_up()
    ledger_table = run.tables.silver(TRANSACTIONS)
    return (
        ledger_table.read()
        .selectExpr(*STORED_SILVER[ledger_table.name].names)
        .drop("_rescued_data", "cdc_timestamp")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the derived tables from loads through March, rebuild them from all loads, and compare row counts.

    Returns one row per table. A full refresh applies changed rules to old rows but never truncates `active_customers`.
    """
    extract = Extract(spark, data_dir)
    run = BankingRun(spark, create_scratch_settings(spark, stop_on_failure=False))
    loaded_before_april = col("_load_timestamp") < lit(APRIL)
    run.load_history(
        {feed: extract.raw(feed).filter(loaded_before_april) for feed in FEEDS}, "early"
    )
    run.derive()
    before_df = run.tables.control_totals(DERIVED_TABLES).selectExpr(
        "dataset", "row_count AS rows_before"
    )
    run.load_history(
        {feed: extract.raw(feed).filter(~loaded_before_april) for feed in FEEDS}, "late"
    )
    reset_tables = run.full_refresh()
    after_df = run.tables.control_totals(DERIVED_TABLES).selectExpr(
        "dataset", "row_count AS rows_after"
    )
    return before_df.join(after_df, "dataset").select(
        "dataset",
        col("dataset").isin(reset_tables).alias("was_reset"),
        "rows_before",
        "rows_after",
    )


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all thirteen tables to one namespace and return their catalog metadata.

    Analysts use the names, comments and quality tiers to discover and assess the tables.
    """
    extract = Extract(spark, data_dir)
    run = BankingRun(spark, create_scratch_settings(spark, stop_on_failure=False))
    run.load_history({feed: extract.raw(feed) for feed in FEEDS}, "extract")
    run.derive()
    return run.tables.inventory()
