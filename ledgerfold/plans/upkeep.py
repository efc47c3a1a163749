"""Table maintenance jobs: multi-writer appends, restatements, file sizing and retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerfold.banking import audits, privacy, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerfold.banking.warehouse import Warehouse
from ledgerfold.functions import utc
from ledgerfold.operators import cdc, layout
from ledgerfold.plans.extract import (
    FEED_START,
    JUNE,
    MAY,
    RUN_CLOCK,
    SNAPSHOT_TIME,
    Extract,
    create_scratch_append_table,
    create_scratch_settings,
    create_scratch_snapshot_table,
)
from ledgerfold.scratch import new_scratch_path
from ledgerfold.sources.snapshot import as_inserts
from ledgerfold.streaming.flows import FlowRunner


def sink_append_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a one-time transaction backfill and the live stream to the same ledger, running each twice.

    Each flow tracks its own progress, so retries are idempotent and do not affect the other flow's rows.
    """
    extract = Extract(spark, data_dir)
    table = create_scratch_append_table(spark, "ledger")
    runner = FlowRunner(new_scratch_path(spark, "progress"))
    historical_df = extract.snapshot(TRANSACTIONS).filter(
        col("transaction_date") < lit(FEED_START)
    )

    def build_entries(raw_df: DataFrame, flow_name: str) -> DataFrame:
        return silver.build_ledger_entries(raw_df).selectExpr(
            f"'{flow_name}' AS flow_name", *silver.ENTRY_COLUMNS
        )

    backfill_df = build_entries(as_inserts(historical_df, SNAPSHOT_TIME), "history")
    live_df = build_entries(extract.raw_stream(TRANSACTIONS), "live")
    for _ in ("first run", "retry"):
        flow = runner.append(live_df, table, name="live")
        table.append(backfill_df, "history")
        flow.wait()
    return table.read()


def daily_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily report with June's loads and return the earlier days that were restated.

    Late transactions, deletes and account changes alter previously reported days, so consumers need to be notified.
    """
    books = Extract(spark, data_dir).books()
    table = Warehouse(spark, create_scratch_settings(spark))[
        "daily_transaction_summary_gold"
    ]
    previous_report_df = table.replace(
        books.before("_load_timestamp", JUNE).daily_summary()
    )
    return audits.find_restated_days(
        previous_report_df, table.replace(books.daily_summary()), JUNE.date()
    )


def write_sized_files(
    spark: SparkSession, data_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the ledger in monthly partitions with a target file size and return file statistics per partition.

    Small files slow down scans and large ones limit parallelism, so files are sized regardless of input partitioning.
    """
    ledger_df = silver.ledger(
        TRANSACTIONS.cleaned(Extract(spark, data_dir).raw(TRANSACTIONS)), RUN_CLOCK
    )
    table = create_scratch_snapshot_table(
        spark, "monthly_ledger", partition_by=["year", "month"]
    )
    written_df = table.replace(ledger_df, rows_per_file=rows_per_file)
    return layout.compute_file_statistics(
        written_df, table.partition_by, ["amount"]
    ).selectExpr(
        "year",
        "month",
        "row_count",
        "amount AS total_amount",
        "file_count",
        "largest_file_rows",
    )


def compact_table(
    spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write the raw transactions with one output file per source file, then compact each monthly partition.

    The table switches to the compacted files only after verifying that they contain the same rows.
    """
    raw_df = (
        Extract(spark, data_dir)
        .raw(TRANSACTIONS)
        .withColumn("load_month", utc.month("_load_timestamp"))
    )
    table = create_scratch_snapshot_table(
        spark, "transaction_loads", partition_by=["load_month"]
    )
    written_df = table.replace(raw_df, file_per="_file_name")
    before_df = layout.compute_file_statistics(written_df, ["load_month"]).selectExpr(
        "load_month", "file_count AS files_before"
    )
    after_df = layout.compute_file_statistics(
        table.compact(rows_per_file), ["load_month"], ["amount"]
    )
    return before_df.join(after_df, "load_month").selectExpr(
        "load_month",
        "files_before",
        "file_count AS files_after",
        "row_count",
        "amount AS total_amount",
    )


def change_log_retention(
    spark: SparkSession, data_dir: str, horizon: datetime = MAY
) -> DataFrame:
    """Write a compacted account change log that produces the same state from the retention horizon onward.

    Only each account's latest change before the horizon is kept. Tombstones stay so late changes cannot undo deletes.
    """
    changes_df = Extract(spark, data_dir).books().account_changes.drop("_rescued_data")
    return create_scratch_snapshot_table(spark, "retained_account_log").replace(
        cdc.compact_change_log(changes_df, ACCOUNTS.spec, horizon)
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, grace: timedelta = timedelta(days=30)
) -> DataFrame:
    """Store the raw customer history without the personal data of those deleted longer ago than the grace period.

    One row per raw change. An erased one keeps only its key, operation, times and lineage.
    """
    raw_df = Extract(spark, data_dir).raw(CUSTOMERS)
    deleted_customers_df = privacy.find_deleted_customers(
        raw_df, deleted_before=RUN_CLOCK - grace
    )
    return create_scratch_snapshot_table(spark, "erased_customer_history").replace(
        privacy.erase_customer_pii(raw_df, deleted_customers_df)
    )
