"""End-of-day job: run two append flows and four audits on a warehouse's stored tables, using its configured clock."""

from pyspark.sql import DataFrame

from ledgerfold.banking import audits, reports, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerfold.banking.warehouse import Warehouse
from ledgerfold.functions import utc
from ledgerfold.session import run_concurrently
from ledgerfold.sources.tables import AppendTable, SnapshotTable


def build_transaction_details(analytics: DataFrame) -> DataFrame:
    """Build the detail rows appended to the daily summary: one per transaction, with its timestamp as a UTC date."""
    return analytics.withColumn("transaction_date", utc.day("transaction_date"))


def run_day_end(warehouse: Warehouse) -> list[str]:
    """Write and publish the six outputs and return their names. Idempotent; silver and gold are not modified."""
    accounts = warehouse.declared_silver(ACCOUNTS)
    ledger = warehouse.declared_silver(TRANSACTIONS)
    customers = warehouse["active_customers"].read()
    details = build_transaction_details(
        silver.transaction_analytics(ledger, accounts, customers)
    )
    append_flows = {
        "update_customer_summary": ("customer_summary_gold", customers),
        "update_transaction_summary": ("daily_transaction_summary_gold", details),
    }
    audit_queries = {
        "orphan_transactions": lambda: audits.find_orphan_transactions(
            ledger,
            warehouse.silver(ACCOUNTS).with_deletes(),
            warehouse.silver(CUSTOMERS).with_deletes(),
        ),
        # The silver ledger lacks the lineage columns needed to distinguish an original from its duplicates.
        "duplicate_transactions": lambda: audits.duplicate_transactions(
            warehouse.books().ledger
        ),
        "stale_accounts": lambda: audits.stale_accounts(
            warehouse.books().raw(ACCOUNTS), accounts
        ),
        "dormant_accounts": lambda: reports.dormant_accounts(
            accounts, ledger, utc.today(warehouse.settings.now())
        ),
    }

    def write_output(name: str) -> None:
        if name in append_flows:
            report_name, df = append_flows[name]
            _append_details(warehouse[name], warehouse[report_name], df)
        else:
            warehouse[name].replace(audit_queries[name]())

    run_concurrently(warehouse.spark, write_output, append_flows | audit_queries)
    warehouse.publish(append_flows | audit_queries)
    return list(append_flows | audit_queries)


def _append_details(
    target: AppendTable, report: SnapshotTable, details: DataFrame
) -> None:
    """Append the current report version and then the details, resetting the target first if the version changed."""
    batches = {
        f"summary-{report.version}": report.read(),
        f"details-{report.version}": details,
    }
    if not set(target.labels()) <= set(batches):
        target.reset()
    for batch_label, df in batches.items():
        target.append(df, batch_label)
