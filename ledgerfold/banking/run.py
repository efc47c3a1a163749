"""End-to-end pipeline that loads three directories of JSON CDC files through bronze and silver into the gold reports."""

import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerfold.banking import gold, screening, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from ledgerfold.banking.flows import FeedFlows
from ledgerfold.banking.settings import Settings
from ledgerfold.banking.warehouse import Warehouse
from ledgerfold.functions import utc
from ledgerfold.operators.combine import join_dimension
from ledgerfold.session import run_concurrently
from ledgerfold.sources.landing import FILE_NAME_COLUMN
from ledgerfold.sources.snapshot import Source, land_tables
from ledgerfold.sources.tables import Table
from ledgerfold.streaming.flows import AfterWriteHook, FlowChain

INSPECTED_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "op_type",
    "op_ts",
    "_file_name",
)

_HEALTH_CHECK_SECONDS = 1


class BankingRun:
    """Keeps the warehouse up to date. A run can be interrupted at any point and safely restarted.

    Only one run may write to a warehouse at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        after_write: AfterWriteHook | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.tables = Warehouse(spark, settings)
        self.flows = {
            feed: FeedFlows(feed, self.tables, self._written) for feed in FEEDS
        }
        self._after_write = after_write

    def update(self) -> None:
        """Process all newly arrived files through every table, then stop.

        The three feeds run concurrently. A fail rule violation raises `RuleViolationError` before any
        report is updated.
        """
        self._catch_up(ingest=True)

    def derive(self) -> None:
        """Bring every derived table up to date with the raw history, without ingesting new files."""
        self._catch_up(ingest=False)

    def recover(self) -> DataFrame:
        """Reject in full every customer file that violates a fail rule, then resume the failed update.

        The files' rows remain in the raw history, but later runs skip them. Returns all files rejected so far.
        """
        self._require_triggered_mode()
        self.flows[CUSTOMERS].ingest().wait()
        rejection_log = self.tables["refused_customer_files"]
        now = self.settings.now()
        raw = self.tables.raw(CUSTOMERS).read()
        invalid_files = screening.find_files_violating_fail_rules(
            CUSTOMERS, raw, utc.today(now), self.settings.key_only_deletes
        )
        if not rejection_log.is_new:
            invalid_files = join_dimension(
                invalid_files,
                rejection_log.read().select(FILE_NAME_COLUMN),
                FILE_NAME_COLUMN,
                "left_anti",
            )
        rejection_log.append(
            invalid_files.withColumn("refused_at", lit(now)),
            f"recovery-{len(rejection_log.labels())}",
        )
        self.tables.publish([rejection_log.name])
        self.update()
        return rejection_log.read()

    def full_refresh(self) -> list[str]:
        """Rebuild the derived tables from the raw history and return the names of those that were reset.

        Protected tables are updated without being reset.
        """
        self._require_triggered_mode()
        reset_tables = self.tables.reset_derived()
        self.derive()
        return reset_tables

    def seed(self, source: Source, snapshot_time: datetime) -> None:
        """Land a snapshot of the source database as inserts for the next update to ingest."""
        land_tables(self.spark, source, self.settings.sources, snapshot_time)

    def load_history(self, raw_changes: Mapping[Feed, DataFrame], label: str) -> None:
        """Append already typed changes to the raw history tables. Idempotent per label."""
        run_concurrently(
            self.spark,
            lambda feed: self.tables.raw(feed).append(raw_changes[feed], label),
            raw_changes,
        )

    def apply_streams(self, raw_streams: Mapping[Feed, DataFrame]) -> None:
        """Apply raw streams directly to their silver tables, concurrently, until all available data is processed."""
        self._require_triggered_mode()
        run_concurrently(
            self.spark,
            lambda feed: self.flows[feed].apply_directly(raw_streams[feed]).wait(),
            raw_streams,
        )

    @contextmanager
    def always_on(self, feeds: Iterable[Feed] = FEEDS) -> Iterator[FlowChain]:
        """Keep the feeds' flows running until the context exits. Each batch is published to the catalog immediately."""
        if not self.settings.interval:
            raise ValueError("Always-on mode needs the interval setting")
        with ExitStack() as stack:
            flows = []
            for feed in feeds:
                self.tables.publish([self.flows[feed].silver_table().name])
                for start_flow in self.flows[feed].steps:
                    flows.append(start_flow())
                    stack.callback(flows[-1].stop)
            yield FlowChain(flows)

    def serve(self, stop_event: Event, refresh_seconds: float) -> None:
        """Run in always-on mode until `stop_event` is set or a flow fails.

        The reports are refreshed after each wait of `refresh_seconds`, if the silver tables or the date have changed.
        """
        with self.always_on() as flows:
            self._report_until_stopped(flows, stop_event, refresh_seconds)

    def refresh_reports(self) -> None:
        """Overwrite the active customers and gold tables, and publish all tables to the catalog.

        The reports are fully recomputed, because deleting or reassigning an account restates its entire history.
        """
        tables, now = self.tables, self.settings.now()
        customers = tables["active_customers"].replace(
            silver.active_customers(tables.silver(CUSTOMERS).read())
        )
        accounts = tables.declared_silver(ACCOUNTS)
        ledger = tables.declared_silver(TRANSACTIONS)
        analytics = silver.transaction_analytics(ledger, accounts, customers)
        analytics.createOrReplaceTempView("transaction_analytics")

        def refresh_customer_reports() -> None:
            summary = tables["customer_summary_gold"].replace(
                gold.customer_summary(customers, accounts, now)
            )
            tables["customer_behavior_gold"].replace(
                gold.customer_behavior(summary, accounts, ledger, now)
            )

        def refresh_daily_report() -> None:
            tables["daily_transaction_summary_gold"].replace(
                gold.build_daily_transaction_summary(analytics, now)
            )

        run_concurrently(
            self.spark,
            lambda refresh: refresh(),
            [refresh_customer_reports, refresh_daily_report],
        )
        tables.publish()

    def inspection_view(self, raw: DataFrame | None = None) -> DataFrame:
        """Expose the raw customer stream's `INSPECTED_COLUMNS` as the temp view `customer_bronze_validate`."""
        changes = self.tables.raw(CUSTOMERS).stream() if raw is None else raw
        changes.selectExpr(*INSPECTED_COLUMNS).createOrReplaceTempView(
            "customer_bronze_validate"
        )
        return self.spark.table("customer_bronze_validate")

    def _catch_up(self, ingest: bool) -> None:
        self._require_triggered_mode()

        def process_feed(flows: FeedFlows) -> None:
            if ingest:
                flows.ingest().wait()
            flows.clean().wait()
            flows.apply().wait()
            flows.apply_released()

        run_concurrently(self.spark, process_feed, self.flows.values())
        self.refresh_reports()

    def _written(self, table: Table, batch_id: int) -> None:
        if self.settings.interval:
            self.tables.publish([table.name])
        if self._after_write:
            self._after_write(table, batch_id)

    def _report_until_stopped(
        self, flows: FlowChain, stop_event: Event, refresh_seconds: float
    ) -> None:
        last_input_state = None
        next_refresh_at = time.monotonic() + refresh_seconds
        while not stop_event.wait(_HEALTH_CHECK_SECONDS):
            flows.check()
            if time.monotonic() < next_refresh_at:
                continue
            input_state = utc.today(self.settings.now()), [
                self.tables.silver(feed).labels() for feed in FEEDS
            ]
            if input_state != last_input_state:
                self.refresh_reports()
            last_input_state = input_state
            next_refresh_at = time.monotonic() + refresh_seconds

    def _require_triggered_mode(self) -> None:
        if self.settings.interval:
            raise ValueError(
                "With the interval setting flows never end; use serve() or always_on()"
            )
