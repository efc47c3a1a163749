"""Banking datasets computed in batch from the raw change history, for analysis and rebuilds."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerfold.banking import gold, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from ledgerfold.functions import utc


@dataclass(frozen=True)
class Books:
    """Lazy DataFrames over the history returned by `raw(feed)`. Nothing is persisted and quality rules never raise."""

    raw: Callable[[Feed], DataFrame]
    clock: datetime
    key_only_deletes: bool = False

    def before(self, column: str, cutoff: datetime) -> "Books":
        """Return a copy limited to changes before `cutoff`, by event time (`op_ts`) or load time (`_load_timestamp`)."""
        return replace(
            self, raw=lambda feed: self.raw(feed).filter(col(column) < lit(cutoff))
        )

    @property
    def today(self) -> date:
        """The UTC date of `clock`."""
        return utc.today(self.clock)

    @cached_property
    def customer_changes(self) -> DataFrame:
        """The customer changes that pass the drop rules."""
        return silver.customer_changes(
            self.raw(CUSTOMERS), self.today, self.key_only_deletes
        )

    @cached_property
    def account_changes(self) -> DataFrame:
        """The account changes that pass the drop rules."""
        return silver.account_changes(self.raw(ACCOUNTS), self.key_only_deletes)

    @cached_property
    def ledger(self) -> DataFrame:
        """The cleaned transaction inserts, including lineage columns."""
        return silver.build_ledger_entries(self.raw(TRANSACTIONS))

    def customers(self, *columns: str) -> DataFrame:
        """Return the ID and the given columns for active customers."""
        return silver.get_current_records(CUSTOMERS, self.customer_changes, columns)

    def accounts(self, *columns: str) -> DataFrame:
        """Return the ID and the given columns for current accounts."""
        return silver.get_current_records(ACCOUNTS, self.account_changes, columns)

    def analytics(self) -> DataFrame:
        """Return ledger rows joined to current accounts and their active customers."""
        return silver.transaction_analytics(
            self.ledger,
            self.accounts("customer_id", "account_type"),
            self.customers("first_name", "last_name"),
        )

    def customer_summary(self) -> DataFrame:
        """Return each active customer's open accounts, total balance and tier."""
        customers = self.customers("first_name", "last_name", "email")
        return gold.customer_summary(customers, self.summary_accounts, self.clock)

    def daily_summary(self) -> DataFrame:
        """Return transaction totals by day, account type and transaction type."""
        return gold.build_daily_transaction_summary(self.analytics(), self.clock)

    def customer_behavior(self) -> DataFrame:
        """Return the customer summary with transaction statistics. Both reuse the same current-accounts DataFrame."""
        return gold.customer_behavior(
            self.customer_summary(), self.summary_accounts, self.ledger, self.clock
        )

    @cached_property
    def summary_accounts(self) -> DataFrame:
        """The current accounts, with the columns that the customer summary needs."""
        return self.accounts(
            "customer_id", "account_type", "balance", "status", "opened_date"
        )
