"""The thirteen tables of the banking warehouse, with their descriptions and quality tiers."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.banking.books import Books
from ledgerfold.banking.feeds import FEEDS, Feed
from ledgerfold.banking.settings import Settings
from ledgerfold.operators.combine import union_with_labels, create_literal_df
from ledgerfold.session import run_concurrently
from ledgerfold.sources.catalog import Namespace
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.tables import (
    OPTIMIZE_WRITES_PROPERTY,
    RESET_ALLOWED_PROPERTY,
    AppendTable,
    SnapshotTable,
)

StoredTable = AppendTable | KeyedTable | SnapshotTable


class Dataset(NamedTuple):
    """Storage options and catalog metadata for a table."""

    kind: type[StoredTable]
    quality: str
    comment: str
    key: str | None = None
    partition_by: tuple[str, ...] = ()
    protected: bool = False
    versioned: bool = False


# Listed in dependency order: each table follows its upstream tables.
DATASETS = {
    "customer_bronze_raw": Dataset(
        AppendTable, "bronze", "Every customer change as it landed"
    ),
    "account_bronze_raw": Dataset(
        AppendTable, "bronze", "Every account change as it landed"
    ),
    "transaction_bronze_raw": Dataset(
        AppendTable, "bronze", "Every transaction change as it landed"
    ),
    "customer_bronze_clean": Dataset(
        AppendTable, "bronze_clean", "Normalized customer changes that have an email"
    ),
    "account_bronze_clean": Dataset(
        AppendTable, "bronze_clean", "Normalized account changes with a valid balance"
    ),
    "transaction_bronze_clean": Dataset(
        AppendTable, "bronze_clean", "Normalized transaction changes with an amount"
    ),
    "customer_silver": Dataset(
        KeyedTable,
        "silver",
        "Every version of every customer",
        "customer_id",
        versioned=True,
    ),
    "account_silver": Dataset(
        KeyedTable, "silver", "The current state of every account", key="account_id"
    ),
    "transaction_silver": Dataset(
        AppendTable, "silver", "The insert-only ledger", partition_by=("year", "month")
    ),
    "active_customers": Dataset(
        SnapshotTable, "silver", "The live version of every customer", protected=True
    ),
    "customer_summary_gold": Dataset(
        SnapshotTable, "gold", "Open accounts, total balance and tier per customer"
    ),
    "daily_transaction_summary_gold": Dataset(
        SnapshotTable, "gold", "Totals per day, account and transaction type"
    ),
    "customer_behavior_gold": Dataset(
        SnapshotTable, "gold", "Balances, activity and activity class per customer"
    ),
}
DERIVED_TABLES = [
    name for name, dataset in DATASETS.items() if dataset.quality != "bronze"
]
APPEND_TABLES = [
    name for name, dataset in DATASETS.items() if dataset.kind is AppendTable
]

# Tables created on demand by a recovery, a replay or the day-end job.
AUXILIARY_DATASETS = {
    "refused_customer_files": Dataset(
        AppendTable, "bronze", "Customer files set aside, with the rules they break"
    ),
    **{
        f"{feed.entity}_quarantine": Dataset(
            AppendTable, "bronze", "Changes that a rule dropped"
        )
        for feed in FEEDS
    },
    **{
        f"{feed.entity}_released": Dataset(
            AppendTable, "bronze_clean", "Dropped changes let in"
        )
        for feed in FEEDS
    },
    "update_customer_summary": Dataset(
        AppendTable, "gold", "The customer summary with each customer's details"
    ),
    "update_transaction_summary": Dataset(
        AppendTable, "gold", "The daily summary with the transactions behind it"
    ),
    "orphan_transactions": Dataset(
        SnapshotTable, "audit", "Ledger rows that the reports lose, and why"
    ),
    "duplicate_transactions": Dataset(
        SnapshotTable, "audit", "Transactions that were inserted more than once"
    ),
    "stale_accounts": Dataset(
        SnapshotTable,
        "audit",
        "Accounts with a newer change that the balance rule dropped",
    ),
    "dormant_accounts": Dataset(
        SnapshotTable, "audit", "Active accounts without a transaction for 90 days"
    ),
}

# A table's control total sums the first of these columns that it has.
_MONEY_COLUMNS = (
    "balance",
    "amount",
    "total_amount",
    "total_transaction_amount",
    "total_balance",
)


class Warehouse:
    """Provides access by name to the tables under the configured storage directory."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self._opened: dict[str, StoredTable] = {}
        self._catalog: Namespace | None = None

    def __getitem__(self, name: str) -> StoredTable:
        return self._opened.get(name) or self._opened.setdefault(name, self._open(name))

    def raw(self, feed: Feed) -> AppendTable:
        """Return the table holding a feed's raw change history."""
        return self[f"{feed.entity}_bronze_raw"]

    def cleaned(self, feed: Feed) -> AppendTable:
        """Return the table holding a feed's cleaned changes."""
        return self[f"{feed.entity}_bronze_clean"]

    def silver(self, feed: Feed) -> AppendTable | KeyedTable:
        """Return the silver table that a feed's changes are applied to."""
        return self[f"{feed.entity}_silver"]

    def declared_silver(self, feed: Feed) -> DataFrame:
        """Read a silver table without the source-added columns, whose names could collide in joins."""
        return self.silver(feed).read().selectExpr(*feed.record.names, "op_ts")

    def reset_derived(self) -> list[str]:
        """Truncate the derived tables that allow a reset, and return their names.

        A table left intact while its source is reset would treat the rebuilt rows as new. The source of a
        protected silver table is therefore skipped too, and the reset runs from gold upstream in case it is interrupted.
        """
        for feed in FEEDS:
            self.raw(feed).require_columns()
        protected_sources = {
            self.cleaned(feed).name
            for feed in FEEDS
            if not self.silver(feed).reset_allowed
        }
        tables_to_reset = [
            name
            for name in reversed(DERIVED_TABLES)
            if self[name].reset_allowed and name not in protected_sources
        ]
        for name in tables_to_reset:
            self[name].reset()
        return tables_to_reset

    def books(self) -> Books:
        """Return the datasets derived from the current raw histories, for audits and analyses."""

        def read_declared_columns(feed: Feed) -> DataFrame:
            return self.raw(feed).read().selectExpr(*feed.raw_schema.names)

        return Books(
            read_declared_columns, self.settings.now(), self.settings.key_only_deletes
        )

    def publish(self, table_names: Iterable[str] = DATASETS) -> None:
        """Register tables in the configured namespace, creating it if needed."""
        run_concurrently(
            self.spark, self._namespace().publish, [self[name] for name in table_names]
        )

    def published(self, name: str) -> DataFrame:
        """Read a published table through the catalog."""
        return self.spark.table(self._namespace().qualified(name))

    def compact(self) -> DataFrame:
        """Compact the append tables and return `files_before`, `files_after` and `compacted_rows` per `dataset`."""

        def compact_table(name: str) -> tuple:
            files_before = len(self[name].read().inputFiles())
            self[name].compact(self.settings.rows_per_file)
            compacted_df = self[name].read()
            return (
                name,
                files_before,
                len(compacted_df.inputFiles()),
                compacted_df.count(),
            )

        metrics = run_concurrently(self.spark, compact_table, APPEND_TABLES)
        self.publish(APPEND_TABLES)
        schema = "dataset string, files_before bigint, files_after bigint, compacted_rows bigint"
        return create_literal_df(self.spark, metrics, schema)

    def inventory(self) -> DataFrame:
        """Return the metadata and row count of each published table, as read through the catalog."""
        return (
            self._namespace()
            .inventory()
            .selectExpr(
                "dataset",
                "properties['quality'] AS quality",
                f"NOT properties['{RESET_ALLOWED_PROPERTY}'] <=> 'false' AS reset_allowed",
                "table_comment",
                "row_count",
            )
        )

    def control_totals(self, table_names: Iterable[str] = DATASETS) -> DataFrame:
        """Return `row_count` and `money_total` per `dataset` as of this call, for reconciling runs."""

        def compute_totals(df: DataFrame) -> DataFrame:
            money_column = next(
                (name for name in _MONEY_COLUMNS if name in df.columns), "NULL"
            )
            return df.selectExpr(
                "count(*) AS row_count",
                f"cast(sum({money_column}) AS decimal(25, 2)) AS money_total",
            )

        return union_with_labels(
            "dataset", {name: compute_totals(self[name].read()) for name in table_names}
        )

    def quality_log(self) -> DataFrame:
        """Return the per-batch rule counts of all derived tables."""
        return union_with_labels(
            "dataset", {name: self[name].quality_log() for name in DERIVED_TABLES}
        )

    def superseded(self) -> list[str]:
        """List the directories that are no longer referenced by any table."""
        return [
            path
            for name in DATASETS | AUXILIARY_DATASETS
            for path in self[name].superseded()
        ]

    def _namespace(self) -> Namespace:
        if self._catalog is None:
            self._catalog = Namespace(
                self.spark,
                self.settings.namespace,
                f"{self.settings.storage}/namespace",
            )
        return self._catalog

    def _open(self, name: str) -> StoredTable:
        dataset = (DATASETS | AUXILIARY_DATASETS)[name]
        optimize_writes = self.settings.optimize_writes or dataset.kind is KeyedTable
        properties = {
            "quality": dataset.quality,
            OPTIMIZE_WRITES_PROPERTY: str(optimize_writes).lower(),
        }
        if dataset.protected:
            properties[RESET_ALLOWED_PROPERTY] = "false"
        key_options = {"keys": [dataset.key], "unique": not dataset.versioned}
        layout_options = (
            key_options if dataset.key else {"partition_by": dataset.partition_by}
        )
        path = f"{self.settings.storage}/{name}"
        return dataset.kind(
            self.spark,
            path,
            comment=dataset.comment,
            properties=properties,
            **layout_options,
        )
