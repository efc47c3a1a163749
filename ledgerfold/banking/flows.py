"""Streaming flows that load a feed from its landing directory through the bronze tables into its silver table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import StructField, VariantType

from ledgerfold.banking import schemas, silver
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, Feed
from ledgerfold.banking.warehouse import StoredTable, Warehouse
from ledgerfold.folders import Folder
from ledgerfold.functions import utc
from ledgerfold.operators import cdc, quality, records
from ledgerfold.operators.combine import join_dimension
from ledgerfold.operators.quality import Rule
from ledgerfold.sources.landing import FILE_NAME_COLUMN, stream_lines
from ledgerfold.streaming import writers
from ledgerfold.streaming.flows import AfterWriteHook, Flow, FlowRunner

# Customers keep full history (SCD Type 2) and accounts only current state (SCD Type 1). Transactions are append-only.
_MERGE_FUNCTIONS = {CUSTOMERS: writers.merge_history, ACCOUNTS: writers.merge_current}


class FeedFlows:
    """A feed's ingest, clean and apply flows. Each reads its source incrementally and has its own checkpoint."""

    def __init__(
        self,
        feed: Feed,
        warehouse: Warehouse,
        after_write: AfterWriteHook | None = None,
    ):
        self.feed = feed
        self._tables = warehouse
        self._settings = settings = warehouse.settings
        # Ingest splits a backlog into batches of the configured size, and downstream flows preserve those batches.
        self.runner = FlowRunner(
            settings.checkpoints,
            settings.interval,
            after_write,
            bool(settings.max_bytes_per_batch),
        )
        self._cleaning_rules = feed.cleaning_rules(settings.key_only_deletes)

    @property
    def steps(self) -> list[Callable[[], Flow]]:
        """The methods that start the three flows, in dependency order."""
        return [self.ingest, self.clean, self.apply]

    def ingest(self) -> Flow:
        """Start the flow from the landing directory into the raw history table."""
        table = self._tables.raw(self.feed)
        landing_path = self._settings.sources.get(self.feed.name)
        if not landing_path or not Folder(table.spark, landing_path).exists():
            raise FileNotFoundError(
                f"The sources setting names no existing folder for {self.feed.name}: {landing_path}"
            )
        table.declare(self.feed.raw_schema)
        schema_evolution_mode = "typed" if self.feed.infers_types else "strings"
        reserved_columns = [
            *schemas.STORED_SILVER[f"{self.feed.entity}_silver"].names,
            "rule_name",
        ]

        def write_batch(lines: DataFrame, batch_label: str) -> None:
            metadata_columns = {"_load_timestamp": lit(self._settings.now())}
            writers.append_json(
                table,
                lines,
                batch_label,
                metadata_columns,
                schema_evolution_mode,
                reserved_columns,
            )

        max_bytes = self._settings.max_bytes_per_batch
        read_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return self.runner.start(
            stream_lines(table.spark, landing_path, **read_options), table, write_batch
        )

    def clean(self, raw: DataFrame | None = None) -> Flow:
        """Start the flow into the cleaned table, reading the `raw` stream if given and the raw history otherwise."""
        table = self._tables.cleaned(self.feed)
        raw_table = self._tables.raw(self.feed)
        table.declare(self.feed.cleaned_schema)

        def write_batch(batch: DataFrame, batch_label: str) -> None:
            changes = self.feed.normalized(self._accepted(self.carried(batch)))
            writers.validate_and_append(
                table, changes, batch_label, self._enforced(self._cleaning_rules)
            )

        return (
            self.runner.follow(raw_table, table, write_batch)
            if raw is None
            else self.runner.start(raw, table, write_batch)
        )

    def apply(self) -> Flow:
        """Start the flow from the cleaned table into the silver table."""
        return self.runner.follow(
            self._tables.cleaned(self.feed), self.silver_table(), self._write_silver
        )

    def apply_released(self) -> None:
        """Apply the changes that were released from quarantine and are not in the silver table yet."""
        released_table = self._tables[f"{self.feed.entity}_released"]
        for batch_label in released_table.labels():
            self._write_silver(
                released_table.read(batch_label).drop(schemas.ENTRY), batch_label
            )

    def apply_directly(self, raw: DataFrame) -> Flow:
        """Start a flow that cleans a raw stream and writes it directly to silver, with no intermediate table."""
        return self.runner.start(
            raw, self.silver_table(), self.apply_once, name="direct"
        )

    def apply_once(self, raw: DataFrame, batch_label: str) -> None:
        """Clean and apply a batch of changes, such as a snapshot or backfill. Idempotent per `batch_label`.

        The changes bypass the raw history, so a full refresh does not restore them.
        """
        self._write_silver(
            self.feed.normalized(raw), batch_label, outstanding=self._cleaning_rules
        )

    def carried(self, raw: DataFrame) -> DataFrame:
        """Select the declared raw columns, plus new fields if `carry_new_fields` is set. Variants become JSON strings."""
        declared_columns = self.feed.raw_schema.names
        new_fields = [
            field
            for field in raw.schema
            if field.name not in declared_columns and self._settings.carry_new_fields
        ]
        new_columns = (
            to_json(field.name).alias(field.name) if _is_variant(field) else field.name
            for field in new_fields
        )
        return raw.select(*declared_columns, *new_columns)

    def silver_table(self) -> StoredTable:
        """Return the feed's silver table, ensuring it has all declared columns."""
        table = self._tables.silver(self.feed)
        table.declare(schemas.STORED_SILVER[table.name])
        return table

    def _write_silver(
        self, changes: DataFrame, batch_label: str, outstanding: Sequence[Rule] = ()
    ) -> None:
        """Validate normalized changes against the `outstanding` rules and the silver rules, then write valid rows."""
        feed = self.feed
        table = self.silver_table()
        now = self._settings.now()
        if table.holds(batch_label):
            return
        rules = self._enforced(
            quality.chain_rules(outstanding, silver.rules(feed, utc.today(now)))
        )
        changes = self._accepted(changes)
        valid_changes, row_count = (
            writers.validate_batch(table, changes, batch_label, rules)
            if rules
            else (changes, None)
        )
        if feed is TRANSACTIONS:
            table.append(silver.ledger(valid_changes, now), batch_label)
        else:
            prepared_changes = cdc.prepare_changes(
                self._in_tie_order(valid_changes), feed.spec
            )
            _MERGE_FUNCTIONS[feed](
                table,
                silver.add_cdc_timestamp(prepared_changes, now),
                batch_label,
                feed.spec,
                row_count,
            )

    def _in_tie_order(self, changes: DataFrame) -> DataFrame:
        """Move columns added by schema evolution to the end, where they act as the final tie-breakers.

        They are sorted by name with variant columns last, regardless of when they were added.
        """
        new_columns = set(changes.columns) - set(self.feed.raw_schema.names)
        sorted_fields = sorted(
            self._tables.raw(self.feed).schema,
            key=lambda field: (_is_variant(field), records.get_json_field_name(field)),
        )
        tie_breakers = [
            field.name for field in sorted_fields if field.name in new_columns
        ]
        return (
            changes.select(*changes.drop(*tie_breakers).columns, *tie_breakers)
            if tie_breakers
            else changes
        )

    def _accepted(self, changes: DataFrame) -> DataFrame:
        """Filter out changes from customer files that were rejected during recovery."""
        if self.feed is not CUSTOMERS or FILE_NAME_COLUMN not in changes.columns:
            return changes
        rejected_files = self._tables["refused_customer_files"]
        return (
            changes
            if rejected_files.is_new
            else join_dimension(
                changes,
                rejected_files.read().select(FILE_NAME_COLUMN),
                FILE_NAME_COLUMN,
                "left_anti",
            )
        )

    def _enforced(self, rules: list[Rule]) -> list[Rule]:
        return (
            rules
            if self._settings.stop_on_failure
            else quality.downgrade_fail_rules(rules)
        )


def _is_variant(field: StructField) -> bool:
    return isinstance(field.dataType, VariantType)
