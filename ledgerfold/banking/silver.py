"""The silver layer: customer history, current accounts, the ledger, and the view that joins them.

Functions that take a raw change history compute their result in a single batch, without recording rule
counts or failing on violations. `banking.flows` maintains the same tables incrementally.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import day, lit, month, year
from pyspark.sql.types import DoubleType, StructType, VariantType

from ledgerfold.banking.feeds import (
    ACCOUNTS,
    CUSTOMERS,
    TRANSACTIONS,
    Feed,
    birth_date_rules,
)
from ledgerfold.functions import utc
from ledgerfold.functions.sql import identifier, string
from ledgerfold.operators import cdc, quality, records
from ledgerfold.operators.combine import join_dimension
from ledgerfold.operators.quality import Rule

ACTIVE_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "date_of_birth",
    "created_date",
)
ENTRY_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_date",
)


def rules(feed: Feed, today: date) -> list[Rule]:
    """Return the quality rules applied between a feed's cleaned and silver tables. The ledger has none."""
    if feed is CUSTOMERS:
        return quality.chain_rules([feed.spec.placement_rule], birth_date_rules(today))
    return [feed.spec.placement_rule] if feed is ACCOUNTS else []


def add_cdc_timestamp(df: DataFrame, processing_time: datetime) -> DataFrame:
    """Add `cdc_timestamp`, the time at which the rows reached silver."""
    return df.withColumn("cdc_timestamp", lit(processing_time))


def customer_changes(
    raw_df: DataFrame, today: date, key_only_deletes: bool = False
) -> DataFrame:
    """Return the valid customer changes, prepared for the `cdc` operators."""
    cleaned_df = CUSTOMERS.cleaned(raw_df, key_only_deletes)
    return cdc.prepare_changes(
        quality.filter_valid_rows(cleaned_df, birth_date_rules(today)), CUSTOMERS.spec
    )


def account_changes(raw_df: DataFrame, key_only_deletes: bool = False) -> DataFrame:
    """Return the valid account changes, prepared for the `cdc` operators."""
    return cdc.prepare_changes(
        ACCOUNTS.cleaned(raw_df, key_only_deletes), ACCOUNTS.spec
    )


def get_current_records(
    feed: Feed, changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the key and given columns of each current record (SCD Type 1), without building a history."""
    state_df = cdc.build_scd1_state(
        cdc.prune_columns(changes_df, feed.spec, columns), feed.spec
    )
    return state_df.selectExpr(*dict.fromkeys([feed.key, *columns]))


def active_customers(history_df: DataFrame) -> DataFrame:
    """Return the active version of each customer in a stored history."""
    return history_df.filter("is_active").selectExpr(*ACTIVE_CUSTOMER_COLUMNS)


def build_ledger_entries(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned transaction inserts with their lineage. The ledger excludes updates and deletes."""
    return _filter_inserts(TRANSACTIONS.cleaned(raw_df))


def ledger(cleaned_df: DataFrame, processing_time: datetime) -> DataFrame:
    """Build ledger rows from a batch or streaming DataFrame of cleaned transaction changes."""
    utc_date = utc.day("transaction_date")
    date_parts = {
        "year": year(utc_date),
        "month": month(utc_date),
        "day": day(utc_date),
    }
    return add_cdc_timestamp(
        _filter_inserts(cleaned_df)
        .drop(*TRANSACTIONS.spec.exclude)
        .withColumns(date_parts),
        processing_time,
    )


def _filter_inserts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("op_type = 'I'")


def get_latest_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the latest state of each transaction, applying the updates and deletes that the ledger ignores."""
    changes_df = TRANSACTIONS.tidy(raw_df.filter("op_type IN ('I', 'U', 'D')")).drop(
        "_rescued_data"
    )
    valid_df = quality.filter_valid_rows(
        changes_df, TRANSACTIONS.cleaning_rules(key_only_deletes=True)
    )
    return cdc.build_scd1_state(
        cdc.prepare_changes(valid_df, TRANSACTIONS.spec), TRANSACTIONS.spec
    )


def unpivot_added_fields(
    feed: Feed, silver_df: DataFrame, raw_schema: StructType
) -> DataFrame:
    """Unpivot each silver row's source-added fields into `text_value`, or `json_value` for doubles and variants."""
    cell_exprs = []
    for field in (
        field for field in raw_schema if field.name not in feed.raw_schema.names
    ):
        value_sql = f"string({identifier(field.name)})"
        is_json = isinstance(field.dataType, DoubleType | VariantType)
        cell_exprs.append(
            f"array({string(records.get_json_field_name(field))}, {f'NULL, {value_sql}' if is_json else f'{value_sql}, NULL'})"
        )
    explode_sql = (
        f"explode(CAST(array({', '.join(cell_exprs)}) AS array<array<string>>)) AS cell"
    )
    return silver_df.selectExpr(
        f"{feed.key} AS record_id", "op_ts", explode_sql
    ).selectExpr(
        "record_id",
        "op_ts",
        "cell[0] AS column_name",
        "cell[1] AS text_value",
        "cell[2] AS json_value",
    )


def transaction_analytics(
    ledger_df: DataFrame, accounts_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Join each ledger row to its current account and that account's active customer, dropping unmatched rows.

    Accounts are joined to customers first so that the ledger, by far the largest input, is joined only once.
    """
    account_owners_df = join_dimension(
        accounts_df.selectExpr("account_id", "customer_id", "account_type"),
        customers_df.selectExpr("customer_id", "first_name", "last_name"),
        "customer_id",
    )
    return join_dimension(ledger_df, account_owners_df, "account_id").selectExpr(
        "transaction_id",
        "account_id",
        "customer_id",
        "first_name",
        "last_name",
        "transaction_type",
        "amount",
        "transaction_date",
        "account_type",
    )
