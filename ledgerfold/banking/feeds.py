"""Definitions of the three CDC feeds: their schemas, text normalization, and twelve data quality rules."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim
from pyspark.sql.types import StructType

from ledgerfold.banking import schemas
from ledgerfold.functions import text
from ledgerfold.operators import quality
from ledgerfold.operators.cdc import ChangeSpec
from ledgerfold.operators.quality import Action, Rule

KNOWN_TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER")

# 18 years of 365 days, ignoring leap days.
ADULT_AGE = timedelta(days=6570)

_NOT_A_DELETE = "op_type != 'D'"


@dataclass(frozen=True, eq=False)
class Feed:
    """The CDC feed for one entity. `name` identifies its source table and landing directory.

    New source fields are ingested as strings unless `infers_types` is set.
    Columns in `raw_only` are excluded from the cleaned table.
    """

    name: str
    entity: str
    record: StructType
    operations: tuple[str, ...]
    tidy: Callable[[DataFrame], DataFrame]
    rules: Sequence[Rule]
    infers_types: bool = False
    raw_only: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.record.names[0]

    @property
    def change_schema(self) -> StructType:
        """The schema of a change event as sent by the source."""
        return schemas.concat_schemas(
            self.record, schemas.OPERATION, schemas.CHANGE_TIMES
        ).toNullable()

    @property
    def raw_schema(self) -> StructType:
        """The declared schema of the raw history table."""
        return schemas.concat_schemas(
            self.change_schema, schemas.RESCUE, schemas.LINEAGE
        ).toNullable()

    @property
    def cleaned_schema(self) -> StructType:
        """The declared schema of the cleaned table."""
        return StructType(
            [field for field in self.raw_schema if field.name not in self.raw_only]
        )

    @property
    def spec(self) -> ChangeSpec:
        """The CDC spec that defines how changes are ordered and applied."""
        return ChangeSpec(
            keys=[self.key],
            sequence="op_ts",
            delete_when="op_type = 'D'",
            tie_breakers=["source_ts"],
            exclude=["op_type", *schemas.LINEAGE.names],
        )

    def cleaning_rules(self, key_only_deletes: bool = False) -> list[Rule]:
        """Return the quality rules for the cleaned table.

        A key-only delete has no email or balance, so the drop rules would discard it and the
        record would never be deleted. `key_only_deletes` exempts deletes from those rules.
        """
        return [
            (
                rule.only_where(_NOT_A_DELETE)
                if key_only_deletes and rule.action is Action.DROP
                else rule
            )
            for rule in self.rules
        ]

    def normalized(self, raw: DataFrame) -> DataFrame:
        """Filter raw changes to supported operations and normalize their text. Quality rules run on this output."""
        return self.tidy(
            raw.filter(f"op_type IN {self.operations}").drop(*self.raw_only)
        )

    def cleaned(self, raw: DataFrame, key_only_deletes: bool = False) -> DataFrame:
        """Return normalized changes that pass the drop rules, without recording metrics or raising on violations."""
        return quality.filter_valid_rows(
            self.normalized(raw), self.cleaning_rules(key_only_deletes)
        )


def birth_date_rules(today: date) -> list[Rule]:
    """Return the customer history rules: drop invalid birth dates and fail the job if a customer is a minor."""
    return [
        Rule(
            "valid_dob", f"date_of_birth <= DATE '{today}'", Action.DROP, _NOT_A_DELETE
        ),
        Rule(
            "adult_customers",
            f"date_of_birth <= DATE '{today - ADULT_AGE}'",
            Action.FAIL,
            _NOT_A_DELETE,
        ),
    ]


def _normalize_columns(
    changes: DataFrame,
    *,
    trimmed: Sequence[str],
    codes: Sequence[str] = (),
    **extra_columns,
) -> DataFrame:
    return changes.withColumns(
        {name: trim(name) for name in trimmed}
        | {name: text.normalize_code(name) for name in codes}
        | extra_columns
    )


def _normalize_customers(changes: DataFrame) -> DataFrame:
    contact_columns = {
        "email": lower(trim("email")),
        "phone": text.replace_non_digits("phone", filler=" "),
    }
    return _normalize_columns(
        changes, trimmed=["first_name", "last_name"], **contact_columns
    )


def _normalize_accounts(changes: DataFrame) -> DataFrame:
    return _normalize_columns(
        changes, trimmed=["account_number"], codes=["account_type", "status"]
    )


def _normalize_transactions(changes: DataFrame) -> DataFrame:
    return _normalize_columns(
        changes,
        trimmed=["description", "merchant"],
        codes=["transaction_type", "status"],
    )


CUSTOMERS = Feed(
    name="customers",
    entity="customer",
    record=schemas.CUSTOMER,
    operations=("I", "U", "D"),
    tidy=_normalize_customers,
    rules=(
        Rule("valid_customer_id", "customer_id IS NOT NULL"),
        Rule("valid_email", "contains(email, '@')", Action.DROP),
        Rule("valid_timestamp", "op_ts IS NOT NULL", Action.FAIL),
    ),
    infers_types=True,
    raw_only=("_rescued_data",),
)
ACCOUNTS = Feed(
    name="accounts",
    entity="account",
    record=schemas.ACCOUNT,
    operations=("I", "U", "D"),
    tidy=_normalize_accounts,
    rules=(
        Rule("valid_account_id", "account_id IS NOT NULL"),
        Rule("valid_customer_reference", "customer_id IS NOT NULL"),
        Rule("valid_balance", "balance >= 0", Action.DROP),
    ),
)
TRANSACTIONS = Feed(
    name="transactions",
    entity="transaction",
    record=schemas.TRANSACTION,
    operations=("I", "U"),
    tidy=_normalize_transactions,
    rules=(
        Rule("valid_transaction_id", "transaction_id IS NOT NULL"),
        Rule("valid_account_reference", "account_id IS NOT NULL"),
        Rule("valid_amount", "amount != 0", Action.DROP),
        Rule(
            "valid_transaction_type", f"transaction_type IN {KNOWN_TRANSACTION_TYPES}"
        ),
    ),
)
FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
