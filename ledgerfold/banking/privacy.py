"""Erasing the personal data of former customers from the change history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from ledgerfold.banking import schemas
from ledgerfold.banking.feeds import CUSTOMERS
from ledgerfold.operators import cdc
from ledgerfold.operators.combine import join_dimension

# Columns retained after erasure. Any other column may contain PII, including those the source adds later.
_NON_PII_COLUMNS = {
    CUSTOMERS.key,
    *schemas.concat_schemas(
        schemas.OPERATION, schemas.CHANGE_TIMES, schemas.LINEAGE
    ).names,
}


def find_deleted_customers(raw: DataFrame, deleted_before: datetime) -> DataFrame:
    """Return the customers whose latest change is a delete before `deleted_before`, with its `deleted_at` time.

    Quality rules are not applied, so key-only deletes count, as does any later change that recreates the customer.
    """
    changes = cdc.prune_columns(
        cdc.prepare_changes(CUSTOMERS.normalized(raw), CUSTOMERS.spec),
        CUSTOMERS.spec,
        [],
    )
    latest_changes = cdc.get_latest_changes(changes, CUSTOMERS.spec)
    eligible_deletes = latest_changes.filter(
        col(cdc.IS_DELETE) & (col("op_ts") < lit(deleted_before))
    )
    return eligible_deletes.selectExpr(CUSTOMERS.key, "op_ts AS deleted_at")


def erase_customer_pii(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the raw history with the given customers' PII set to null and their rows flagged `_erased`.

    A change with a null key is matched to a customer's changes on email and birth date, or on email alone
    if it has no birth date. Every row is retained with its key, operation, timestamps and lineage, so that
    loads can still be audited.
    """
    key = CUSTOMERS.key
    match_keys = ["_email", "_born"]
    with_match_keys = raw.withColumns(
        {
            "_email": lower(trim("email")),
            "_born": coalesce(col("date_of_birth").cast("string"), lit("")),
        }
    )
    keyed_rows = join_dimension(
        with_match_keys.filter(isnotnull(key)),
        customers.selectExpr(key, "true AS _erased"),
        key,
        "left",
    )
    erased_identities = keyed_rows.filter(
        "_erased AND contains(_email, '@')"
    ).selectExpr("_email", "explode(array(_born, '')) AS _born", "_erased")
    null_key_rows = join_dimension(
        with_match_keys.filter(isnull(key)),
        erased_identities.distinct(),
        match_keys,
        "left",
    )
    retain_pii = isnull("_erased")
    redacted_columns = {
        name: when(retain_pii, col(name))
        for name in raw.columns
        if name not in _NON_PII_COLUMNS
    }
    return (
        keyed_rows.unionByName(null_key_rows)
        .drop(*match_keys)
        .withColumns(redacted_columns | {"_erased": ~retain_pii})
    )
