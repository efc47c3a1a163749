"""Factories for valid CDC records with per-test field overrides. All customers and accounts are synthetic."""

from datetime import date
from decimal import Decimal

from ledgerfold.banking.books import Books
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerfold.functions.utc import instant
from ledgerfold.plans.extract import RUN_CLOCK
from tests.support import make_df


def _make_change(record: dict, op: str, at: str, overrides: dict) -> dict:
    return record | {"op_type": op, "op_ts": instant(at)} | overrides


def make_customer_change(key, op="I", at="2024-01-01", **overrides) -> dict:
    record = {"customer_id": key, "last_name": "Test", "email": f"c{key}@bank.example"}
    return _make_change(record | {"date_of_birth": date(1980, 1, 1)}, op, at, overrides)


def make_account_change(
    key, owner_id, balance="100", op="I", at="2024-01-01", **overrides
) -> dict:
    record = {
        "account_id": key,
        "customer_id": owner_id,
        "account_type": "SAVINGS",
        "status": "ACTIVE",
    }
    return _make_change(
        record | {"balance": balance and Decimal(balance)}, op, at, overrides
    )


def make_transaction_change(
    key, account_id, amount="10", op="I", at="2024-06-01", **overrides
) -> dict:
    record = {
        "transaction_id": key,
        "account_id": account_id,
        "transaction_type": "DEPOSIT",
        "status": "POSTED",
    }
    return _make_change(
        record
        | {"amount": amount and Decimal(amount), "transaction_date": instant(at)},
        op,
        at,
        overrides,
    )


def books(spark, customers=(), accounts=(), transactions=(), **options) -> Books:
    rows_by_feed = {
        CUSTOMERS: customers,
        ACCOUNTS: accounts,
        TRANSACTIONS: transactions,
    }
    return Books(
        lambda feed: make_df(spark, rows_by_feed[feed], feed.raw_schema),
        RUN_CLOCK,
        **options,
    )
