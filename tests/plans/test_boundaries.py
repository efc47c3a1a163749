"""Test job boundary conditions using handcrafted extracts and manually calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ledgerfold.banking.feeds import FEEDS, TRANSACTIONS
from ledgerfold.functions.utc import instant
from ledgerfold.plans.registry import JOBS
from tests.banking.changes import (
    make_account_change,
    make_customer_change,
    make_transaction_change,
)
from tests.support import make_arrow_table, to_multiset


@pytest.fixture
def result(spark, tmp_path):
    def run_job(
        job_name, customers=(), accounts=(), transactions=(), source_transactions=()
    ):
        for feed, rows in zip(FEEDS, (customers, accounts, transactions)):
            pq.write_table(
                make_arrow_table(rows, feed.raw_schema),
                tmp_path / f"{feed.entity}_cdc.parquet",
            )
        pq.write_table(
            make_arrow_table(source_transactions, TRANSACTIONS.record),
            tmp_path / "source_transactions.parquet",
        )
        return to_multiset(JOBS[job_name](spark, str(tmp_path)))

    return run_job


def test_stale_accounts_require_strictly_later_change_and_prefer_delete_on_tie(result):
    accounts = [make_account_change(key, 1) for key in (1, 2, 3, 4)] + [
        make_account_change(1, 1, "-1", "U"),
        *[make_account_change(2, 1, "-1", "U", "2024-02-01")] * 2,
        make_account_change(2, 1, None, "U", "2024-03-01"),
        make_account_change(3, 1, "-1", "U", "2024-02-01"),
        make_account_change(3, 1, None, "D", "2024-02-01"),
        *(
            make_account_change(4, 1, balance, "U", "2024-02-01")
            for balance in ("-9", "-2", None)
        ),
        make_account_change(5, 1, "-1"),
    ]

    published_state = (100, datetime(2024, 1, 1))
    assert result("stale_accounts", accounts=accounts) == to_multiset(
        [
            (2, *published_state, 2, datetime(2024, 3, 1), None, "NO_BALANCE"),
            (3, *published_state, 1, datetime(2024, 2, 1), None, "MISSED_DELETE"),
            (4, *published_state, 1, datetime(2024, 2, 1), -2, "OVERDRAWN"),
        ]
    )


def test_duplicate_transactions_use_smallest_amount_in_first_load_as_original(result):
    def make_loaded_transaction(key, amount, day, op="I"):
        return make_transaction_change(
            key,
            1,
            amount,
            op,
            _file_name=f"file-{day}",
            _load_timestamp=instant(f"2024-06-0{day}"),
        )

    rows = [
        make_loaded_transaction(1, "30", 1),
        make_loaded_transaction(1, "20", 1),
        make_loaded_transaction(1, "-5", 2),
        make_loaded_transaction(1, "-5", 2),
    ]
    rows += [
        make_loaded_transaction(2, "7", 1),
        make_loaded_transaction(2, "7", 2, "U"),
        make_loaded_transaction(2, "0", 2),
        *[make_loaded_transaction(None, "7", 1)] * 2,
    ]

    assert result("duplicate_transactions", transactions=rows) == to_multiset(
        [(1, 4, 3, 2, datetime(2024, 6, 1), datetime(2024, 6, 2), 20)]
    )


def test_reconcile_ledger_compares_daily_totals_and_matches_ids_across_days(result):
    matching = make_transaction_change(1, 1, at="2024-01-01")
    undated = make_transaction_change(4, 1, at="2024-01-01", transaction_date=None)
    at_snapshot = make_transaction_change(3, 1, at="2024-02-01")
    source = [
        matching,
        make_transaction_change(2, 1, at="2024-01-02"),
        at_snapshot,
        undated,
        make_transaction_change(5, 1, "0", at="2024-01-01"),
    ]
    ledger = [
        matching,
        make_transaction_change(2, 1, at="2024-01-03"),
        at_snapshot,
        undated | {"transaction_id": None},
    ]

    assert result(
        "reconcile_ledger", transactions=ledger, source_transactions=source
    ) == to_multiset(
        [
            (date(2024, 1, 1), 1, 1, 10, 10, 0, 0, True),
            (date(2024, 1, 2), 1, 0, 10, 0, 0, 0, False),
            (date(2024, 1, 3), 0, 1, 0, 10, 0, 0, False),
            (date(2024, 2, 1), 1, 0, 10, 0, 1, 0, False),
            (None, 1, 1, 10, 10, 1, 1, False),
        ]
    )


def test_month_end_balances_exclude_next_month_start_and_have_null_change_after_gap(
    result,
):
    events = [
        ("I", "01-31T23:59:59", "100"),
        ("U", "03-01", "130"),
        ("D", "04-10", "130"),
        ("I", "06-01", "7"),
    ]
    accounts = [
        make_account_change(1, 9, balance, op, f"2024-{event_time}")
        for op, event_time, balance in events
    ]

    expected_balances = [
        ((1, 31), 100, None),
        ((2, 29), 100, 0),
        ((3, 31), 130, 30),
        ((6, 30), 7, None),
    ]
    assert result("month_end_balances", accounts=accounts) == to_multiset(
        (1, date(2024, *month_end), 9, "SAVINGS", "ACTIVE", balance, change)
        for month_end, balance, change in expected_balances
    )


def test_outflow_window_includes_contact_change_time_and_excludes_72_hour_boundary(
    result,
):
    def make_outflow(account_id, amount, event_time):
        return make_transaction_change(
            1,
            account_id,
            amount,
            at=f"2024-03-{event_time}",
            transaction_type="TRANSFER",
        )

    customers = [make_customer_change(key) for key in (1, 2)] + [
        make_customer_change(key, "U", "2024-03-10", phone="555") for key in (1, 2)
    ]
    rows = [
        make_outflow(1, "499.99", "10"),
        make_outflow(1, "0.01", "12T23:59:59.999999"),
        make_outflow(1, "-50", "11"),
    ]
    rows += [
        make_outflow(2, "499.99", "11"),
        make_outflow(2, "900", "13"),
        make_outflow(2, "900", "09T23:59:59"),
    ]

    assert result(
        "outflow_after_contact_change",
        customers,
        [make_account_change(1, 1), make_account_change(2, 2)],
        rows,
    ) == to_multiset([(1, datetime(2024, 3, 10), 2, 500, datetime(2024, 3, 10))])


def test_tier_migration_includes_changes_at_quarter_start(result):
    customers = [
        make_customer_change(1),
        make_customer_change(2),
        make_customer_change(2, "D", "2024-04-01"),
        make_customer_change(3, at="2024-04-01"),
        make_customer_change(4),
    ]
    accounts = [
        make_account_change(1, 1, "9999.99"),
        make_account_change(1, 1, "10000", "U", "2024-04-01"),
        make_account_change(2, 2, "50000"),
    ]

    assert result("tier_migration", customers, accounts) == to_multiset(
        [
            ("STANDARD", "SILVER", 1, Decimal("9999.99"), 10000),
            ("GOLD", "NONE", 1, 50000, 0),
            ("NONE", "STANDARD", 1, 0, 0),
            ("STANDARD", "STANDARD", 1, 0, 0),
        ]
    )


def test_rollup_distinguishes_null_dates_from_subtotals_and_counts_distinct_customers(
    result,
):
    rows = [
        make_transaction_change(1, 1, "1"),
        make_transaction_change(None, 2, "2"),
        make_transaction_change(3, 1, "4", transaction_date=None),
    ]

    actual = result(
        "transaction_rollup",
        [make_customer_change(1), make_customer_change(2)],
        [make_account_change(1, 1), make_account_change(2, 2)],
        rows,
    )

    groups = {
        (2024, 6, "SAVINGS", "DEPOSIT"): (1, 3, 2),
        (None, None, "SAVINGS", "DEPOSIT"): (1, 4, 1),
    }
    group_totals = [
        (depth, *key[:depth], *[None] * (4 - depth), *groups[key])
        for key in groups
        for depth in range(1, 5)
    ]
    assert actual == to_multiset([(0, None, None, None, None, 2, 7, 2), *group_totals])


def test_top_merchants_breaks_ties_by_name_and_keeps_top_ten(result):
    def make_payment(merchant, account_id=1, **overrides):
        return make_transaction_change(
            1, account_id, merchant=merchant, transaction_type="withdrawal", **overrides
        )

    rows = [make_payment(letter) for letter in "ABCDEFGHIJK"] + [
        make_payment(" k", None),
        make_payment(" "),
        make_payment(None),
    ]
    rows += [
        make_payment("J", at="2024-05-31T23:59:59"),
        make_payment("J", transaction_date=None),
    ]

    tied_june_rows = [
        (date(2024, 6, 1), rank, letter, 10, 1, 1)
        for rank, letter in enumerate("ABCDEFGHI", 2)
    ]
    assert result("top_merchants", transactions=rows) == to_multiset(
        [
            (date(2024, 5, 1), 1, "J", 10, 1, 1),
            (date(2024, 6, 1), 1, "K", 20, 2, 1),
            *tied_june_rows,
        ]
    )


def test_account_is_dormant_after_91_inactive_days_but_not_90(result):
    opened_dates = {4: date(2024, 3, 31), 5: date(2024, 4, 1)}
    accounts = [
        make_account_change(key, 9, opened_date=opened_dates.get(key))
        for key in range(1, 6)
    ] + [make_account_change(6, 9, status="CLOSED")]
    last_activity = {1: "2024-03-31T23:59:59", 2: "2024-04-01", 3: "2030-01-01"}
    rows = [
        *(
            make_transaction_change(1, key, at=event_time)
            for key, event_time in last_activity.items()
        ),
        make_transaction_change(1, 4, transaction_date=None),
    ]

    assert result(
        "dormant_accounts", accounts=accounts, transactions=rows
    ) == to_multiset(
        [
            (1, 9, "SAVINGS", 100, datetime(2024, 3, 31, 23, 59, 59), 91),
            (4, 9, "SAVINGS", 100, None, None),
        ]
    )


def test_new_fields_use_source_record_values_and_first_inferred_type(spark, tmp_path):
    customer_insert = make_customer_change(1, points=7, risk=0.5, prefs={"mail": True})
    customer_update = make_customer_change(
        1, "U", "2024-05-01", points="many", risk=2, prefs=[1], vip=False
    )
    changes_by_entity = {
        "customer": {"2024-03-31": customer_insert, "2024-04-01": customer_update},
        "account": {
            "2024-03-31": make_account_change(1, 1),
            "2024-04-01": make_account_change(2, 1, rate=1.25),
        },
        "transaction": {
            "2024-04-01": make_transaction_change(1, 1, device={"os": " x"})
        },
    }
    archive_schema = StructType.fromDDL(
        "file_name string, line_no long, arrived_at timestamp, body string"
    )
    for entity, changes in changes_by_entity.items():
        rows = [
            (f"{day}.json", 1, instant(day), json.dumps(change, default=str))
            for day, change in changes.items()
        ]
        pq.write_table(
            make_arrow_table(rows, archive_schema), tmp_path / f"{entity}_json.parquet"
        )

    first_version, second_version = (
        ("customer_silver", 1, datetime(2024, month, 1)) for month in (1, 5)
    )
    assert to_multiset(
        JOBS["banking_run_new_fields"](spark, str(tmp_path))
    ) == to_multiset(
        [
            *[
                (*first_version, "points", "7", None),
                (*first_version, "risk", None, "0.5"),
            ],
            *[
                (*first_version, "prefs", None, '{"mail":true}'),
                (*first_version, "vip", None, None),
            ],
            *[
                (*second_version, "points", None, None),
                (*second_version, "risk", None, "2.0"),
            ],
            *[
                (*second_version, "prefs", None, None),
                (*second_version, "vip", "false", None),
            ],
            ("account_silver", 1, datetime(2024, 1, 1), "rate", None, None),
            ("account_silver", 2, datetime(2024, 1, 1), "rate", "1.25", None),
            (
                "transaction_silver",
                1,
                datetime(2024, 6, 1),
                "device",
                '{"os": " x"}',
                None,
            ),
        ]
    )
