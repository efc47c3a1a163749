"""Boundary tests for data cleaning and the gold reports, with hand-computed expected values."""

from datetime import date, timedelta
from decimal import Decimal

from ledgerfold.banking import history, privacy, screening
from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerfold.functions.utc import instant
from ledgerfold.plans.extract import TODAY
from tests.banking.changes import (
    make_account_change,
    books,
    make_customer_change,
    make_transaction_change,
)
from tests.support import to_multiset, make_df


def test_customer_cleaning_normalizes_text_and_drops_rows_with_invalid_email_or_op(
    spark,
):
    changes = [
        make_customer_change(
            1, first_name=" \tAna\xa0 ", email=" A@B.EXAMPLE ", phone="(555) 010-9999"
        ),
        make_customer_change(2, email="@"),
        *(make_customer_change(3, email=email) for email in ("none", None)),
        *(make_customer_change(4, op) for op in ("i", " U", "H", None)),
    ]

    cleaned_df = CUSTOMERS.cleaned(make_df(spark, changes, CUSTOMERS.raw_schema))

    assert to_multiset(
        cleaned_df.select("customer_id", "first_name", "email", "phone")
    ) == to_multiset(
        [(1, "\tAna\xa0", "a@b.example", " 555  010 9999"), (2, None, "@", None)]
    )


def test_zero_balance_and_negative_amount_are_valid(spark):
    accounts_df = make_df(
        spark,
        [make_account_change(1, 1, balance) for balance in ("0", "-0.01", None)],
        ACCOUNTS.raw_schema,
    )
    transactions_df = make_df(
        spark,
        [make_transaction_change(1, 1, amount) for amount in ("-5", "0", None)],
        TRANSACTIONS.raw_schema,
    )

    assert to_multiset(ACCOUNTS.cleaned(accounts_df).select("balance")) == to_multiset(
        [(0,)]
    )
    assert to_multiset(
        TRANSACTIONS.cleaned(transactions_df).select("amount")
    ) == to_multiset([(-5,)])


def test_adult_rule_requires_6570_days_and_invalid_dob_only_violates_drop_rule(spark):
    changes = [
        make_customer_change(1, date_of_birth=TODAY - timedelta(days=age_days))
        for age_days in (6570, 6569, 0, -1)
    ]
    changes += [
        make_customer_change(2, date_of_birth=None),
        make_customer_change(3, "D", date_of_birth=TODAY),
    ]

    counts_df = screening.count_rule_violations(
        CUSTOMERS, make_df(spark, changes, CUSTOMERS.raw_schema), TODAY
    )

    assert to_multiset(
        counts_df.filter("dataset = 'customer_silver'").drop("dataset")
    ) == to_multiset([("valid_dob", "drop", 5, 2), ("adult_customers", "fail", 3, 2)])


def test_tier_bounds_are_inclusive_and_only_active_accounts_count(spark):
    balances = ["9999.99", "10000", "49999.99", "50000", "100000"]
    accounts = [
        make_account_change(key, key, balance) for key, balance in enumerate(balances)
    ]
    accounts += [
        make_account_change(10, 5, "200000", status="FROZEN"),
        make_account_change(11, 0, "0", account_type=None, status=" active"),
    ]

    summary_df = books(
        spark, [make_customer_change(key) for key in range(6)], accounts
    ).customer_summary()

    actual_df = summary_df.select(
        "customer_id",
        "total_accounts",
        "total_balance",
        "account_types",
        "customer_tier",
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (0, 2, Decimal("9999.99"), ["SAVINGS"], "STANDARD"),
            (1, 1, 10000, ["SAVINGS"], "SILVER"),
            (2, 1, Decimal("49999.99"), ["SAVINGS"], "SILVER"),
            (3, 1, 50000, ["SAVINGS"], "GOLD"),
            (4, 1, 100000, ["SAVINGS"], "PREMIUM"),
            (5, 0, None, [], "STANDARD"),
        ]
    )


def test_frequency_bounds_are_exclusive_and_last_transaction_today_is_low(spark):
    activity = [
        (3, "2024-06-28T23:59"),
        (2, "2024-06-28"),
        (1, "2024-06-28"),
        (9, "2024-06-30"),
        (9, "2024-07-01"),
    ]
    transactions = [
        make_transaction_change(1, key, at=last_ts)
        for key, (count, last_ts) in enumerate(activity)
        for _ in range(count)
    ]
    datasets = books(
        spark,
        [make_customer_change(key) for key in range(6)],
        [make_account_change(key, key) for key in range(6)],
        transactions,
    )

    behavior_df = datasets.customer_behavior().select(
        "customer_id", "total_transactions", "transaction_frequency"
    )

    assert to_multiset(behavior_df) == to_multiset(
        [
            (0, 3, "HIGH"),
            (1, 2, "MEDIUM"),
            (2, 1, "LOW"),
            (3, 9, "LOW"),
            (4, 9, "LOW"),
            (5, None, "LOW"),
        ]
    )


def test_daily_summary_sums_null_id_rows_and_ignores_updates_and_orphans(spark):
    transactions = [
        *(
            make_transaction_change(key, 1, amount)
            for key, amount in ((1, "0.01"), (None, "0.02"), (3, "-0.01"))
        ),
        make_transaction_change(4, 1, transaction_date=None),
        make_transaction_change(1, 1, "99", "U"),
        make_transaction_change(5, 2),
    ]

    daily_df = books(
        spark,
        [make_customer_change(1)],
        [make_account_change(1, 1, status="CLOSED"), make_account_change(2, 2)],
        transactions,
    ).daily_summary()

    assert to_multiset(
        daily_df.select(
            "transaction_date", "transaction_count", "total_amount", "average_amount"
        )
    ) == to_multiset(
        [(date(2024, 6, 1), 2, Decimal("0.02"), Decimal("0.006667")), (None, 1, 10, 10)]
    )


def test_key_only_deletes_apply_only_when_enabled(spark):
    changes = [
        make_customer_change(1),
        make_customer_change(1, "D", "2024-02-01", email=None, date_of_birth=None),
    ]

    assert books(spark, changes).customers().count() == 1
    assert books(spark, changes, key_only_deletes=True).customers().count() == 0


def test_average_balance_is_time_weighted_and_excludes_deleted_periods(spark):
    events = [
        ("I", "01-21", "100"),
        ("U", "02-11", "400"),
        ("D", "02-16", "400"),
        ("I", "03-01", "7"),
    ]
    datasets = books(
        spark,
        accounts=[
            make_account_change(1, 1, balance, op, f"2024-{day}")
            for op, day, balance in events
        ],
    )

    monthly_df = history.average_monthly_balances(
        datasets.account_changes, instant("2024-02-01"), instant("2024-03-03")
    )

    assert to_multiset(monthly_df.drop("account_id")) == to_multiset(
        [
            (date(2024, 2, 1), 15 * 86400, 100, 400, 200),
            (date(2024, 3, 1), 2 * 86400, 7, 7, 7),
        ]
    )


def test_erasure_nulls_all_pii_of_customers_who_remain_deleted(spark):
    changes = [make_customer_change(key) for key in (1, 2, 3)] + [
        make_customer_change(1, "D", "2024-02-01", email=None),
        make_customer_change(2, "D", "2024-02-01"),
        make_customer_change(2, "I", "2024-02-02", email=None),
        make_customer_change(3, "D", "2024-03-01"),
    ]
    raw_df = make_df(spark, changes, CUSTOMERS.raw_schema).selectExpr(
        "*", "'Maria' AS middle_name"
    )

    erased_df = privacy.erase_customer_pii(
        raw_df,
        privacy.find_deleted_customers(raw_df, deleted_before=instant("2024-03-01")),
    )

    assert to_multiset(erased_df.filter("NOT _erased").drop("_erased")) == to_multiset(
        raw_df.filter("customer_id != 1")
    )
    assert to_multiset(
        erased_df.filter("_erased").select(
            "customer_id", "op_type", "email", "last_name", "middle_name"
        )
    ) == to_multiset((1, op, None, None, None) for op in "ID")


def test_erasure_matches_null_key_changes_to_erased_customer(spark):
    null_key_changes = [
        make_customer_change(None, email=" C1@bank.example", last_name="same"),
        make_customer_change(
            None, email="c1@bank.example", date_of_birth=None, last_name="undated"
        ),
        make_customer_change(
            None,
            email="c1@bank.example",
            date_of_birth=date(2001, 1, 1),
            last_name="child",
        ),
        make_customer_change(None, email="c2@bank.example", last_name="twin"),
    ]
    shared_email_change = make_customer_change(
        2, email="c1@bank.example", last_name="partner"
    )
    raw_df = make_df(
        spark,
        [
            make_customer_change(1),
            make_customer_change(1, "D", "2024-02-01"),
            shared_email_change,
            *null_key_changes,
        ],
        CUSTOMERS.raw_schema,
    )

    erased_df = privacy.erase_customer_pii(
        raw_df,
        privacy.find_deleted_customers(raw_df, deleted_before=instant("2024-03-01")),
    )

    assert to_multiset(erased_df.select("last_name", "_erased")) == to_multiset(
        [*[(None, True)] * 4, ("child", False), ("twin", False), ("partner", False)]
    )
