"""Tests for warehouse maintenance jobs: quarantine replay, end-of-day processing and daily merges."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from ledgerfold.banking import daily_loads, day_end, quarantine
from ledgerfold.banking.feeds import ACCOUNTS, FEEDS
from ledgerfold.banking.run import BankingRun
from ledgerfold.functions.utc import instant
from tests.banking.changes import (
    make_account_change,
    make_customer_change,
    make_transaction_change,
)
from tests.support import to_multiset, make_df, land_json_file


def test_quarantine_replay_is_idempotent_and_survives_full_refresh(
    spark, settings, tmp_path
):
    # The malformed values are synthetic.
    birth_dates = {2: "31/01/1980", 3: "30/02/1980", 4: "31/01/2020"}
    land_json_file(
        tmp_path / "customers",
        "1.json",
        make_customer_change(1),
        *(
            make_customer_change(key, date_of_birth=birth_dates[key])
            for key in birth_dates
        )
    )
    delete_change = make_account_change(11, 1, None, "D", "2024-02-01")
    land_json_file(
        tmp_path / "accounts",
        "1.json",
        make_account_change(10, 1),
        make_account_change(11, 1),
        delete_change,
        make_account_change(12, 1, "-5"),
    )
    land_json_file(
        tmp_path / "transactions",
        "1.json",
        *[make_transaction_change(1, 10) | {"amount": "$1,000.50"}] * 2
    )
    run = BankingRun(spark, settings)
    run.update()

    report_diff_df = quarantine.replay(run)

    assert to_multiset(
        report_diff_df.select(
            "report",
            "customer_id",
            "change_kind",
            "old_count",
            "new_count",
            "new_amount",
        )
    ) == to_multiset(
        [
            ("customer_summary_gold", 1, "CHANGED", 2, 1, 100),
            ("customer_summary_gold", 2, "ADDED", None, 0, None),
            ("daily_transaction_summary_gold", None, "ADDED", None, 2, 2001),
            ("customer_behavior_gold", 1, "CHANGED", None, 2, 2001),
            ("customer_behavior_gold", 2, "ADDED", None, None, None),
        ]
    )
    quarantined_rows = [
        to_multiset(
            quarantine.Quarantine(run, feed).held().select(feed.key, "rule_name")
        )
        for feed in FEEDS
    ]
    assert quarantined_rows == [
        to_multiset([(3, "valid_dob"), (4, "valid_dob")]),
        to_multiset([(12, "valid_balance")]),
        to_multiset([]),
    ]
    control_totals = to_multiset(run.tables.control_totals())
    assert quarantine.replay(run).count() == 0
    run.full_refresh()
    assert to_multiset(run.tables.control_totals()) == control_totals


def test_day_end_uses_configured_clock_and_reflects_latest_reports(
    spark, settings, tmp_path
):
    land_json_file(tmp_path / "customers", "1.json", make_customer_change(1))
    land_json_file(
        tmp_path / "accounts",
        "1.json",
        make_account_change(10, 1),
        make_account_change(10, 1, "-1", "U", "2024-02-01"),
    )
    land_json_file(
        tmp_path / "transactions",
        "1.json",
        *[make_transaction_change(1, 10)] * 2,
        make_transaction_change(2, 99)
    )
    run = BankingRun(spark, replace(settings, clock=instant("2024-09-01")))
    run.update()

    def run_day_end_and_count_rows():
        table_names = day_end.run_day_end(run.tables)
        return [run.tables.published(name).count() for name in table_names]

    assert (
        run_day_end_and_count_rows()
        == run_day_end_and_count_rows()
        == [2, 3, 1, 1, 1, 1]
    )
    assert to_multiset(
        run.tables["dormant_accounts"].read().select("idle_days")
    ) == to_multiset([(92,)])
    last_updated_df = (
        run.tables["update_customer_summary"].read().select("last_updated")
    )
    assert to_multiset(last_updated_df) == to_multiset(
        [(datetime(2024, 9, 1),), (None,)]
    )

    land_json_file(
        tmp_path / "transactions",
        "2.json",
        make_transaction_change(3, 10, at="2024-08-30"),
    )
    run.update()
    assert run_day_end_and_count_rows() == [2, 5, 1, 1, 1, 0]


def test_each_daily_batch_is_merged_separately_and_logged(spark, settings):
    changes_by_load_ts = {
        "2024-03-01T23:59": [
            make_account_change(1, 1, "1"),
            make_account_change(2, 1, "2"),
        ],
        "2024-03-02T00:00": [
            make_account_change(1, 1, "1", "D", "2024-03-01"),
            make_account_change(2, 1, "-2", "U", "2024-03-01"),
        ],
        "2024-03-09T12:00": [
            make_account_change(1, 1, "9", "U", "2024-02-01"),
            *[make_account_change(2, 1, "3", "U", "2024-02-01")] * 2,
        ],
    }
    changes = [
        change | {"_load_timestamp": instant(ts)}
        for ts in reversed(changes_by_load_ts)
        for change in changes_by_load_ts[ts]
    ]
    snapshots = []
    run = BankingRun(
        spark,
        settings,
        lambda table, _: snapshots.append(
            to_multiset(table.read().select("account_id", "balance"))
        ),
    )

    for _ in ("first run", "rerun"):
        daily_loads.apply_daily_batches(
            run, ACCOUNTS, make_df(spark, changes, ACCOUNTS.raw_schema)
        )

    assert snapshots == [
        to_multiset([(1, 1), (2, 2)]),
        to_multiset([(2, 2)]),
        to_multiset([(2, Decimal(3))]),
    ]
    assert to_multiset(
        daily_loads.read_merge_log(run, ACCOUNTS).selectExpr(
            "load_day", "rows", "seconds > 0"
        )
    ) == to_multiset(
        [
            (date(2024, 3, 1), 2, True),
            (date(2024, 3, 2), 2, True),
            (date(2024, 3, 9), 3, True),
        ]
    )
