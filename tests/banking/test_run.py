"""End-to-end pipeline tests, from landing files to published reports."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from threading import Event

import pytest

from ledgerfold.banking.feeds import CUSTOMERS
from ledgerfold.banking.run import BankingRun
from ledgerfold.banking.schemas import STORED_SILVER
from ledgerfold.banking.warehouse import DERIVED_TABLES, Warehouse
from ledgerfold.operators.quality import RuleViolationError
from ledgerfold.sources.tables import RESET_ALLOWED_PROPERTY, AppendTable
from ledgerfold.streaming.recovery import PlannedStop
from tests.banking.changes import (
    make_account_change,
    make_customer_change,
    make_transaction_change,
)
from tests.support import to_multiset, land_json_file


@pytest.fixture
def first_files(settings, tmp_path):
    land_json_file(
        tmp_path / "customers",
        "1.json",
        make_customer_change(1),
        make_customer_change(2),
    )
    land_json_file(
        tmp_path / "accounts",
        "1.json",
        make_account_change(10, 1, "20000"),
        make_account_change(20, 2),
    )
    land_json_file(
        tmp_path / "transactions",
        "1.json",
        make_transaction_change(1, 10),
        make_transaction_change(2, 20, "5"),
    )


def read_behavior_report(spark, settings):
    report_df = spark.table(f"{settings.namespace}.customer_behavior_gold")
    return to_multiset(
        report_df.select("customer_id", "customer_tier", "total_transaction_amount")
    )


EXPECTED_FIRST_REPORT = to_multiset([(1, "SILVER", 10), (2, "STANDARD", 5)])


def test_update_ingests_only_new_files_and_refreshes_reports(
    spark, settings, tmp_path, first_files
):
    BankingRun(spark, settings).update()
    assert read_behavior_report(spark, settings) == EXPECTED_FIRST_REPORT

    late_update = make_account_change(10, 1, "1", "U", "2023-12-01", branch="north")
    land_json_file(
        tmp_path / "accounts",
        "2.json",
        late_update,
        make_account_change(20, 2, op="D", at="2024-06-02"),
    )
    land_json_file(
        tmp_path / "transactions",
        "2.json",
        make_transaction_change(3, 10, "7", at="2024-01-05"),
    )
    run = BankingRun(spark, settings)
    run.update()

    assert read_behavior_report(spark, settings) == to_multiset(
        [(1, "SILVER", 17), (2, "STANDARD", None)]
    )
    daily_df = (
        run.tables["daily_transaction_summary_gold"]
        .read()
        .select("transaction_date", "total_amount")
    )
    assert to_multiset(daily_df) == to_multiset(
        [(date(2024, 1, 5), 7), (date(2024, 6, 1), 10)]
    )
    assert to_multiset(
        spark.table(f"{settings.namespace}.account_bronze_raw").select("branch")
    ) == to_multiset(zip(["north", None, None, None]))
    assert to_multiset(run.tables.books().customer_behavior()) == to_multiset(
        run.tables["customer_behavior_gold"].read()
    )


def test_new_fields_propagate_to_history_and_act_as_final_tiebreakers(
    spark, settings, tmp_path, first_files
):
    land_json_file(
        tmp_path / "customers", "0.json", make_customer_change(3, zone="x", aliases=[])
    )
    BankingRun(spark, settings).update()

    extra_fields = [
        {"points": 10, "zone": "a", "aliases": ["a"]},
        {"points": 9, "zone": "b", "aliases": ["b"]},
    ]
    tied_changes = [
        make_customer_change(1, "U", "2024-02-01", is_active="no", **fields)
        for fields in extra_fields
    ]
    land_json_file(tmp_path / "customers", "2.json", *tied_changes)
    BankingRun(spark, settings).update()

    history_df = spark.table(f"{settings.namespace}.customer_silver").filter(
        "customer_id = 1"
    )
    assert to_multiset(
        history_df.select("is_active", "points", "aliases", "is_active_2")
    ) == to_multiset([(False, None, None, None), (True, 10, '["a"]', "no")])


@pytest.mark.parametrize("carried", [True, False])
def test_new_field_name_collision_across_tables_does_not_affect_reports(
    spark, settings, tmp_path, carried
):
    land_json_file(tmp_path / "customers", "1.json", make_customer_change(1))
    land_json_file(
        tmp_path / "accounts", "1.json", make_account_change(10, 1, amount=3)
    )
    land_json_file(
        tmp_path / "transactions",
        "1.json",
        make_transaction_change(1, 10, customer_id=9, year="leap"),
    )
    run = BankingRun(spark, replace(settings, carry_new_fields=carried))

    run.update()

    assert read_behavior_report(spark, settings) == to_multiset([(1, "STANDARD", 10)])
    added_columns = ["customer_id", "year_2"] if carried else []
    assert run.tables.published("transaction_silver").columns == [
        *STORED_SILVER["transaction_silver"].names,
        *added_columns,
    ]


def test_run_without_input_publishes_empty_tables_that_survive_namespace_drop(
    spark, settings
):
    run = BankingRun(spark, settings)
    run.update()

    assert to_multiset(run.tables.inventory().select("row_count")) == to_multiset(
        [(0,)] * 13
    )
    spark.sql(f"DROP NAMESPACE {settings.namespace} CASCADE")
    assert Warehouse(spark, settings).control_totals().count() == 13


def test_restart_after_each_write_does_not_lose_or_duplicate_rows(
    spark, settings, first_files
):
    stopped_tables = set()

    def stop_once_per_table(table, _):
        if table.name not in stopped_tables:
            stopped_tables.add(table.name)
            raise PlannedStop(table.name)

    for _ in ("raw", "cleaned", "silver"):
        with pytest.raises(PlannedStop):
            BankingRun(spark, settings, stop_once_per_table).update()
    run = BankingRun(spark, settings, stop_once_per_table)
    run.update()

    assert to_multiset(
        run.tables.control_totals(stopped_tables).select("row_count")
    ) == to_multiset([(2,)] * 9)
    assert set(
        to_multiset(run.tables.quality_log().select("checked_rows", "failed_rows"))
    ) == {(2, 0)}
    assert read_behavior_report(spark, settings) == EXPECTED_FIRST_REPORT


@pytest.mark.parametrize(
    ("fault", "rule"),
    [
        ({"op_ts": None}, "valid_timestamp"),
        ({"date_of_birth": date(2020, 1, 1)}, "adult_customers"),
    ],
)
def test_fail_rule_blocks_run_until_file_is_quarantined(
    spark, settings, tmp_path, first_files, fault, rule
):
    BankingRun(spark, settings).update()
    land_json_file(
        tmp_path / "customers",
        "2.json",
        make_customer_change(3),
        make_customer_change(4, **fault),
    )
    land_json_file(tmp_path / "transactions", "2.json", make_transaction_change(3, 10))

    with pytest.raises(RuleViolationError, match=rule):
        BankingRun(spark, settings).update()

    warehouse = Warehouse(spark, settings)
    warehouse.publish()
    assert read_behavior_report(spark, settings) == EXPECTED_FIRST_REPORT
    assert warehouse["customer_silver"].read().count() == 2

    land_json_file(tmp_path / "customers", "3.json", make_customer_change(5))
    rejected_df = BankingRun(spark, settings).recover()

    expected_report = to_multiset(
        [(1, "SILVER", 20), (2, "STANDARD", 5), (5, "STANDARD", None)]
    )
    assert to_multiset(rejected_df.select("_file_name", "broken_rules")) == to_multiset(
        [("2.json", [rule])]
    )
    assert (
        read_behavior_report(spark, settings) == expected_report
        and warehouse.raw(CUSTOMERS).read().count() == 5
    )
    BankingRun(spark, settings).full_refresh()
    assert read_behavior_report(spark, settings) == expected_report


def test_full_refresh_reprocesses_history_with_new_settings(
    spark, settings, tmp_path, first_files
):
    land_json_file(
        tmp_path / "customers",
        "2.json",
        make_customer_change(2, "D", "2024-02-01", email=None),
    )
    BankingRun(spark, settings).update()
    assert read_behavior_report(spark, settings) == EXPECTED_FIRST_REPORT

    run = BankingRun(spark, replace(settings, key_only_deletes=True))
    reset_tables = run.full_refresh()

    assert set(DERIVED_TABLES) - set(reset_tables) == {"active_customers"}
    assert read_behavior_report(spark, settings) == to_multiset([(1, "SILVER", 10)])
    assert run.tables["transaction_silver"].read().count() == 2


def test_full_refresh_does_not_duplicate_rows_in_reset_protected_ledger(
    spark, settings, first_files
):
    BankingRun(spark, settings).update()
    ledger = AppendTable(
        spark,
        f"{settings.storage}/transaction_silver",
        properties={RESET_ALLOWED_PROPERTY: "false"},
    )
    ledger.declare(ledger.schema)

    reset_tables = BankingRun(spark, settings).full_refresh()

    assert set(DERIVED_TABLES) - set(reset_tables) == {
        "active_customers",
        "transaction_silver",
        "transaction_bronze_clean",
    }
    assert read_behavior_report(spark, settings) == EXPECTED_FIRST_REPORT


@pytest.mark.parametrize(
    ("choices", "batches", "files"),
    [({"max_bytes_per_batch": 1}, 3, 3), ({"optimize_writes": True}, 1, 1)],
    ids=["limited batches", "optimized writes"],
)
def test_settings_control_backlog_batch_and_file_counts(
    spark, settings, tmp_path, choices, batches, files
):
    for key in range(3):
        land_json_file(tmp_path / "customers", f"{key}.json", make_customer_change(key))
    run = BankingRun(spark, replace(settings, **choices))

    run.flows[CUSTOMERS].ingest().wait()

    raw_table = run.tables.raw(CUSTOMERS)
    assert (
        raw_table.read().count(),
        len(raw_table.labels()),
        len(raw_table.read().inputFiles()),
    ) == (3, batches, files)


def test_serve_ingests_new_files_and_fields_until_stopped(
    spark, settings, tmp_path, first_files
):
    def await_total(expected_total):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not serve_future.done():
            report = Warehouse(spark, settings)["daily_transaction_summary_gold"]
            if report.schema and to_multiset(
                report.read().select("total_amount")
            ) == to_multiset([(expected_total,)]):
                return
            time.sleep(0.5)
        pytest.fail(f"The daily summary never reached {expected_total}")

    run = BankingRun(spark, replace(settings, interval="200 milliseconds"))
    stop_event = Event()
    with ThreadPoolExecutor() as pool:
        serve_future = pool.submit(run.serve, stop_event, 0.5)
        try:
            await_total(15)
            land_json_file(
                tmp_path / "transactions",
                "2.json",
                make_transaction_change(3, 10, "100", channel="web"),
            )
            await_total(115)
        finally:
            stop_event.set()
            serve_future.result()
    assert not spark.streams.active
    assert to_multiset(
        run.tables["transaction_silver"].read().select("channel")
    ) == to_multiset(zip([None, None, "web"]))
