"""Tests for the CLI, run in the shared test Spark session."""

import json
from dataclasses import asdict

import pytest

from ledgerfold.banking.feeds import FEEDS
from ledgerfold.cli import main
from ledgerfold.plans.registry import JOBS
from tests.banking.changes import (
    make_account_change,
    make_customer_change,
    make_transaction_change,
)
from tests.support import make_df, land_json_file


@pytest.fixture
def ledgerfold(spark, settings, tmp_path, capsys):
    """Provide a CLI runner for the test warehouse that returns the exit code and output with spaces removed."""
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps(asdict(settings), default=str))

    def run(*args):
        exit_code = main([*args, "--settings", str(settings_path)])
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run


def test_seed_update_and_inspect_warehouse(spark, ledgerfold, tmp_path):
    for feed, record in zip(
        FEEDS,
        (
            make_customer_change(1),
            make_account_change(10, 1, "50000"),
            make_transaction_change(7, 10),
        ),
    ):
        make_df(spark, [record], feed.record).write.parquet(
            str(tmp_path / "export" / feed.name)
        )

    assert ledgerfold(
        "seed", "--export", f"{tmp_path}/export/{{table}}", "--taken-at", "2024-02-01"
    ) == (0, "")
    assert ledgerfold("update") == (0, "")

    assert "|active_customers|silver|false|" in ledgerfold("tables")[1]
    assert "|account_bronze_clean|valid_balance|drop|1|0|" in ledgerfold("quality")[1]
    assert (
        "|SAVINGS|ACTIVE|1|Test|GOLD|"
        in ledgerfold("monitor", "enriched-transactions")[1]
    )
    assert ledgerfold("superseded") == (0, "")

    assert "|transaction_silver|1|1|1|" in ledgerfold("compact")[1]
    assert len(ledgerfold("superseded")[1].splitlines()) == 7
    assert (
        "|7|10|DEPOSIT|10.00|" in ledgerfold("monitor", "unique-ledger", "--compact")[1]
    )
    assert "|update_transaction_summary|2|" in ledgerfold("day-end")[1]

    land_json_file(
        tmp_path / "accounts",
        "2.json",
        make_account_change(10, None, None, "D", "2024-03-01"),
    )
    ledgerfold("update")
    assert (
        "|daily_transaction_summary_gold|REMOVED|1|"
        in ledgerfold("replay", "--key-only-deletes")[1]
    )


def test_fail_rule_violation_exits_with_code_1_and_prints_rule_name(
    ledgerfold, tmp_path
):
    land_json_file(
        tmp_path / "customers", "1.json", make_customer_change(1, op_ts=None)
    )

    exit_code, output = ledgerfold("update")

    assert exit_code == 1 and "valid_timestamp" in output
    assert "|1.json|[valid_timestamp]|" in ledgerfold("recover")[1]
    assert ledgerfold("update") == (0, "")


@pytest.mark.parametrize(
    "command", [["tables"], ["full-refresh"], ["monitor", "daily-totals"]]
)
def test_commands_report_error_for_uninitialized_warehouse(ledgerfold, command):
    exit_code, output = ledgerfold(*command)

    assert exit_code == 1 and "hasnotbeenwrittenyet" in output


@pytest.mark.parametrize(
    "content",
    [
        "{",
        "[]",
        '{"storage": "a"}',
        '{"storage": "a", "checkpoints": "b", "typo": 1}',
        '{"storage": "a", "checkpoints": "b", "sources": {"typo": "c"}}',
        '{"storage": "a", "checkpoints": "b", "max_bytes_per_batch": "5g"}',
    ],
)
def test_invalid_settings_cause_usage_error(tmp_path, capsys, content):
    (tmp_path / "settings.json").write_text(content)

    with pytest.raises(SystemExit, match="2"):
        main(["update", "--settings", str(tmp_path / "settings.json")])
    assert "cannot use" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    extract_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")

    assert (
        main(["jobs"])
        == main(["job", "top_merchants", "--data", extract_dir, "--output", output_dir])
        == 0
    )

    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    assert (
        spark.read.parquet(output_dir).count()
        == JOBS["top_merchants"](spark, extract_dir).count()
        > 0
    )
