"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from ledgerfold.banking.feeds import ACCOUNTS, CUSTOMERS
from ledgerfold.operators import cdc
from ledgerfold.plans.extract import Extract
from ledgerfold.plans.registry import JOBS
from tests.support import session_settings


@pytest.fixture
def extract(spark, data_root):
    """Yield an extract in a session with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield Extract(spark, str(data_root / "sf0.001"))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("account_running_flow", 1),
        ("account_status_history", 1),
        ("average_monthly_balances", 1),
        ("cdc_deletes", 1),
        ("cdc_out_of_order", 1),
        ("customer_field_changes", 1),
        ("customers_as_of", 1),
        ("month_end_balances", 2),
        ("dormant_accounts", 2),
        ("top_merchants", 3),
        ("reconcile_ledger", 3),
    ],
)
def test_jobs_have_expected_shuffle_count_and_avoid_expensive_operators(
    spark, extract, name, shuffles
):
    plan = get_executed_plan(JOBS[name](spark, extract.folder))

    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_scd1_state_uses_partial_aggregation_before_single_shuffle(extract):
    plan = get_executed_plan(
        cdc.build_scd1_state(extract.books().account_changes, ACCOUNTS.spec)
    )

    _, pre_shuffle_plan = plan.split("Exchange ")
    assert "partial_max" in pre_shuffle_plan


def test_scd2_history_uses_single_shuffle_and_sort(extract):
    plan = get_executed_plan(
        cdc.build_scd2_history(extract.books().customer_changes, CUSTOMERS.spec)
    )

    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_reports_push_down_predicates_and_prune_unused_text_columns(extract):
    plan = get_executed_plan(extract.books().customer_behavior())

    assert "EqualTo(op_type,I)" in plan and "GreaterThanOrEqual(balance,0.00)" in plan
    assert not re.search("description|merchant|address|_rescued_data|Broadcast", plan)
