"""Test that each built-in job with an exact result matches the columns and rows of its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerfold.operators.quality import RuleViolationError
from ledgerfold.operators.timeline import HOT_KEY_ROWS_SETTING
from ledgerfold.plans import sql
from ledgerfold.plans.registry import JOBS
from tests import awkward
from tests.support import assert_same_table, session_settings, run_reference_query

# Simulate a large cluster: treat some keys as hot and disable automatic broadcast joins.
LARGE_SCALE_CONFIG = {
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DAILY_MERGE_JOB = "cdc_many_small_batches"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def extract(request, spark):
    if request.param == "sample":
        yield str(request.getfixturevalue("data_root") / "sf0.01")
    else:
        with session_settings(spark, LARGE_SCALE_CONFIG):
            yield request.getfixturevalue("awkward_extract")


@pytest.fixture(scope="module")
def results(request, spark, extract, awkward_extract):
    """Yield a future per selected job, keyed by name. Jobs run concurrently because each leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_matches_its_statement"
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    if extract != awkward_extract:
        job_names.pop(DAILY_MERGE_JOB, None)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: job(spark, extract).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_its_statement(name, extract, results):
    if name not in results:
        pytest.skip(
            "The sample's 213 load days take minutes; the awkward extract has a few dozen"
        )
    assert_same_table(results[name].result(), run_reference_query(extract, name))


@pytest.fixture(scope="module")
def rule_breaking_extract(tmp_path_factory):
    return awkward.write_extract(
        tmp_path_factory.mktemp("rule_breaking"),
        seed=2,
        size=50,
        breaks_fail_rules=True,
    )


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        ("customer_bronze_clean", "valid_timestamp"),
        ("customer_silver", "adult_customers"),
        ("banking_cdc_flow", "valid_timestamp"),
    ],
)
def test_jobs_enforcing_fail_rules_raise_with_violated_rule_name(
    spark, rule_breaking_extract, name, rule
):
    with pytest.raises(RuleViolationError, match=rule):
        JOBS[name](spark, rule_breaking_extract)


@pytest.mark.parametrize(
    "name", ["active_customers", "quality_warn", "cdc_bootstrap_customers"]
)
def test_non_enforcing_jobs_succeed_despite_fail_rule_violations(
    spark, rule_breaking_extract, name
):
    assert_same_table(
        JOBS[name](spark, rule_breaking_extract).toArrow(),
        run_reference_query(rule_breaking_extract, name),
    )
