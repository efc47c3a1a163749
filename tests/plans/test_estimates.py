"""Test that approximate jobs stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgerfold.banking.estimates import (
    estimate_active_customers,
    build_daily_customer_sketches,
)
from ledgerfold.operators.sketches import heavy_hitters
from ledgerfold.plans import analyses
from tests.support import to_multiset, to_dicts, run_reference_query


@pytest.fixture(params=["sample", "awkward"])
def extract(request, data_root, awkward_extract) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_extract


def truncate_to_month(timestamp):
    return timestamp and timestamp.date().replace(day=1)


def test_distinct_customer_estimates_are_within_five_percent(spark, extract):
    customers_by_period = defaultdict(list)
    for row in (
        run_reference_query(extract, "transaction_analytics")
        .select(["transaction_date", "customer_id"])
        .to_pylist()
    ):
        if timestamp := row["transaction_date"]:
            for period in (
                ("DAY", timestamp.date()),
                ("MONTH", truncate_to_month(timestamp)),
                ("ALL", None),
            ):
                customers_by_period[period].append(row["customer_id"])

    estimates = to_dicts(analyses.approx_active_customers(spark, extract))

    assert Counter((row["grain"], row["period_start"]) for row in estimates) == Counter(
        customers_by_period.keys()
    )
    for row in estimates:
        customer_ids = customers_by_period[row["grain"], row["period_start"]]
        assert row["row_count"] == len(customer_ids)
        assert row["customers_estimate"] == pytest.approx(
            len(set(customer_ids)), rel=0.05
        )


def test_estimates_are_unaffected_by_duplicates_or_row_order(spark):
    df = spark.range(40_000).selectExpr(
        "id AS customer_id", "timestamp_seconds(id % 9 * 864000) AS transaction_date"
    )
    input_dfs = [
        df.coalesce(1),
        df.union(df).repartition(1).sortWithinPartitions(-df.customer_id),
        df,
    ]

    baseline, *others = (
        to_multiset(
            estimate_active_customers(build_daily_customer_sketches(input_df)).drop(
                "row_count"
            )
        )
        for input_df in input_dfs
    )

    assert others == [baseline, baseline]


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, extract):
    amounts_by_group = defaultdict(list)
    for row in (
        run_reference_query(extract, "ledger")
        .select(["transaction_date", "transaction_type", "amount"])
        .to_pylist()
    ):
        amounts_by_group[
            truncate_to_month(row["transaction_date"]), row["transaction_type"]
        ].append(row["amount"])

    estimates = to_dicts(analyses.approx_amount_percentiles(spark, extract))

    assert Counter(
        (row["month_start"], row["transaction_type"]) for row in estimates
    ) == Counter(amounts_by_group.keys())
    for row in estimates:
        amounts = sorted(amounts_by_group[row["month_start"], row["transaction_type"]])
        tolerance = 0.002 * len(amounts) + 1
        assert row["row_count"] == len(amounts)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, extract
):
    ledger = run_reference_query(extract, "ledger")
    merchants = (
        (name or "").strip(" ").upper() for name in ledger["merchant"].to_pylist()
    )
    exact_counts = {
        "account": Counter(map(str, ledger["account_id"].drop_null().to_pylist())),
        "merchant": Counter(filter(None, merchants)),
    }

    estimates = to_dicts(analyses.approx_heavy_hitters(spark, extract))

    for kind, counts in exact_counts.items():
        rows, total = [row for row in estimates if row["kind"] == kind], counts.total()
        assert {item for item, count in counts.items() if count >= 0.002 * total} <= {
            row["item"] for row in rows
        }
        for row in rows:
            assert row["kind_rows"] == total
            assert (
                counts[row["item"]]
                >= 0.001 * total
                >= abs(row["count_estimate"] - counts[row["item"]])
            )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    df = spark.range(500_000).selectExpr("'all' AS kind", f"{item_expr} AS item")

    estimates = {
        row["item"]: row["count_estimate"]
        for row in to_dicts(heavy_hitters(df, "item", ["kind"], share=0.002))
    }

    assert estimates == pytest.approx(
        {-1: 1000, -3: df.filter("item = -3").count()}, abs=250
    )
