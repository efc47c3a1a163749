"""Approximate aggregates from bounded-size sketches, for cases where exact results would shuffle the whole ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, trunc

from ledgerfold.functions import utc
from ledgerfold.operators.sketches import heavy_hitters, estimate_quantiles

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_customer_sketches(analytics: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of customer IDs for each UTC day."""
    return (
        analytics.filter("transaction_date IS NOT NULL")
        .groupBy(utc.day("transaction_date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct transacting customers per day, per month and overall, using only the daily sketches."""
    return (
        sketches.withColumn("month", trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_union_agg(customers) AS customers"),
        )
        .selectExpr(
            "CASE WHEN day IS NOT NULL THEN 'DAY' WHEN month IS NOT NULL THEN 'MONTH' ELSE 'ALL' END AS grain",
            "coalesce(day, month) AS period_start",
            "row_count",
            # Union the sketch with itself so that the estimate does not depend on input order.
            "hll_sketch_estimate(hll_union(customers, customers)) AS customers_estimate",
        )
    )


def compute_amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts by month and transaction type. Values are not interpolated."""
    group_keys = ["month_start", "transaction_type"]
    cents = expr("bigint(amount * 100)")
    amounts = ledger.withColumns(
        {"month_start": utc.month("transaction_date"), "cents": cents}
    )
    percentile_exprs = (
        f"cast(quantiles[{index}] * 0.01 AS decimal(15, 2)) AS {name}"
        for index, name in enumerate(_PERCENTILES)
    )
    estimates = estimate_quantiles(
        amounts, "cents", group_keys, list(_PERCENTILES.values())
    )
    return estimates.selectExpr(
        *group_keys, "group_rows AS row_count", *percentile_exprs
    )


def find_heavy_hitters(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts and merchants that appear in at least `min_share` of the ledger rows where that field is set."""
    items = ledger.selectExpr(
        "stack(2, 'account', string(account_id), 'merchant', nullif(upper(merchant), '')) AS (kind, item)"
    )
    return heavy_hitters(items, "item", ["kind"], min_share).withColumnRenamed(
        "group_rows", "kind_rows"
    )
