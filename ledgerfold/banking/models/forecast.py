"""Forecast daily transaction counts. The model is cheap to refit on every call, so it is not persisted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from ledgerfold.banking.feeds import KNOWN_TRANSACTION_TYPES
from ledgerfold.functions import utc
from ledgerfold.operators.combine import create_literal_df, union_by_name
from ledgerfold.scratch import materialize


def forecast_daily_volumes(
    ledger: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast daily transaction counts per type from `start_date`, alongside the actual counts.

    The model is a linear trend with multiplicative day-of-week seasonality. It is fitted on every day from a type's
    first transaction up to `start_date`, with weights that halve every `half_life_days` into the past. The input is
    pre-aggregated to daily counts, so each window partition holds one row per calendar day.
    """
    counts = materialize(
        ledger.select(
            "transaction_type",
            datediff(utc.day("transaction_date"), lit(start_date)).alias("step"),
        )
        .filter(
            f"transaction_type IN {KNOWN_TRANSACTION_TYPES} AND step < {horizon_days}"
        )
        .groupBy("transaction_type", "step")
        .agg(count("*").alias("rows")),
        "daily-counts",
    )
    transaction_types = create_literal_df(
        ledger.sparkSession, zip(KNOWN_TRANSACTION_TYPES), "transaction_type string"
    )
    date_spine = (
        union_by_name([transaction_types, counts])
        .groupBy("transaction_type")
        .agg(F.expr("least(min(step), 0) AS first_step"))
        .selectExpr(
            "transaction_type",
            f"explode(sequence(first_step, {horizon_days - 1})) AS step",
            "0 AS rows",
        )
    )
    daily_counts = (
        union_by_name([counts, date_spine])
        .groupBy("transaction_type", "step")
        .agg(F.sum("rows").alias("actual_count"))
    )

    def weighted_mean(expr: str, *partition_by: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(['transaction_type', *partition_by])})"
        return f"try_divide(sum(weight * {expr}) {window}, sum(nvl2({expr}, weight, NULL)) {window})"

    history_days = "count(level) OVER (PARTITION BY transaction_type)"
    slope = f"try_divide({weighted_mean('(level - mean_level) * offset')}, {weighted_mean('nvl2(level, offset * offset, NULL)')})"
    fitted = (
        daily_counts.selectExpr(
            "*",
            "if(step < 0, actual_count, NULL) AS seen",
            f"pow(2, step / {half_life_days}) AS weight",
        )
        .selectExpr(
            "*",
            f"coalesce(try_divide({weighted_mean('seen', 'pmod(step, 7)')}, {weighted_mean('seen')}), 1) AS weekday_factor",
        )
        .selectExpr("*", "try_divide(seen, weekday_factor) AS level")
        .selectExpr(
            "*",
            f"{weighted_mean('level')} AS mean_level",
            f"step - {weighted_mean('nvl2(level, step, NULL)')} AS offset",
        )
        # Use a zero slope when the history is shorter than the horizon, since the trend estimate would be unreliable.
        .selectExpr(
            "*",
            f"coalesce(if({history_days} >= {horizon_days}, {slope}, NULL), 0) AS slope",
        )
    )
    return fitted.filter("step >= 0").selectExpr(
        "transaction_type",
        f"date_add(DATE '{start_date}', step) AS forecast_day",
        "actual_count",
        "greatest(0D, (mean_level + slope * offset) * weekday_factor) AS forecast_count",
    )
