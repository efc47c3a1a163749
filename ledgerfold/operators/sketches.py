"""Approximate heavy hitters and quantiles for large datasets, using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
)

from ledgerfold.functions.sql import identifier

# Sketches are first merged into this many buckets, so no single task merges a sketch from every input partition.
_MERGE_BUCKETS = 256

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.07% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def _aggregate_sketches(
    df: DataFrame, group_cols: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Compute each group's `_sketch` and exact `group_rows`. `build` aggregates rows, and `merge` combines `_sketch`."""
    partial_sketches = (
        df.withColumn("_lane", pmod(spark_partition_id(), lit(_MERGE_BUCKETS)))
        .groupBy(*group_cols, "_lane")
        .agg(build.alias("_sketch"), count("*").alias("group_rows"))
    )
    return partial_sketches.groupBy(*group_cols).agg(
        merge.alias("_sketch"), F.sum("group_rows").alias("group_rows")
    )


def heavy_hitters(
    df: DataFrame, item_col: str, group_cols: Sequence[str], share: float
) -> DataFrame:
    """Find the items that account for at least `share` of each group's rows, ignoring nulls.

    Returns the item, its `count_estimate` and the exact `group_rows`. Items with a frequency of at least `share`
    are always included, items below `share / 2` never are, and estimates are off by at most `share / 4` of the
    group's rows. Only frequent-items sketches are shuffled, regardless of item cardinality.
    """
    # A sketch that tracks m items has an error of less than 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / (share / 4))
    top_k = math.ceil(2 / share)
    sketches_df = _aggregate_sketches(
        df.filter(isnotnull(item_col)).select(*group_cols, item_col),
        group_cols,
        build=expr(
            f"approx_top_k_accumulate({identifier(item_col)}, {max_items_tracked})"
        ),
        merge=expr(f"approx_top_k_combine(_sketch, {max_items_tracked})"),
    )
    estimates = expr(f"inline(approx_top_k_estimate(_sketch, {top_k}))").alias(
        item_col, "count_estimate"
    )
    return sketches_df.select(*group_cols, estimates, "group_rows").filter(
        f"count_estimate >= {0.75 * share} * group_rows"
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Estimate per-group quantiles of an integer column at the given `probabilities` (0 to 1).

    Returns the `quantiles` array and the exact `group_rows`. Each quantile is a value that occurs in the group.
    Nulls are ignored.
    """
    sketches_df = _aggregate_sketches(
        df.filter(isnotnull(value_col)).select(*group_cols, value_col),
        group_cols,
        build=kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE),
        merge=kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_SIZE),
    )
    estimates = kll_sketch_get_quantile_bigint("_sketch", lit(list(probabilities)))
    return sketches_df.select(*group_cols, estimates.alias("quantiles"), "group_rows")
