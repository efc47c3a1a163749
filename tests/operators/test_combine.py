"""Tests for the union, join and snapshot diff operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.operators.combine import (
    diff_snapshots,
    join_null_safe,
    union_with_labels,
    join_dimension,
)
from tests.support import to_multiset, get_final_plan, make_df, session_settings


@pytest.fixture
def facts(spark):
    return make_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, fact string"
    )


@pytest.fixture
def dimension(spark):
    return make_df(
        spark, [(1, "one"), (3, "three"), (None, "none")], "key int, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(facts, dimension, how):
    assert to_multiset(join_dimension(facts, dimension, "key", how)) == to_multiset(
        facts.join(dimension, "key", how)
    )


def test_join_dimension_allows_skew_join_between_aggregations_on_join_key(spark):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    dimension = (
        spark.range(60_000)
        .groupBy(expr("id div 2 AS key"))
        .agg(F.max("id").alias("latest"))
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    with session_settings(spark, settings):
        plans = [
            get_final_plan(
                joined_df.groupBy("key").agg(F.max("noise"), F.max("latest"))
            )
            for joined_df in (
                join_dimension(facts, dimension, "key"),
                facts.join(dimension, "key"),
            )
        ]

    assert ["skew=true" in plan for plan in plans] == [True, False]


def test_null_safe_full_join_keeps_single_key_column(facts, dimension):
    assert to_multiset(
        join_null_safe(facts, dimension, ["key"], "full")
    ) == to_multiset(
        [
            (1, "a", "one"),
            (1, "a", "one"),
            (2, "b", None),
            (3, None, "three"),
            (None, "c", "none"),
        ]
    )


def test_union_with_labels_matches_columns_by_name(facts, dimension):
    union_df = union_with_labels(
        "part", {"facts": facts.filter("key = 2"), "names": dimension.filter("key = 3")}
    )

    assert to_multiset(union_df) == to_multiset(
        [("facts", 2, "b", None), ("names", 3, None, "three")]
    )


def test_diff_snapshots_lists_changed_columns(spark):
    old_df = make_df(
        spark,
        [(1, None, "x"), (2, 1, "x"), (3, None, None), (None, 1, None)],
        "key int, a int, b string",
    )
    new_df = make_df(
        spark,
        [(1, None, "x"), (2, None, "y"), (4, 1, "x"), (None, 1, "")],
        "key int, a int, b string",
    )

    diff_df = diff_snapshots(old_df, new_df, ["key"], ["a", "b"]).select(
        "key", "difference", "differing_columns"
    )

    assert to_multiset(diff_df) == to_multiset(
        [
            (2, "CHANGED", ["a", "b"]),
            (3, "REMOVED", []),
            (4, "ADDED", []),
            (None, "CHANGED", ["b"]),
        ]
    )
