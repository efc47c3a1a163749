"""Test that per-key window operations return the same rows with and without hot key splitting."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from ledgerfold.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    RunningAggregate,
    apply_over_timelines,
)
from tests.support import to_multiset, make_df, session_settings

SCHEMA = "key int, at bigint, value int"


def random_rows(timestamps) -> list[tuple]:
    choice = random.Random(0).choice
    return [
        (
            choice([None, 1, 1, 1, 2, choice(range(3, 99))]),
            choice(timestamps),
            choice([None, -3, 1, 8]),
        )
        for _ in range(300)
    ]


def aggregate_by_brute_force(rows, row, spec: RunningAggregate):
    def sort_key(timestamp):
        return (float("-inf") if timestamp is None else timestamp) * (
            -1 if spec.backward else 1
        )

    frame_end = sort_key(row[1])
    values = [
        value
        for key, timestamp, value in rows
        if key == row[0]
        and value is not None
        and (
            sort_key(timestamp) < frame_end
            if spec.strict
            else sort_key(timestamp) <= frame_end
        )
    ]
    return (
        {"sum": sum, "min": min, "max": max}[spec.aggregate](values) if values else None
    )


@pytest.mark.parametrize(
    ("instants", "strict"),
    [
        pytest.param(
            [None, *range(60), *[7] * 30], False, id="a crowded instant and none"
        ),
        pytest.param(
            [*range(60), *[7] * 30, *[8] * 30], True, id="adjacent crowded instants"
        ),
        pytest.param(
            [2**62 + offset for offset in (0, 1, 2, 5000)],
            True,
            id="beyond the precision of a double",
        ),
    ],
)
def test_running_aggregates_match_brute_force(spark, either_timeline, instants, strict):
    rows = random_rows(instants)
    aggregates = {
        "so_far": RunningAggregate("sum", "value", strict),
        "highest": RunningAggregate("max", "value", strict),
        "to_come": RunningAggregate("sum", "value", strict, backward=True),
        "lowest_to_come": RunningAggregate("min", "value", strict, backward=True),
    }

    result_df = apply_over_timelines(
        make_df(spark, rows, SCHEMA),
        ["key"],
        "at",
        lambda df, timeline: timeline.running(df, **aggregates),
    )

    assert to_multiset(result_df) == to_multiset(
        (
            *row,
            *(
                aggregate_by_brute_force(rows, row, spec)
                for spec in aggregates.values()
            ),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "order",
    [
        "at",
        "date_from_unix_date(int(at))",
        "timestamp_micros(at)",
        "timestamp_seconds(at)::timestamp_ntz",
    ],
)
def test_lag_and_lead_cross_slice_boundaries(spark, either_timeline, order):
    values = [None if timestamp % 3 else timestamp for timestamp in range(40)]
    input_df = make_df(
        spark, [(1, timestamp, value) for timestamp, value in enumerate(values)], SCHEMA
    ).withColumn("when", expr(order))

    result_df = apply_over_timelines(
        input_df,
        ["key"],
        "when",
        lambda df, timeline: timeline.neighbours(df, ["value"], ["value"]),
    )

    assert to_multiset(
        result_df.select("at", "previous_value", "next_value")
    ) == to_multiset(zip(range(40), [None, *values], [*values[1:], None]))


@pytest.mark.parametrize(
    "at",
    ["id", "7L", "bigint(NULL)"],
    ids=["over time", "at one instant", "without an instant"],
)
def test_hot_key_is_distributed_across_partitions(spark, at):
    ids_df = spark.range(0, 30_000, numPartitions=16)
    input_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{at} AS at", "1 AS one"
    )
    settings = {
        HOT_KEY_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_settings(spark, settings):
        running_counts_df = apply_over_timelines(
            input_df,
            ["key"],
            "at",
            lambda df, timeline: timeline.running(df, n=RunningAggregate("sum", "one")),
        )
        partition_stats = (
            running_counts_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("n").alias("n"))
            .collect()
        )

    assert sum(partition.rows for partition in partition_stats) == 30_000
    assert max(partition.n for partition in partition_stats) == 10_000
    assert max(partition.rows for partition in partition_stats) < 3_000


@pytest.mark.parametrize("size", [20_000, 80_000])
@pytest.mark.parametrize(
    "key", ["id div 4", "id div 100000"], ids=["ordinary keys", "a hot key"]
)
@pytest.mark.parametrize(
    "job",
    [
        pytest.param(
            lambda df, timeline: timeline.running(df, n=RunningAggregate("sum", "one")),
            id="running",
        ),
        pytest.param(
            lambda df, timeline: timeline.neighbours(df, ["one"]), id="neighbours"
        ),
    ],
)
def test_partition_size_stays_bounded_as_input_grows(spark, job, key, size):
    input_df = spark.range(size).selectExpr(f"{key} AS key", "id AS at", "1 AS one")

    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "2000"}):
        result_table = (
            apply_over_timelines(input_df, ["key"], "at", job)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )

    assert result_table.num_rows == size
    assert max(to_multiset(result_table.select(["task"])).values()) < 6_000
