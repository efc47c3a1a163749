"""Skew-tolerant window operations per key (lag, lead and running aggregates).

A window partitioned by key sends all rows of a key through one task. That is the cheapest plan for
regular keys, but does not scale to a settlement account with a third of all rows. `apply_over_timelines`
therefore detects hot keys first and runs the same transformation in two ways:

* Regular keys are shuffled once, and every window and aggregation reuses that shuffle.
* Hot keys are split into time slices that are processed in parallel. Only one or two rows per
  slice go through a single task, to propagate values across slice boundaries.

In both cases the task count scales with the row count. By default, Spark sizes tasks by compressed bytes,
which expand twentyfold during a sort, and never starts more than `spark.sql.shuffle.partitions` tasks.

Both paths are exact and together cover every row. Row counts, hot keys and slice boundaries are
estimated from a sample, which affects performance but never the result.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from ledgerfold.functions.sql import identifier
from ledgerfold.operators.combine import get_max_row_per_group, union_by_name
from ledgerfold.scratch import cached

HOT_KEY_ROWS_SETTING = "spark.ledgerfold.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# A key outside the 2048 most frequent holds less than 1/2048 of the rows and is treated as a regular key.
_MAX_HOT_KEYS = 2048
_MAX_SLICES = 20_000
_SLICES_PER_TASK = 8
# Number of rows sampled from each task's worth of input to estimate sizes.
_SAMPLES_PER_TASK = 200
# A double represents every integer exactly up to this value.
_MAX_EXACT_DOUBLE_INT = 2**53

_SLICE = "_slice"
_LANE = "_lane"
_POSITION = "_position"

# For each running aggregate: the aggregate function, and the function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of a column per key, up to the current order value, or from it onward if `backward`.

    Rows tied on the current order value are all included, or all excluded if `strict`. Null values are
    ignored. Rows with a null order value sort first, and are not allowed if `strict`.
    """

    aggregate: Literal["sum", "min", "max"]
    column: str
    strict: bool = False
    backward: bool = False

    def of(self, column: str) -> Column:
        """Return the aggregate expression for a column, without a window."""
        return _AGGREGATES[self.aggregate][0](column)

    def merged(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates."""
        return _AGGREGATES[self.aggregate][1](left, right)

    def over(
        self, column: str, partition_cols: Sequence[str], position_col: str
    ) -> Column:
        """Return the running aggregate of a column, ordered by the integer column `position_col`."""
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(position_col) if self.backward else position_col
        )
        frame_end = -1 if self.strict else Window.currentRow
        return self.of(column).over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True)
class Timeline:
    """Window operations for keys whose rows fit in one task. `position` is `order` as an integer SQL expression."""

    keys: Sequence[str]
    order: str
    position: str

    def by_instant(self, rows: DataFrame) -> DataFrame:
        """Return the same rows, partitioned suitably for a window or aggregation by key and order value."""
        return rows

    def neighbours(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """Add `previous_<column>` (lag) and `next_<column>` (lead). Rows must be unique by key and order value."""
        window = Window.partitionBy(*self.keys).orderBy(self.order)
        return rows.withColumns(
            {f"previous_{name}": lag(name).over(window) for name in previous}
            | {f"next_{name}": lead(name).over(window) for name in following}
        )

    def succession(self, rows: DataFrame, ranking: Sequence[str]) -> DataFrame:
        """Deduplicate to the highest-ranked row per key and order value, and add `next_<order>`.

        `ranking` starts with the order column and lists all non-key columns. In that sort order, the row to keep
        is the last before the order value changes, so one window both deduplicates and computes the lead.
        """
        next_order_col = f"next_{self.order}"
        with_next_df = rows.withColumn(
            next_order_col,
            lead(self.order).over(Window.partitionBy(*self.keys).orderBy(*ranking)),
        )
        return with_next_df.filter(~col(next_order_col).eqNullSafe(col(self.order)))

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. Any number of rows may share an order value."""
        return (
            rows.withColumn(_POSITION, F.expr(self.position))
            .withColumns(
                {
                    name: agg.over(agg.column, self.keys, _POSITION)
                    for name, agg in aggregates.items()
                }
            )
            .drop(_POSITION)
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """Window operations for hot keys, range-partitioned into slices at the ascending positions in `cuts`.

    An order value with too many rows for one task gets its own `crowded` (skewed) slice, as do null order
    values. All rows of such a slice have the same running aggregates, so they are salted across `lanes` buckets.
    `tasks` is the estimated number of tasks needed for the rows of all hot keys.
    """

    cuts: Sequence[float]
    crowded: Sequence[int]
    lanes: int
    tasks: float

    def by_instant(self, rows: DataFrame) -> DataFrame:
        return _repartition_for_tasks(rows, [*self.keys, self.order], self.tasks)

    def neighbours(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        sliced_df = _repartition_for_tasks(
            self._sliced(rows), [*self.keys, _SLICE], self.tasks
        )
        within_slice_df = Timeline(
            [*self.keys, _SLICE], self.order, self.position
        ).neighbours(
            sliced_df, previous=[*previous, _SLICE], following=[*following, _SLICE]
        )
        is_first = isnull(f"previous_{_SLICE}")
        is_last = isnull(f"next_{_SLICE}")
        # The first and last rows of all slices share one window partition per key; interior rows stay with their slice.
        tagged_df = within_slice_df.withColumn(
            _LANE, when(~(is_first | is_last), col(_SLICE))
        )
        repartitioned_df = _repartition_for_tasks(
            tagged_df, [*self.keys, _LANE], self.tasks
        )
        boundary_window = Window.partitionBy(*self.keys, _LANE).orderBy(self.order)
        boundary_exprs = {
            f"previous_{name}": when(is_first, lag(name).over(boundary_window))
            for name in previous
        }
        boundary_exprs |= {
            f"next_{name}": when(is_last, lead(name).over(boundary_window))
            for name in following
        }
        result_df = repartitioned_df.withColumns(
            {name: expr.otherwise(col(name)) for name, expr in boundary_exprs.items()}
        )
        return result_df.drop(_SLICE, _LANE, f"previous_{_SLICE}", f"next_{_SLICE}")

    def succession(self, rows: DataFrame, ranking: Sequence[str]) -> DataFrame:
        return self.neighbours(
            get_max_row_per_group(rows, [*self.keys, self.order], ranking),
            following=[self.order],
        )

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        sliced_df, output_schema = (
            self._sliced(rows),
            super().running(rows, **aggregates).schema,
        )
        salted_df = sliced_df.withColumns(
            {
                _LANE: pmod(spark_partition_id(), self._lane_count),
                _POSITION: F.expr(self.position),
            }
        )
        partition_cols = [*self.keys, _SLICE, _LANE]
        result_cols = []
        for name, agg in aggregates.items():
            carry_over = F.max(f"_carried_{name}").over(
                Window.partitionBy(*partition_cols)
            )
            within_slice = when(
                ~self._is_crowded, agg.over(agg.column, partition_cols, _POSITION)
            )
            result_cols.append(
                agg.merged(carry_over, within_slice)
                .cast(output_schema[name].dataType)
                .alias(name)
            )
        return (
            _repartition_for_tasks(
                union_by_name([salted_df, self._carriers(sliced_df, aggregates)]),
                partition_cols,
                self.tasks,
            )
            .select(*map(identifier, rows.columns), *result_cols, "_is_carrier")
            .filter("_is_carrier IS NULL")
            .drop("_is_carrier")
        )

    def _carriers(
        self, sliced_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per key, slice and salt, with the partial aggregates from outside that partition's window."""
        slice_aggs_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            *(agg.of(agg.column).alias(name) for name, agg in aggregates.items())
        )
        carry_over_cols = [
            when(self._is_crowded, agg.over(name, self.keys, _SLICE))
            .otherwise(replace(agg, strict=True).over(name, self.keys, _SLICE))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        carry_over_df = slice_aggs_df.select(
            *self.keys, _SLICE, lit(True).alias("_is_carrier"), *carry_over_cols
        )
        return carry_over_df.withColumn(
            _LANE, explode(sequence(lit(0), self._lane_count - 1))
        )

    @property
    def _is_crowded(self) -> Column:
        return F.expr(f"{_SLICE} IN ({', '.join(map(str, [-1, *self.crowded]))})")

    @property
    def _lane_count(self) -> Column:
        return when(self._is_crowded, self.lanes).otherwise(1)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the number of each row's slice, which is -1 without an instant."""
        positioned_df = rows.withColumn("_place", F.expr(f"double({self.position})"))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_place",
            outputCol="_bucket",
        )
        bucketed_df = bucketizer.transform(positioned_df).withColumn(
            _SLICE, F.expr("coalesce(int(_bucket), -1)")
        )
        return bucketed_df.drop("_place", "_bucket")


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply a transformation that treats keys independently and uses the given `Timeline` for its window operations.

    Hot key detection runs eagerly and the input is read several times, so pass a scan rather than the
    result of expensive joins. `order_col` is a timestamp, date or integer column. The session setting
    `spark.ledgerfold.hotKeyRows` is the target row count per task, and a key with more rows is hot.
    """
    timeline = Timeline(
        keys, order_col, _position_sql(order_col, rows.schema[order_col].dataType)
    )
    rows_per_task = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    sample_fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    positions_df = rows.selectExpr(
        f"{key_hash} AS key", f"double({timeline.position}) AS position"
    )
    with cached(positions_df.sample(fraction=sample_fraction, seed=0)) as sample_df:
        key_sizes_df = sample_df.rollup("key").agg(
            (F.count("*") / (sample_fraction * rows_per_task)).alias("tasks")
        )
        tasks_by_hot_key = dict(
            key_sizes_df.filter("tasks > 1")
            .orderBy(desc("tasks"))
            .take(_MAX_HOT_KEYS + 1)
        )
        # Hashes are never null, so the null key is the rollup's grand total.
        total_tasks = tasks_by_hot_key.pop(None, 1)
        if not tasks_by_hot_key:
            return transform(_repartition_for_tasks(rows, keys, total_tasks), timeline)
        in_hot_keys = f"IN ({', '.join(map(str, tasks_by_hot_key))})"
        sliced_timeline = _slice_by_quantiles(
            timeline,
            sample_df.filter(f"key {in_hot_keys}"),
            sum(tasks_by_hot_key.values()),
        )

    regular_df = rows.filter(f"{key_hash} NOT {in_hot_keys}")
    hot_df = rows.filter(f"{key_hash} {in_hot_keys}")
    return transform(
        _repartition_for_tasks(regular_df, keys, total_tasks - sliced_timeline.tasks),
        timeline,
    ).unionByName(transform(hot_df, sliced_timeline))


def _repartition_for_tasks(
    rows: DataFrame, partition_cols: Sequence[str], num_tasks: float
) -> DataFrame:
    """Repartition into at least `num_tasks` partitions. If the rows fit in one task, let Spark choose the count."""
    if num_tasks <= 1:
        return rows.repartition(*partition_cols)
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(math.ceil(num_tasks), min_partitions), *partition_cols)


def _position_sql(order_col: str, data_type: DataType) -> str:
    column = identifier(order_col)
    match data_type:
        case TimestampType():
            return f"unix_micros({column})"
        case TimestampNTZType():
            return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column})"
        case DateType():
            return f"unix_date({column})"
        case IntegralType():
            return f"bigint({column})"
    raise TypeError(
        f"{order_col} must be a timestamp, date or integer, not {data_type.simpleString()}"
    )


def _slice_by_quantiles(
    timeline: Timeline, sample_df: DataFrame, num_tasks: float
) -> SlicedTimeline:
    """Split at quantiles of the sampled positions, so slices are similar in size even if rows are skewed in time."""
    num_slices = min(math.ceil(_SLICES_PER_TASK * num_tasks), _MAX_SLICES)
    quantile_counts = Counter(
        sample_df.approxQuantile(
            "position",
            [i / num_slices for i in range(1, num_slices)],
            0.25 / num_slices,
        )
    )
    skewed_positions = [
        pos
        for pos, count in quantile_counts.items()
        if count >= _SLICES_PER_TASK and abs(pos) < _MAX_EXACT_DOUBLE_INT
    ]
    boundaries = sorted({*quantile_counts, *(pos + 1 for pos in skewed_positions)}) or [
        0.0
    ]
    return SlicedTimeline(
        timeline.keys,
        timeline.order,
        timeline.position,
        boundaries,
        crowded=[bisect_right(boundaries, pos) for pos in skewed_positions],
        lanes=math.ceil(num_slices / 2),
        tasks=num_tasks,
    )
