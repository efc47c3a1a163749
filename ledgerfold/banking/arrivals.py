"""Ingestion checks for the CDC feeds: per-file load statistics and detection of missing changes."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from ledgerfold.banking.feeds import Feed
from ledgerfold.operators.combine import (
    union_with_labels,
    create_literal_df,
    union_by_name,
)
from ledgerfold.operators.timeline import (
    RunningAggregate,
    Timeline,
    apply_over_timelines,
)
from ledgerfold.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)


def summarize_file_loads(
    raw: DataFrame, late_threshold: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return each loaded file's row counts by operation, event time range, and number of late-arriving rows."""
    delay_expr = "unix_micros(_load_timestamp) - unix_micros(op_ts)"
    return raw.groupBy(col("_file_name").alias("file_name")).agg(
        expr("min(_load_timestamp) AS loaded_at"),
        expr("count(*) AS row_count"),
        expr("count_if(op_type = 'I') AS inserts"),
        expr("count_if(op_type = 'U') AS updates"),
        expr("count_if(op_type = 'D') AS deletes"),
        expr("count_if((op_type IN ('I', 'U', 'D')) IS NOT TRUE) AS other_ops"),
        expr("min(op_ts) AS first_op_ts"),
        expr("max(op_ts) AS last_op_ts"),
        expr(f"count_if({delay_expr} > {late_threshold // _MICROSECOND}) AS late_rows"),
    )


def find_feed_gaps(
    feeds: Mapping[str, DataFrame], gap_threshold: timedelta, as_of: datetime
) -> DataFrame:
    """Find gaps longer than `gap_threshold` in which a `feed` had no changes or heartbeats, e.g. a reader outage.

    An `ongoing` gap ends at `as_of`, and has a null start if the feed has never produced an event.
    Event time is `op_ts`, falling back to `source_ts` for rows such as heartbeats. Events after `as_of` are
    ignored. A gap cannot fit inside a time bucket of size `gap_threshold`, so only each bucket's first and
    last timestamps matter. The window partitions therefore scale with the time range, not the row count.
    """
    threshold_micros = gap_threshold // _MICROSECOND
    now = lit(as_of)
    events = union_with_labels(
        "feed",
        {
            name: raw.selectExpr("nvl(op_ts, source_ts) AS heard_at")
            for name, raw in feeds.items()
        },
    )
    buckets = (
        events.filter(col("heard_at") <= now)
        .groupBy(
            "feed",
            expr(
                f"unix_micros(heard_at) - pmod(unix_micros(heard_at), {threshold_micros}) AS period"
            ),
        )
        .agg(
            F.min("heard_at").alias("silent_to"), F.max("heard_at").alias("last_heard")
        )
    )
    sentinels = create_literal_df(
        events.sparkSession, zip(feeds), "feed string"
    ).withColumn("silent_to", now)
    duration_expr = "unix_micros(silent_to) - unix_micros(silent_from)"
    feed_window = Window.partitionBy("feed").orderBy("silent_to", "ongoing")
    return (
        union_by_name([buckets, sentinels])
        .withColumn("ongoing", isnull("last_heard"))
        .withColumn("silent_from", lag("last_heard").over(feed_window))
        .filter(f"coalesce({duration_expr} > {threshold_micros}, ongoing)")
        .selectExpr(
            "feed",
            "silent_from",
            "silent_to",
            f"({duration_expr}) div 1000000 AS silent_seconds",
            "ongoing",
        )
    )


def find_lifecycle_violations(feed: Feed, raw: DataFrame) -> DataFrame:
    """Find changes that conflict with the record's previous state, indicating that an earlier change is missing.

    An insert of an existing record is reported as LOST_DELETE, and an update or delete of a nonexistent record as
    LOST_INSERT. If the feed contains the missing change but with a malformed operation or a null `op_ts`, the
    finding is UNUSABLE_DELETE or UNUSABLE_INSERT instead. No quality rules are applied, so findings reflect
    problems in the source rather than rows dropped during cleaning.

    Changes are ordered by `op_ts`, then `source_ts`. Ties are grouped into one transition and assumed to be in a
    valid order. A transition with both an insert and a delete leaves the record's state ambiguous, so neither it
    nor the next transition is reported.
    """
    key = feed.key
    usable_condition = "(op_type IN ('I', 'U', 'D') AND op_ts IS NOT NULL)"
    keyed_changes = raw.filter(isnotnull(key)).select(
        key, "op_ts", "source_ts", "op_type"
    )

    def detect_violations(df: DataFrame, timeline: Timeline) -> DataFrame:
        op_ts_window = Window.partitionBy(key, "op_ts")
        transitions = (
            timeline.by_instant(df.distinct())
            .withColumn(
                "source_ts",
                when(
                    every(isnotnull("source_ts")).over(op_ts_window), col("source_ts")
                ),
            )
            .groupBy(key, "op_ts", "source_ts")
            .agg(
                expr("any(op_type = 'I') AS inserts"),
                expr("any(op_type = 'D') AS deletes"),
            )
            .withColumn(
                "after",
                expr(
                    "struct(op_ts, source_ts, if(inserts AND deletes, NULL, !deletes) AS live)"
                ),
            )
        )
        with_earlier_state = timeline.running(
            transitions, earlier=RunningAggregate("max", "after", strict=True)
        )
        previous_state = coalesce(
            lag("after").over(op_ts_window.orderBy("source_ts")), "earlier"
        )
        return (
            timeline.by_instant(with_earlier_state)
            .withColumn("before", previous_state)
            .filter(
                "NOT (inserts AND deletes) AND inserts = if(before IS NULL, false, before.live)"
            )
            .selectExpr(
                key,
                "op_ts",
                "before.op_ts AS previous_op_ts",
                "if(inserts, 'D', 'I') AS missing",
            )
        )

    def classify_violations(df: DataFrame, timeline: Timeline) -> DataFrame:
        annotated = timeline.running(
            df,
            last=RunningAggregate("max", "unusable_at"),
            untimed=RunningAggregate("max", "is_untimed"),
        )
        fills_gap = "untimed OR last >= coalesce(previous_op_ts, last)"
        finding_expr = f"concat(if({fills_gap}, 'UNUSABLE_', 'LOST_'), if(missing = 'I', 'INSERT', 'DELETE'))"
        return annotated.filter("is_untimed IS NULL").selectExpr(
            f"{key} AS record_id",
            "op_ts",
            "previous_op_ts",
            f"{finding_expr} AS finding",
        )

    violations = apply_over_timelines(
        keyed_changes.filter(usable_condition), [key], "op_ts", detect_violations
    )
    unusable_changes = keyed_changes.filter(
        f"{usable_condition} IS NOT TRUE"
    ).selectExpr(
        key,
        "op_ts",
        "upper(trim(op_type)) AS missing",
        "op_ts AS unusable_at",
        "op_ts IS NULL AS is_untimed",
    )
    combined = materialize(
        union_by_name([violations, unusable_changes.filter("missing IN ('I', 'D')")]),
        "life-cycle-gaps",
    )
    return apply_over_timelines(
        combined, [key, "missing"], "op_ts", classify_violations
    )
