"""Build current state (SCD Type 1) or version history (SCD Type 2) from a CDC feed of inserts, updates and deletes.

Every change contains the full record. A key's changes are ordered by the sequence column alone, so
the results do not depend on arrival order, batch boundaries or duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerfold.functions.sql import identifier
from ledgerfold.operators.combine import (
    diff_snapshots,
    get_max_row_per_group,
    union_by_name,
)
from ledgerfold.operators.quality import Action, Rule
from ledgerfold.operators.timeline import (
    RunningAggregate,
    Timeline,
    apply_over_timelines,
)

IS_DELETE = "is_delete"
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_active")


@dataclass(frozen=True)
class ChangeSpec:
    """Configuration for interpreting a CDC feed.

    Ties on key and sequence value are resolved by the highest `tie_breakers`, then in favour of a
    delete, then by the highest values of the remaining columns, in column order. Nulls sort lowest.
    """

    keys: Sequence[str]
    sequence: str
    delete_when: str = "false"
    tie_breakers: Sequence[str] = ()
    exclude: Sequence[str] = ()

    @property
    def placement_rule(self) -> Rule:
        """The data quality rule that drops and counts changes with a null key or sequence."""
        not_null_condition = " AND ".join(
            f"{identifier(name)} IS NOT NULL" for name in (*self.keys, self.sequence)
        )
        return Rule("has_key_and_sequence", not_null_condition, Action.DROP)


def prepare_changes(feed: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Prepare a feed for the other operators: drop rows with a null key or sequence and add an `is_delete` flag."""
    valid_changes = feed.filter(spec.placement_rule.condition)
    return valid_changes.withColumn(
        IS_DELETE, F.expr(f"({spec.delete_when}) IS TRUE")
    ).drop(*spec.exclude)


def prune_columns(
    changes: DataFrame, spec: ChangeSpec, required_cols: Sequence[str]
) -> DataFrame:
    """Drop columns that cannot affect `required_cols`, so they are neither read nor shuffled.

    Columns after the last required one only break ties between changes that match on all required columns.
    """
    payload_cols = _payload_columns(changes, spec)
    n_retained = max(
        (index + 1 for index, name in enumerate(payload_cols) if name in required_cols),
        default=0,
    )
    return changes.drop(*payload_cols[n_retained:])


def _payload_columns(changes: DataFrame, spec: ChangeSpec) -> list[str]:
    envelope_cols = {*spec.keys, spec.sequence, *spec.tie_breakers, IS_DELETE}
    return [name for name in changes.columns if name not in envelope_cols]


def _ordering_columns(changes: DataFrame, spec: ChangeSpec) -> list[str]:
    """Return the columns that order a key's changes from earliest to latest."""
    return [
        spec.sequence,
        *spec.tie_breakers,
        IS_DELETE,
        *_payload_columns(changes, spec),
    ]


def get_latest_changes(
    changes: DataFrame, spec: ChangeSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key, or for each key and value of `per`, including deletes."""
    return get_max_row_per_group(
        changes, [*spec.keys, *per], _ordering_columns(changes, spec)
    )


def deduplicate_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return one change per key and sequence value, removing duplicates and resolving ties."""
    return get_latest_changes(changes, spec, per=[spec.sequence])


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates, without the `is_delete` flag."""
    return changes.filter(f"NOT {IS_DELETE}").drop(IS_DELETE)


def build_scd1_state(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build SCD Type 1 state: the latest record for each key whose last change is not a delete."""
    return drop_deletes(get_latest_changes(changes, spec))


def add_validity_intervals(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return deduplicated changes, including deletes, each valid from its sequence value until the key's next."""

    def close_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        next_sequence_col = f"next_{spec.sequence}"
        with_next = timeline.succession(df, ranking=_ordering_columns(df, spec))
        validity_exprs = (
            col(spec.sequence),
            col(next_sequence_col),
            isnull(next_sequence_col),
        )
        return with_next.withColumns(dict(zip(VALIDITY_COLUMNS, validity_exprs))).drop(
            next_sequence_col
        )

    return apply_over_timelines(changes, spec.keys, spec.sequence, close_versions)


def build_scd2_history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build SCD Type 2 history: one row per upsert, with `valid_from`, an exclusive `valid_to` and `is_active`."""
    return drop_deletes(add_validity_intervals(changes, spec))


def filter_valid_at(versions: DataFrame, as_of: object) -> DataFrame:
    """Return the versions of an SCD Type 2 history that were valid at `as_of`."""
    as_of_lit = lit(as_of)
    return versions.filter(
        (col("valid_from") <= as_of_lit)
        & (isnull("valid_to") | (col("valid_to") > as_of_lit))
    )


def join_as_of(
    facts: DataFrame,
    changes: DataFrame,
    spec: ChangeSpec,
    time_col: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Enrich each fact with columns from its key's record as of the fact's `time_col`.

    `column_mapping` maps each new column to its source column in the record. All are null if the
    record did not exist at that time. Facts and changes are unioned and processed in time order
    rather than joined, which avoids pairing each fact with every change for its key.
    """
    pruned_changes = prune_columns(changes, spec, list(column_mapping.values()))
    change_struct = struct(*_ordering_columns(pruned_changes, spec))
    packed_changes = pruned_changes.select(
        *spec.keys, col(spec.sequence).alias(time_col), change_struct.alias("_change")
    )
    lookup_exprs = [
        f"if(_last.{IS_DELETE}, NULL, _last.{identifier(source)}) AS {identifier(name)}"
        for name, source in column_mapping.items()
    ]

    def forward_fill_changes(df: DataFrame, timeline: Timeline) -> DataFrame:
        enriched_facts = timeline.running(
            df, _last=RunningAggregate("max", "_change")
        ).filter("_change IS NULL")
        return enriched_facts.selectExpr(*map(identifier, facts.columns), *lookup_exprs)

    return apply_over_timelines(
        union_by_name([facts, packed_changes]),
        spec.keys,
        time_col,
        forward_fill_changes,
    )


def compact_change_log(
    changes: DataFrame, spec: ChangeSpec, horizon: object
) -> DataFrame:
    """Return the smallest change log that gives the same state at every point from `horizon` onwards.

    Before the horizon, only each key's latest change is retained. If that is a delete, it stays as a
    tombstone so that an older, late-arriving change cannot recreate the key.
    """
    sequence_col = col(spec.sequence)
    marked_changes = changes.withColumn(
        "_recent", when(sequence_col >= lit(horizon), sequence_col)
    )
    return get_latest_changes(marked_changes, spec, per=["_recent"]).drop("_recent")


def add_before_images(
    changes: DataFrame, spec: ChangeSpec, fields: Sequence[str]
) -> DataFrame:
    """Return every version except a key's first, with `previous_<field>` from the preceding version.

    Deletes are skipped when finding the preceding version; `after_delete` flags where that happened.
    """
    sequence_col = identifier(spec.sequence)

    def add_previous_values(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_delete_flags = timeline.neighbours(
            deduplicate_changes(df, spec), previous=[IS_DELETE]
        )
        versions = drop_deletes(with_delete_flags).select(
            *spec.keys,
            sequence_col,
            *fields,
            col(f"previous_{IS_DELETE}").alias("after_delete"),
        )
        previous_sequence_col = f"previous_{spec.sequence}"
        with_previous = timeline.neighbours(versions, previous=[spec.sequence, *fields])
        return with_previous.filter(isnotnull(previous_sequence_col)).drop(
            previous_sequence_col
        )

    return apply_over_timelines(
        prune_columns(changes, spec, fields),
        spec.keys,
        spec.sequence,
        add_previous_values,
    )


def build_tracked_history(
    changes: DataFrame,
    spec: ChangeSpec,
    tracked: Sequence[str],
    measured: Sequence[str],
) -> DataFrame:
    """Build a history that opens a new version only when a tracked column changes or a deleted key is reinserted.

    Each period has `valid_from`, `valid_to`, the tracked columns, its `change_count`, and the
    `opening_<column>` and `closing_<column>` of each measured column.
    """
    sequence_col = identifier(spec.sequence)

    def aggregate_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        # `tracked` is null for a delete, so the next insert or update always opens a new version.
        deduplicated = deduplicate_changes(df, spec).withColumn(
            "tracked", when(~col(IS_DELETE), struct(*tracked))
        )
        upserts = drop_deletes(
            timeline.neighbours(
                deduplicated, previous=["tracked"], following=[spec.sequence]
            )
        )
        with_period_starts = upserts.withColumn(
            "_opens", F.expr(f"if(tracked <=> previous_tracked, NULL, {sequence_col})")
        )
        boundary_aggs = {
            f"{prefix}_{name}": agg_func(name, sequence_col)
            for name in measured
            for prefix, agg_func in (("opening", min_by), ("closing", max_by))
        }
        return (
            timeline.running(
                with_period_starts, valid_from=RunningAggregate("max", "_opens")
            )
            .groupBy(*spec.keys, "valid_from", *tracked)
            .agg(
                max_by(f"next_{spec.sequence}", sequence_col).alias("valid_to"),
                count("*").alias("change_count"),
                *(expr.alias(name) for name, expr in boundary_aggs.items()),
            )
            .select(
                *spec.keys,
                "valid_from",
                "valid_to",
                *tracked,
                "change_count",
                *boundary_aggs,
            )
        )

    return apply_over_timelines(
        prune_columns(changes, spec, [*tracked, *measured]),
        spec.keys,
        spec.sequence,
        aggregate_periods,
    )


def get_applied_deletes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return deduplicated deletes with `deleted_at`, `was_live` (the key existed) and `revived_at` (next reinsert)."""
    sequence_col = identifier(spec.sequence)

    def annotate_deletes(df: DataFrame, timeline: Timeline) -> DataFrame:
        # Only deletes and the changes immediately after them are needed downstream.
        transitions = (
            timeline.neighbours(deduplicate_changes(df, spec), previous=[IS_DELETE])
            .filter(f"{IS_DELETE} OR previous_{IS_DELETE}")
            .withColumn("_returns", F.expr(f"if({IS_DELETE}, NULL, {sequence_col})"))
        )
        return (
            timeline.running(
                transitions,
                revived_at=RunningAggregate("min", "_returns", backward=True),
            )
            .filter(IS_DELETE)
            .select(
                *spec.keys,
                col(sequence_col).alias("deleted_at"),
                F.expr(f"previous_{IS_DELETE} IS FALSE AS was_live"),
                "revived_at",
            )
        )

    return apply_over_timelines(
        prune_columns(changes, spec, []), spec.keys, spec.sequence, annotate_deletes
    )


def find_out_of_order_changes(
    feed: DataFrame, spec: ChangeSpec, arrival: str
) -> DataFrame:
    """Return the changes that first arrived after a newer change for the same key.

    The output has the keys, the sequence, the first arrival, and `newest_known`, the highest sequence
    value among the key's changes that arrived strictly earlier. Replays are never counted as late.
    """

    def filter_late_arrivals(df: DataFrame, timeline: Timeline) -> DataFrame:
        first_seen = df.groupBy(*spec.keys, spec.sequence).agg(
            F.min(arrival).alias(arrival)
        )
        with_max_sequence = timeline.running(
            first_seen, newest_known=RunningAggregate("max", spec.sequence, strict=True)
        )
        return with_max_sequence.filter(col("newest_known") > col(spec.sequence))

    arrivals = feed.filter(spec.placement_rule.condition).select(
        *spec.keys, spec.sequence, arrival
    )
    return apply_over_timelines(arrivals, spec.keys, arrival, filter_late_arrivals)


def derive_changes_from_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Derive a change feed from two snapshots of a keyed table, with the columns of `new` plus `op_type`.

    Inserts (I) and updates (U) contain the new record, and deletes (D) contain the old one.
    """
    compare_cols = [name for name in new.columns if name not in keys]
    diff = diff_snapshots(
        old.select(*new.columns),
        new,
        keys,
        compare_cols,
        added="I",
        removed="D",
        changed="U",
    )
    return diff.selectExpr(
        "coalesce(new, old) AS record", "difference AS op_type"
    ).select("record.*", "op_type")
