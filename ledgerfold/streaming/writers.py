"""Idempotent batch writers for flows and one-off loads. Writing the same label again is a no-op."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from ledgerfold.operators import cdc, quality, records
from ledgerfold.operators.combine import union_by_name
from ledgerfold.operators.quality import Rule, RuleCount
from ledgerfold.scratch import temporary_folder
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.tables import AppendTable, SnapshotTable, Table

# This many 64-bit hashes take less than 100 MB as a lookup table.
_MAX_BROADCAST_HASHES = 1_000_000


def _log_and_enforce_rules(
    table: Table, label: str, counts: Sequence[RuleCount]
) -> None:
    table.record_quality(label, counts)
    quality.enforce_fail_rules(table.name, counts)


def validate_batch(
    table: Table, rows: DataFrame, label: str, rules: Sequence[Rule]
) -> tuple[DataFrame, int]:
    """Log a batch's data quality rule counts to the target table, and raise if a fail rule is violated.

    Return the valid rows and their count.
    """
    metrics = rows.agg(
        quality.rule_counts_agg(rules),
        expr(f"count_if({quality.drop_rules_predicate(rules)}) AS passing"),
    ).collect()[0]
    _log_and_enforce_rules(table, label, quality.parse_rule_counts(metrics))
    return quality.filter_valid_rows(rows, rules), metrics["passing"]


def validate_and_replace(
    table: SnapshotTable,
    rows: DataFrame,
    rules: Sequence[Rule],
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite a table with `build` applied to the valid rows, collecting rule counts in the same pass.

    `build` must not trigger a Spark job. A fail rule violation aborts the write.
    """
    observation = Observation()
    result_df = build(
        quality.filter_valid_rows(
            rows.observe(observation, quality.rule_counts_agg(rules)), rules
        )
    )
    return table.replace(
        result_df,
        approve=lambda _: _log_and_enforce_rules(
            table, "rebuild", quality.parse_rule_counts(observation.get)
        ),
    )


def validate_and_append(
    table: AppendTable, rows: DataFrame, label: str, rules: Sequence[Rule]
) -> None:
    """Append the valid rows, collecting rule counts in the same pass. A fail rule violation aborts the write."""
    observation = Observation()
    valid_df = quality.filter_valid_rows(
        rows.observe(observation, quality.rule_counts_agg(rules)), rules
    )
    table.append(
        valid_df,
        label,
        approve=lambda: _log_and_enforce_rules(
            table, label, quality.parse_rule_counts(observation.get)
        ),
    )


def append_deduplicated(table: AppendTable, rows: DataFrame, label: str) -> None:
    """Append the distinct rows that are not already in the table.

    Deduplicating against the table itself catches duplicates however late they arrive and avoids
    keeping every row in a state store.
    """
    if table.holds(label):
        return
    if table.is_new:
        new_df = rows.distinct()
    else:
        existing_df = read_candidate_rows(table, rows, rows.columns).withColumn(
            "_seen", lit(True)
        )
        match_counts_df = (
            union_by_name([rows, existing_df])
            .groupBy(*rows.columns)
            .agg(count("_seen").alias("_seen"))
        )
        new_df = match_counts_df.filter("_seen = 0").drop("_seen")
    table.append(new_df, label)


def read_candidate_rows(
    table: AppendTable, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the table rows that match `batch_df` on the partition columns and `keys`.

    The scan is pruned to the batch's partitions. If the batch is small enough, a broadcast semi join on
    its key hashes filters the rows further, so a small batch never shuffles the full history.
    """
    existing_df = table.read()
    partition_counts = (
        batch_df.groupBy(*table.partition_by).agg(count("*").alias("_rows")).collect()
    )
    for name in table.partition_by:
        values = {row[name] for row in partition_counts}
        existing_df = existing_df.filter(
            col(name).isin(list(values - {None})) | (isnull(name) & lit(None in values))
        )
    if sum(row["_rows"] for row in partition_counts) > _MAX_BROADCAST_HASHES:
        return existing_df
    hashes_df = broadcast(batch_df.select(xxhash64(*keys).alias("_hash")))
    return existing_df.join(hashes_df, xxhash64(*keys) == col("_hash"), "left_semi")


def get_record_schema(table: AppendTable) -> StructType:
    """Return the schema of a raw table's JSON fields, excluding the underscore-prefixed lineage columns."""
    return StructType(
        [field for field in table.schema if not field.name.startswith("_")]
    )


def append_json(
    table: AppendTable,
    lines: DataFrame,
    label: str,
    stamps: Mapping[str, Column],
    new_fields: Literal["typed", "strings", "rescued"] = "typed",
    reserved: Sequence[str] = (),
) -> None:
    """Parse JSON lines with the table's stored schema and append them, adding `stamps` as lineage columns.

    The schema first evolves to include each new field, with its inferred type or as a string, avoiding
    the `reserved` column names. If `new_fields` is "rescued", the schema stays fixed instead.
    """
    if table.holds(label):
        return
    schema = get_record_schema(table)
    with temporary_folder(table.spark, "lines") as temp_dir:
        staged_lines = records.StagedLines(lines, schema, temp_dir)
        if new_fields != "rescued":
            schema = records.evolve_schema(
                schema, staged_lines.new_fields(typed=new_fields == "typed"), reserved
            )
            table.declare(schema)
        table.append(staged_lines.records(schema).withColumns(dict(stamps)), label)


def merge_current(
    table: KeyedTable,
    changes: DataFrame,
    label: str,
    spec: cdc.ChangeSpec,
    batch_rows: int | None = None,
) -> None:
    """Merge the output of `cdc.prepare_changes` into a current-state table (SCD Type 1)."""
    table.merge(
        changes, label, lambda rows: cdc.get_latest_changes(rows, spec), batch_rows
    )


def merge_history(
    table: KeyedTable,
    changes: DataFrame,
    label: str,
    spec: cdc.ChangeSpec,
    batch_rows: int | None = None,
) -> None:
    """Merge the output of `cdc.prepare_changes` into a history table (SCD Type 2).

    The stored versions and deletes double as the change log, so recomputing their validity intervals
    with the batch lets a late-arriving change split or shorten the version that it falls into.
    """
    if table.unique:
        raise ValueError(
            f"A history has several rows per key, so {table.name} must be opened with unique=False"
        )
    table.merge(
        changes,
        label,
        lambda rows: cdc.add_validity_intervals(rows.drop(*cdc.VALIDITY_COLUMNS), spec),
        batch_rows,
    )
