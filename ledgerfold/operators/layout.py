"""Repartition data to control output file sizes, and compute statistics on the written files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, row_number, spark_partition_id
from pyspark.sql.types import AtomicType, VariantType

from ledgerfold.functions.sql import identifier
from ledgerfold.operators.combine import join_null_safe, union_by_name
from ledgerfold.scratch import materialize


def spread_for_files(
    rows: DataFrame, partition_cols: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition rows for a write that is partitioned by `partition_cols` and limited to `rows_per_file`.

    An output partition that needs n files gets n salt values, so a skewed partition is written by
    many tasks. Each salt value leaves at most one partially filled file, which keeps a partition under
    twice the minimum file count. The salt is derived from the input partition ID, so duplicate rows are
    distributed too, adjacent rows stay together and compress well, and task retries are deterministic.
    """
    salt_counts = rows.groupBy(*partition_cols).agg(
        expr(f"ceil(count(*) / {rows_per_file}) AS _lanes")
    )
    source_df = rows.withColumn("_origin", spark_partition_id())
    if partition_cols:
        salted_df = join_null_safe(
            source_df, materialize(salt_counts, "file-lanes"), partition_cols, "left"
        )
    else:
        salted_df = source_df.withColumn(
            "_lanes", lit(max(salt_counts.first()["_lanes"], 1))
        )
    return salted_df.repartition(*partition_cols, pmod("_origin", "_lanes")).drop(
        "_origin", "_lanes"
    )


def repartition_by_value(
    rows: DataFrame, partition_cols: Sequence[str], column: str
) -> DataFrame:
    """Repartition rows so that a write partitioned by `partition_cols` produces one file per value of `column`.

    Distinct values are numbered within each output partition, and task n writes the n-th file of every partition.
    """
    partition_window = Window.partitionBy(*partition_cols).orderBy(column)
    numbered_values = (
        rows.select(*partition_cols, column)
        .distinct()
        .withColumn("_task", row_number().over(partition_window))
    )
    task_mapping = materialize(numbered_values, "file-tasks")
    num_tasks = task_mapping.agg(F.max("_task")).first()[0] or 1
    return (
        join_null_safe(rows, task_mapping, [*partition_cols, column], "left")
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def compute_file_statistics(
    scan_df: DataFrame, partition_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `file_count`, `row_count`, `largest_file_rows` and the sums of `sum_cols` per partition of a file scan."""
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    file_stats = scan_df.groupBy(*partition_cols, "_metadata.file_path").agg(
        count("*").alias("rows"), *sum_exprs
    )
    return file_stats.groupBy(*partition_cols).agg(
        count("*").alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.max("rows").alias("largest_file_rows"),
        *(
            F.sum(name).cast(file_stats.schema[name].dataType).alias(name)
            for name in sum_cols
        ),
    )


def have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows, including duplicates, using row counts and hash sums.

    Unlike a set difference, this scans each side once and does not shuffle rows. The hashes are
    summed in three 21-bit chunks, which cannot overflow below four trillion rows.
    """
    signed_hashes = union_by_name(
        df.selectExpr(f"{sign} AS sign", f"{_row_hash_sql(left_df)} AS hash")
        for sign, df in ((1, left_df), (-1, right_df))
    )
    checksum_exprs = (
        f"sum(sign * ((hash >> {shift}) & {2**21 - 1}))" for shift in (0, 21, 42)
    )
    return not any(signed_hashes.selectExpr("sum(sign)", *checksum_exprs).first())


def _row_hash_sql(rows: DataFrame) -> str:
    """Build SQL that hashes the whole row. Spark's hash skips nulls, so each column also contributes a null flag."""
    hash_inputs = []
    for field in rows.schema:
        name = identifier(field.name)
        is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_inputs += [name if is_primitive else f"to_json({name})", f"{name} IS NULL"]
    return f"xxhash64({', '.join(hash_inputs)})"
