"""Unions, lookups and comparisons of DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from ledgerfold.functions.sql import identifier, string


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.sql("SELECT 1").select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def get_max_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per group. `order_cols` must list all other columns, most significant first.

    Partial aggregation reduces a skewed group to one row per input partition before the shuffle.
    """
    order_cols_sql = ", ".join(
        identifier(name) for name in order_cols if name not in group_cols
    )
    max_rows = df.groupBy(*group_cols).agg(
        expr(f"max(struct({order_cols_sql})) AS _winner")
    )
    return max_rows.selectExpr(
        *(
            identifier(name) if name in group_cols else f"_winner.{identifier(name)}"
            for name in df.columns
        )
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension with at most one row per key, allowing for heavily skewed join keys.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides are shuffled for the join alone. An aggregation on the same key just before or after the
    join would share that shuffle and pin the hot key to one task. Joining on an expression
    equivalent to the key keeps the shuffles separate. Broadcasting is left to Spark's size threshold.
    """
    key_aliases = _make_join_key_aliases(
        [join_key] if isinstance(join_key, str) else join_key, facts
    )
    condition = " AND ".join(
        f"least({identifier(name)}, {identifier(name)}) = least({alias}, {alias})"
        for name, alias in key_aliases.items()
    )
    if how in ("inner", "left_semi"):
        facts = facts.filter(
            " AND ".join(f"{identifier(name)} IS NOT NULL" for name in key_aliases)
        )
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _make_join_key_aliases(keys: Sequence[str], left: DataFrame) -> dict[str, str]:
    """Map the right side's join keys to temporary aliases that do not collide with the columns of `left`."""
    existing_names = {name.lower() for name in left.columns}
    return dict(
        zip(
            keys,
            (
                name
                for index in count()
                if (name := f"_right_{index}") not in existing_names
            ),
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. Each key column appears once in the output."""
    key_aliases = _make_join_key_aliases(keys, left)
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots into `old` and `new` structs, each null where its snapshot lacks the key."""
    return join_null_safe(
        old.select(*keys, struct("*").alias("old")),
        new.select(*keys, struct("*").alias("new")),
        keys,
        "full",
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    *,
    added: str = "ADDED",
    removed: str = "REMOVED",
    changed: str = "CHANGED",
) -> DataFrame:
    """Return the rows of `join_snapshots` where the two snapshots differ, using null-safe equality.

    `difference` holds one of the three labels. `differing_columns` lists the compared columns that
    differ, and is empty unless the key exists in both snapshots.
    """
    diff_cols_sql = ", ".join(
        f"if(old.{identifier(name)} <=> new.{identifier(name)}, NULL, {string(name)})"
        for name in compare_cols
    )
    return (
        join_snapshots(old, new, keys)
        .selectExpr(
            "*",
            f"CASE WHEN old IS NULL THEN {string(added)} WHEN new IS NULL THEN {string(removed)} "
            f"ELSE {string(changed)} END AS difference",
            f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_cols_sql}))) AS differing_columns",
        )
        .filter("old IS NULL OR new IS NULL OR size(differing_columns) > 0")
    )
