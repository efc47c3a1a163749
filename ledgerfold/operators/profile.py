"""Column profiling and schema enforcement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StringType, StructType

from ledgerfold.functions.sql import identifier, string
from ledgerfold.operators.combine import create_literal_df, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus padded value count and max length for strings.

    The table is scanned once. Values are unpivoted into one column per data type, so they are compared
    without casting, and duplicate values are aggregated before the shuffle.
    """
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_cols = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    string_col = value_cols[StringType()]

    def build_unpivot_sql(data_type) -> str:
        when_clauses = "".join(
            f"WHEN {index} THEN {identifier(field.name)} "
            for index, field in enumerate(df.schema)
            if field.dataType == data_type
        )
        return f"CASE _place {when_clauses} END" if when_clauses else "string(NULL)"

    unpivoted_df = df.selectExpr(
        "*", f"explode(sequence(0, {len(df.schema) - 1})) AS _place"
    ).selectExpr(
        "_place",
        *(
            f"{build_unpivot_sql(data_type)} AS {value_col}"
            for data_type, value_col in value_cols.items()
        ),
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("n")
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(index, 0) for index in range(len(df.schema))],
        "_place int, n bigint",
    )
    is_not_null = " OR ".join(
        f"{value_col} IS NOT NULL" for value_col in value_cols.values()
    )
    column_stats = (
        union_by_name([value_counts, zero_counts])
        .groupBy("_place")
        .agg(
            expr("sum(n) AS row_count"),
            expr(f"sum(if({is_not_null}, 0, n)) AS null_count"),
            expr(f"count_if({is_not_null}) AS distinct_count"),
            expr(f"sum(if({string_col} != trim({string_col}), n, 0)) AS padded_count"),
            expr(f"max(length({string_col})) AS max_length"),
        )
    )
    column_names = ", ".join(map(string, df.columns))
    is_string_flags = ", ".join(
        str(field.dataType == StringType()) for field in df.schema
    )
    return column_stats.selectExpr(
        f"array({column_names})[_place] AS column_name",
        "row_count",
        "null_count",
        "distinct_count",
        f"if(array({is_string_flags})[_place], padded_count, NULL) AS padded_count",
        "max_length",
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Missing columns and failed casts become null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({identifier(field.name) if field.name in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            for field in schema
        )
    )


def check_nullability(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per column of `schema`, flagging non-nullable columns that contain nulls.

    Parquet does not enforce nullability, so required columns are checked here.
    """
    column_structs = ", ".join(
        f"struct({string(field.name)} AS column_name, {ordinal} AS ordinal, "
        f"{string(field.dataType.simpleString())} AS data_type, {not field.nullable} AS is_required, "
        f"count(*) AS row_count, count_if({identifier(field.name)} IS NULL) AS null_count)"
        for ordinal, field in enumerate(schema, start=1)
    )
    return (
        df.selectExpr(f"array({column_structs}) AS columns")
        .selectExpr("inline(columns)")
        .selectExpr("*", "NOT (is_required AND null_count > 0) AS conforms")
    )
