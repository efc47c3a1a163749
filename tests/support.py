"""Helpers for building test input and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.plans import sql


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    nullable_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        make_arrow_table(rows, nullable_schema), nullable_schema
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.12g}")
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of rows to a multiset of tuples, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def to_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_reference_query(extract_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's DuckDB queries against an extract and return the result."""
    with duckdb.connect() as connection:
        for path in Path(extract_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql.build_query(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def normalize_schema(table):
        return [
            (field.name, str(field.type).partition("[")[0].partition("<")[0])
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {list(unexpected)[:3]}, missing: {list(missing)[:3]}"


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark session settings. A value of None unsets the setting."""

    def apply_settings(values: dict) -> None:
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def land_json_file(folder: Path, file_name: str, *lines: dict | str) -> None:
    """Atomically write a JSON Lines file to a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{file_name}"
    serialized_lines = (
        json.dumps(line, default=str) if isinstance(line, dict) else line
        for line in lines
    )
    temp_path.write_text("".join(f"{text}\n" for text in serialized_lines), "utf-8")
    temp_path.rename(folder / file_name)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = status_store.executionsList()
        return (
            execution_list.apply(index)
            for index in reversed(range(execution_list.size()))
        )

    previous_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    with session_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > previous_execution_id,
        iter_executions(),
    ):
        plans.insert(
            0, execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        )
