"""Check that the deduplication jobs return the same schema and rows as their DuckDB reference queries."""

import duckdb
import pytest

from ledgerfold.llm import jobs, sql
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, sql.EXACT_DUPLICATES),
        (jobs.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(statement).to_arrow_table()

    assert_same_table(job(spark, str(sample)).toArrow(), expected)
