"""Tests for column profiling and schema conformance."""

from pyspark.sql.types import StructType

from ledgerfold.operators import profile
from tests.support import to_multiset, make_df


def test_profile_counts_exact_distinct_values_and_untrimmed_strings(spark):
    values = [
        ("a", 1),
        ("A", 1),
        (" a", None),
        ("\ta", 2),
        ("", 2),
        ("😀😀😀", 2),
        (None, 2),
    ]
    df, empty_df = (make_df(spark, rows, "t string, n int") for rows in (values, []))

    assert to_multiset(profile.profile_columns(df)) == to_multiset(
        [("t", 7, 1, 6, 1, 3), ("n", 7, 1, 2, None, None)]
    )
    assert to_multiset(profile.profile_columns(empty_df)) == to_multiset(
        [("t", 0, 0, 0, 0, None), ("n", 0, 0, 0, None, None)]
    )


def test_schema_conformance_keeps_all_rows_and_reports_nulls_in_required_columns(spark):
    schema = StructType.fromDDL("id bigint NOT NULL, name string NOT NULL, note string")
    df = make_df(
        spark,
        [("", "1", True), ("b", "one", False)],
        "name string, id string, extra boolean",
    )

    conformed_df = profile.conform_to_schema(df, schema)

    assert to_multiset(conformed_df) == to_multiset([(1, "", None), (None, "b", None)])
    assert to_multiset(profile.check_nullability(conformed_df, schema)) == to_multiset(
        [
            ("id", 1, "bigint", True, 2, 1, False),
            ("name", 2, "string", True, 2, 0, True),
            ("note", 3, "string", False, 2, 2, True),
        ]
    )
