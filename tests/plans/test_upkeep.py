"""Test jobs whose output depends on file layout or free text, using exact values where possible and bounds otherwise."""

import math

import pytest

from ledgerfold.plans import runs, upkeep
from tests.support import assert_same_table, to_multiset, run_reference_query


@pytest.fixture(params=["sample", "awkward"])
def extract(request, data_root, awkward_extract) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_extract


def test_write_sized_files_limits_file_count_and_rows_per_file(spark, extract):
    partition_stats = upkeep.write_sized_files(
        spark, extract, rows_per_file=200
    ).toArrow()

    totals = partition_stats.drop_columns(["file_count", "largest_file_rows"])
    assert_same_table(totals, run_reference_query(extract, "monthly_ledger_totals"))
    for partition in partition_stats.to_pylist():
        assert partition["largest_file_rows"] <= 200
        assert partition["file_count"] <= 2 * math.ceil(partition["row_count"] / 200)


def test_compaction_merges_small_files(spark, extract):
    partition_stats = upkeep.compact_table(spark, extract, rows_per_file=1000).toArrow()

    assert_same_table(
        partition_stats.drop_columns("files_after"),
        run_reference_query(extract, "monthly_load_totals"),
    )
    assert all(
        partition["files_after"] <= 2 * math.ceil(partition["row_count"] / 1000)
        for partition in partition_stats.to_pylist()
    )


def test_catalog_lists_all_published_tables_with_comments(spark, awkward_extract):
    metadata = runs.table_metadata(spark, awkward_extract).toArrow()

    assert to_multiset(metadata.drop_columns("table_comment")) == to_multiset(
        run_reference_query(awkward_extract, "published_tables")
    )
    assert all(metadata["table_comment"].to_pylist())


def test_update_after_warehouse_compaction_does_not_lose_or_duplicate_rows(
    spark, extract
):
    table_stats = runs.warehouse_compaction(spark, extract).toArrow()

    totals = to_multiset(table_stats.select(["dataset", "row_count", "money_total"]))
    assert len(totals) == 7 and totals <= to_multiset(
        run_reference_query(extract, "banking_run_restart")
    )
    for table in table_stats.to_pylist():
        assert (
            0 < table["compacted_rows"] < table["row_count"]
            and table["files_after"] < table["files_before"]
        )
        assert table["files_after"] == 1 or table["dataset"] == "transaction_silver"
