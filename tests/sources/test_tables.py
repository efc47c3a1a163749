"""Tests for table storage, including atomic and idempotent writes."""

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerfold.operators import cdc, layout
from ledgerfold.operators.quality import RuleCount
from ledgerfold.operators.timeline import HOT_KEY_ROWS_SETTING
from ledgerfold.sources import buckets, keyed
from ledgerfold.sources.catalog import Namespace
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.tables import (
    RESET_ALLOWED_PROPERTY,
    AppendTable,
    MissingTableError,
    ProtectedTableError,
    SnapshotTable,
)
from ledgerfold.streaming import writers
from tests.support import to_multiset, executed_plans, make_df, session_settings


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def make_failing_df(spark):
    return spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('task lost'), id) AS id"
    )


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def summed(rows):
    return (
        rows.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .withColumn("is_delete", col("n") == 0)
    )


def test_append_is_idempotent_per_label_and_new_columns_default_to_null(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    table.append(spark.range(1).selectExpr("'x' AS note", "id"), "second")

    reopened = AppendTable(spark, path)

    assert to_multiset(reopened.read()) == to_multiset([(0, None), (1, None), (0, "x")])
    assert to_multiset(reopened.read("second")) == to_multiset([(0, "x")])


def test_partition_columns_preserve_position_type_and_nulls(spark, path):
    df = make_df(spark, [("07", 1), (None, 2)], "code string, id int")
    table = AppendTable(spark, path, partition_by=["code"])

    table.append(df, "only")

    assert (
        to_multiset(table.read()) == to_multiset(table.read("only")) == to_multiset(df)
    )


def test_failed_append_commits_nothing_and_can_be_retried(spark, path):
    table = AppendTable(spark, path)
    with pytest.raises(Exception, match="task lost"):
        table.append(make_failing_df(spark), "batch")

    table.append(spark.range(3), "batch")

    assert table.read().count() == 3


def test_append_rejects_changed_column_type_or_unsafe_label(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(1), "first")

    with pytest.raises(TypeError, match="stored as bigint"):
        table.append(spark.range(1).selectExpr("'one' AS id"), "second")
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")
    assert table.labels() == ["first"]


def test_read_raises_for_missing_table(spark, path):
    with pytest.raises(MissingTableError):
        SnapshotTable(spark, path).read()


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, path):
    table = SnapshotTable(spark, path)
    original_df = table.replace(spark.range(2))
    table.replace(original_df.selectExpr("id + 10 AS id"))
    with pytest.raises(Exception, match="task lost"):
        table.replace(make_failing_df(spark))

    assert to_multiset(original_df) == to_multiset([(0,), (1,)])
    assert to_multiset(table.read()) == to_multiset([(10,), (11,)])


def test_file_size_and_count_are_bounded_for_skewed_partition_of_duplicates(
    spark, path
):
    df = spark.range(0, 3000, numPartitions=40).selectExpr(
        "if(id < 2500, NULL, id % 7) AS folder", "1 AS copy"
    )

    stored_df = SnapshotTable(spark, path, partition_by=["folder"]).replace(
        df, rows_per_file=100
    )

    assert to_multiset(stored_df) == to_multiset(df)
    for partition_stats in layout.compute_file_statistics(
        stored_df, ["folder"]
    ).collect():
        assert partition_stats.largest_file_rows <= 100
        assert partition_stats.file_count <= 2 * -(-partition_stats.row_count // 100)


def test_compaction_merges_files_and_commits_only_if_rows_match(
    spark, path, monkeypatch
):
    df = spark.range(60).selectExpr(
        "id % 12 AS delivery", "if(id % 5 = 0, NULL, ' a ') AS text"
    )
    table = SnapshotTable(spark, path)
    assert len(table.replace(df, file_per="delivery").inputFiles()) == 12

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="changed its rows"
    ):
        patcher.setattr(layout, "spread_for_files", lambda rows, *_: rows.distinct())
        table.compact(rows_per_file=100)
    assert len(table.read().inputFiles()) == 12

    compacted_df = table.compact(rows_per_file=100)
    assert (len(compacted_df.inputFiles()), to_multiset(compacted_df)) == (
        1,
        to_multiset(df),
    )


def test_row_comparison_distinguishes_null_positions(spark):
    left_df, right_df = (
        make_df(spark, [row], "a int, b int") for row in ((1, None), (None, 1))
    )

    assert layout.have_same_rows(left_df, left_df)
    assert not layout.have_same_rows(left_df, right_df)


def test_reset_protection_is_persisted_with_table(spark, path):
    SnapshotTable(spark, path, properties={RESET_ALLOWED_PROPERTY: "false"}).replace(
        spark.range(2)
    )

    with pytest.raises(ProtectedTableError):
        SnapshotTable(spark, path).reset()
    assert SnapshotTable(spark, path).read().count() == 2


def test_reset_clears_rows_labels_schema_and_quality_log(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(2), "batch")
    table.record_quality("batch", [RuleCount("rule", "warn", 2, 1)])

    table.reset()
    table.append(spark.range(1).selectExpr("'new' AS id"), "batch")

    assert to_multiset(table.read()) == to_multiset([("new",)])
    assert table.quality_log().count() == 0
    assert [to_local_path(folder).name for folder in table.superseded()] == [
        "batches-0",
        "generation-0",
        "quality-0",
    ]


def test_quality_log_records_retried_batch_once(spark, path):
    table = AppendTable(spark, path)
    for failed_count in (5, 0):
        table.record_quality("batch", [RuleCount("rule", "fail", 9, failed_count)])

    assert to_multiset(table.quality_log()) == to_multiset(
        [("batch", "rule", "fail", 9, 0)]
    )


def test_small_merges_defer_base_rewrite_until_cumulative_cost_matches_it(spark, path):
    table, expected = KeyedTable(spark, path, ["id"]), dict.fromkeys(range(20), 1)
    table.merge(make_df(spark, expected.items(), "id bigint, n bigint"), "load", summed)
    batches = [
        {0: -1, 50: 1},
        {1: 4, 2: -1},
        {0: 7, 3: 1},
        {4: 1, 5: 1},
        {6: 1},
        {50: -1},
        {7: 1},
    ]
    base_labels = []

    for batch_id, batch in enumerate(batches):
        for _ in ("first attempt", "replay"):
            table.merge(
                make_df(spark, batch.items(), "id bigint, n bigint"),
                f"batch-{batch_id}",
                summed,
            )
        old_rows = {row for row in expected.items() if row[1]}
        expected |= {key: expected.get(key, 0) + delta for key, delta in batch.items()}
        new_rows = {row for row in expected.items() if row[1]}
        for folder in table.superseded():
            shutil.rmtree(to_local_path(folder))

        before, after = (
            set(to_multiset(state_df))
            for state_df in table.before_and_after(f"batch-{batch_id}")
        )
        assert to_multiset(table.read()) == to_multiset(new_rows)
        assert (before - after, after - before) == (
            old_rows - new_rows,
            new_rows - old_rows,
        )
        base_labels.append(to_local_path(table.folders()[0]).name.partition("-")[2])

    assert base_labels == ["load"] * 5 + ["batch-5"] * 2


def test_large_merge_rewrites_base_immediately(spark, path):
    table = KeyedTable(spark, path, ["id"])
    for label in ("first", "second"):
        table.merge(spark.range(10).withColumn("n", lit(1)), label, summed)

    assert [to_local_path(folder).name for folder in table.folders()] == [
        "000000001-second"
    ]
    assert to_multiset(table.read()) == to_multiset((key, 2) for key in range(10))


def test_upserts_replace_whole_rows_by_key(spark, path):
    table = KeyedTable(spark, path, ["id"])
    expected = {}

    for batch_id, batch in enumerate(
        [{}, {1: "a", 2: "b", 3: "c"}, {1: None}, {1: "d", 4: "e"}, {2: None}, {}]
    ):
        table.upsert(
            make_df(spark, batch.items(), "id int, value string"), f"batch-{batch_id}"
        )
        expected |= batch
        assert to_multiset(table.read()) == to_multiset(expected.items())


def test_retry_after_missing_batch_marker_does_not_duplicate_rows(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(2), "batch")
    Path(path, "batches-0", "batch").unlink()

    table.append(spark.range(2), "batch")

    assert (table.labels(), table.read().count()) == (["batch"], 2)


def test_batch_compaction_preserves_rows_and_skips_full_files(spark, path, monkeypatch):
    table = AppendTable(spark, path)
    table.append_each(
        spark.range(90).selectExpr("id % 45 AS id"), expr("string(id % 9)")
    )
    original_rows = to_multiset(table.read())

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="changed its rows"
    ):
        patcher.setattr(layout, "spread_for_files", lambda rows, *_: rows.distinct())
        table.compact(rows_per_file=100)
    assert len(table.read().inputFiles()) == 9

    table.compact(rows_per_file=100)
    (full_file,) = table.read().inputFiles()
    for label in ("later", "last"):
        table.append(spark.range(1), label)
        table.compact(rows_per_file=100)

    assert (
        len(table.read().inputFiles()) == 2 and full_file in table.read().inputFiles()
    )
    assert to_multiset(table.read()) == original_rows + to_multiset([(0,), (0,)])


_SPEC = cdc.ChangeSpec(["id"], "seq")
_NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_plan_fragments_above_scans(plan: str, of: str) -> list[str]:
    """Return the plan fragment between each file scan matching `of` and the join or aggregate that consumes it."""
    return [
        re.split("Join|Aggregate", plan[: scan.start()])[-1]
        for scan in re.finditer(f"FileScan.*{of}", plan)
    ]


def test_scd1_small_merge_and_read_do_not_shuffle_base(spark, path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 300)
    table = KeyedTable(spark, path, ["id"])

    def merge(ids_df, seq):
        writers.merge_current(
            table,
            cdc.prepare_changes(ids_df.withColumn("seq", lit(seq)), _SPEC),
            f"seq-{seq}",
            _SPEC,
        )

    merge(spark.range(1000), 0)
    with session_settings(spark, _NO_BROADCAST_CONFIG), executed_plans(spark) as plans:
        merge(spark.range(990, 1010), 1)
        merge(spark.range(980, 995), 2)
        latest_rows = to_multiset(table.read())

    fragments = [
        fragment
        for plan in plans
        for fragment in get_plan_fragments_above_scans(plan, of="-seq-0")
    ]
    assert len(fragments) == 3 and not any(
        "Exchange" in fragment for fragment in fragments
    )
    assert len(list(to_local_path(table.folders()[0]).glob("*.parquet"))) == 4
    assert latest_rows == to_multiset(
        (key, 0 if key < 980 else 2 if key < 995 else 1) for key in range(1010)
    )


def test_small_merge_rewrites_base_without_shuffle_and_aggregates_only_changed_keys(
    spark, path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 300)
    table = KeyedTable(spark, path, ["id"])
    observation = Observation()
    table.merge(
        spark.range(1000).selectExpr("id", "1L AS n"), "load", summed, batch_rows=2000
    )
    for day in range(4):
        table.merge(
            spark.range(100).selectExpr(f"id + {day}00 AS id", "1L AS n"),
            f"day-{day}",
            summed,
        )

    with executed_plans(spark) as plans:
        batch_df = spark.range(390, 410).selectExpr("id", "5L AS n")
        table.merge(
            batch_df,
            "last",
            lambda rows: summed(rows).observe(observation, count("*").alias("keys")),
            20,
        )

    assert [to_local_path(folder).name for folder in table.folders()] == [
        "000000005-last"
    ]
    assert observation.get["keys"] == 410
    assert not any("ENSURE_REQUIREMENTS" in plan for plan in plans)
    assert to_multiset(table.read()) == to_multiset(
        (key, 1 + (key < 400) + 5 * (390 <= key < 410)) for key in range(1000)
    )


def test_base_has_one_bucket_per_core_when_row_count_allows(spark, path, monkeypatch):
    monkeypatch.setattr(buckets, "FEWEST_ROWS_PER_BUCKET", 100)
    cores = spark.sparkContext.defaultParallelism

    for row_count, expected_file_count in ((150, 1), (300 * cores, cores)):
        table = KeyedTable(spark, f"{path}-{row_count}", ["id"])
        table.merge(spark.range(row_count).withColumn("n", lit(1)), "load", summed)
        assert len(table.read().inputFiles()) == expected_file_count


@pytest.mark.parametrize(
    "most_dealt",
    [5, 500],
    ids=["batches larger than a bucket", "batches that fit a bucket"],
)
def test_scd1_merge_handles_table_growth_late_changes_deletes_and_empty_batches(
    spark, path, monkeypatch, most_dealt
):
    monkeypatch.setattr(buckets, "FEWEST_ROWS_PER_BUCKET", 90)
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", most_dealt)
    table = KeyedTable(spark, path, ["id"])
    randrange = random.Random(0).randrange
    latest_by_key = {}
    batches = [
        [(randrange(260), randrange(9), randrange(4) == 0) for _ in range(size)]
        for size in (20, 0, 20, 20, 20, 20, 0, 20)
    ]

    for day, batch in enumerate([[(key, 4, False) for key in range(200)], *batches]):
        writers.merge_current(
            table,
            make_df(spark, batch, "id int, seq int, is_delete boolean"),
            f"day-{day}",
            _SPEC,
        )
        for change in batch:
            latest_by_key[change[0]] = max(change, latest_by_key.get(change[0], change))
        assert to_multiset(table.with_deletes()) == to_multiset(latest_by_key.values())


def test_scd2_splits_hot_key_and_small_merge_scans_base_once_without_shuffle(
    spark, path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    table = KeyedTable(spark, path, ["id"], unique=False)
    namespace = Namespace(spark, "test_history", f"{path}-names")
    changes_df = cdc.prepare_changes(
        spark.range(1000).selectExpr("if(id % 3 = 0, 0, id) AS id", "id AS seq"), _SPEC
    )
    writers.merge_history(table, changes_df.filter("seq != 600"), "load", _SPEC)
    assert (
        layout.compute_file_statistics(spark.read.parquet(*table.folders()), [])
        .first()
        .largest_file_rows
        < 200
    )

    with session_settings(spark, _NO_BROADCAST_CONFIG | {HOT_KEY_ROWS_SETTING: "50"}):
        with executed_plans(spark) as merge_plans:
            writers.merge_history(
                table, changes_df.filter("seq IN (600, 601)"), "late", _SPEC
            )
        namespace.publish(table)
        with executed_plans(spark) as read_plans:
            direct_rows = to_multiset(table.read())
            catalog_rows = to_multiset(spark.table(namespace.qualified(table.name)))

    for plans, expected_scan_count in ((merge_plans, 1), (read_plans, 2)):
        fragments = [
            fragment
            for plan in plans
            for fragment in get_plan_fragments_above_scans(plan, of="-load")
        ]
        assert len(fragments) == expected_scan_count and not any(
            "Exchange" in fragment for fragment in fragments
        )
    assert any("_slice" in plan for plan in merge_plans)
    assert (
        direct_rows
        == catalog_rows
        == to_multiset(cdc.build_scd2_history(changes_df, _SPEC))
    )


def test_compaction_preserves_column_added_by_another_writer(spark, path):
    table = AppendTable(spark, path)
    table.append(spark.range(1), "first")
    AppendTable(spark, path).append(
        spark.range(1).selectExpr("id", "'new' AS note"), "second"
    )

    table.compact(rows_per_file=10)

    assert to_multiset(AppendTable(spark, path).read()) == to_multiset(
        [(0, None), (0, "new")]
    )
