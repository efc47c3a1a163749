"""Tests for streaming flows and their batch writers under interruptions, replays and late-arriving data."""

import os
import shutil
import tempfile
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from ledgerfold.operators import cdc
from ledgerfold.operators.quality import Action, Rule, RuleViolationError
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.landing import stream_lines
from ledgerfold.sources.tables import AppendTable
from ledgerfold.streaming import writers
from ledgerfold.streaming.flows import FlowRunner
from ledgerfold.streaming.recovery import PlannedStop, stop_after_write, stopping
from tests.support import to_multiset, make_df, land_json_file


@pytest.fixture
def table(spark, tmp_path) -> AppendTable:
    return AppendTable(spark, str(tmp_path / "target"))


def run_append_flow(table, tmp_path, progress="progress", **runner_kwargs):
    lines_df = stream_lines(table.spark, str(tmp_path / "in")).select("_line")
    FlowRunner(str(tmp_path / progress), **runner_kwargs).append(lines_df, table).wait()


def test_batch_written_but_not_checkpointed_is_not_duplicated(table, tmp_path):
    land_json_file(tmp_path / "in", "1.json", "a", "a")
    with pytest.raises(PlannedStop):
        run_append_flow(table, tmp_path, after_write=stop_after_write("target"))

    land_json_file(tmp_path / "in", "2.json", "b")
    run_append_flow(table, tmp_path)

    assert to_multiset(table.read()) == to_multiset(zip("aab"))
    assert table.labels() == ["main-0", "main-1"]


def test_fault_injection_raises_if_flow_was_not_stopped(table, tmp_path):
    land_json_file(tmp_path / "in", "1.json", "a")
    with stopping(table) as stop_hook:
        run_append_flow(table, tmp_path, after_write=stop_hook)

    land_json_file(tmp_path / "in", "2.json", "b")
    with pytest.raises(RuntimeError, match="not stopped"), stopping(table):
        run_append_flow(table, tmp_path)


def test_current_lagging_and_new_consumers_read_exactly_once_across_compaction(
    spark, table, tmp_path
):
    def run_consumer(name):
        target = AppendTable(spark, str(tmp_path / name))
        FlowRunner(str(tmp_path / "progress")).follow(
            table, target, target.append
        ).wait()
        return to_multiset(target.read())

    table.append(spark.range(0, 2), "a")
    run_consumer("lagging")
    table.append(spark.range(2, 4), "b")
    run_consumer("current")
    table.compact(rows_per_file=100)
    for folder in table.superseded():
        shutil.rmtree(folder.removeprefix("file:"))
    table.append(spark.range(9), "a")
    table.append(spark.range(4, 5).selectExpr("id", "'new' AS note"), "c")

    expected = to_multiset([(0, None), (1, None), (2, None), (3, None), (4, "new")])
    assert (
        to_multiset(table.read())
        == run_consumer("current")
        == run_consumer("lagging")
        == run_consumer("new")
        == expected
    )


def test_ingests_file_with_old_modification_time(table, tmp_path):
    land_json_file(tmp_path / "in", "new.json", "a")
    run_append_flow(table, tmp_path)

    land_json_file(tmp_path / "in", "restored.json", "b")
    os.utime(tmp_path / "in" / "restored.json", (1e9, 1e9))
    run_append_flow(table, tmp_path)

    assert to_multiset(table.read()) == to_multiset(zip("ab"))


def test_flow_fails_to_start_if_checkpoint_or_target_data_is_missing(
    spark, table, tmp_path
):
    land_json_file(tmp_path / "in", "1.json", "a")
    run_append_flow(table, tmp_path)

    with pytest.raises(RuntimeError, match="progress is missing"):
        run_append_flow(table, tmp_path, progress="elsewhere")
    with pytest.raises(RuntimeError, match="rows are missing"):
        run_append_flow(
            AppendTable(spark, str(tmp_path / "elsewhere" / "target")), tmp_path
        )


def test_batch_violating_fail_rule_is_logged_and_not_appended(spark, table):
    rules = [
        Rule("positive", "id > 0", Action.DROP),
        Rule("small", "id < 5", Action.FAIL),
    ]
    writers.validate_and_append(table, spark.range(3), "good", rules)

    with pytest.raises(RuleViolationError, match="small"):
        writers.validate_and_append(table, spark.range(7), "bad", rules)

    assert to_multiset(table.read()) == to_multiset([(1,), (2,)])
    assert to_multiset(
        table.quality_log().filter("batch = 'bad'").drop("batch")
    ) == to_multiset([("positive", "drop", 7, 1), ("small", "fail", 6, 2)])


@pytest.mark.parametrize(
    ("new_fields", "expected"),
    [
        ("typed", [(1, None, None), (2, None, 5), (3, '{"points":"many"}', None)]),
        ("strings", [(1, None, None), (2, None, "5"), (3, None, "many")]),
        ("rescued", [(1, None), (2, '{"points":"5"}'), (3, '{"points":"many"}')]),
    ],
)
def test_new_field_evolves_schema_unless_in_rescue_mode(
    spark, tmp_path, new_fields, expected
):
    for index, record in enumerate(
        [{"id": 1}, {"id": 2, "points": 5}, {"id": 3, "points": "many"}]
    ):
        land_json_file(tmp_path / "in", f"{index}.json", record)
        table = AppendTable(spark, str(tmp_path / "raw"))
        table.declare(StructType.fromDDL("id bigint"))
        write_batch = partial(
            writers.append_json, table, stamps={}, new_fields=new_fields
        )
        FlowRunner(str(tmp_path / "progress")).start(
            stream_lines(spark, str(tmp_path / "in")), table, write_batch
        ).wait()

    assert to_multiset(table.read().drop("_file_name")) == to_multiset(expected)


@pytest.mark.parametrize(
    "most_hashes", [0, 100], ids=["large batches", "small batches"]
)
def test_deduplicates_rows_across_batches(spark, tmp_path, monkeypatch, most_hashes):
    monkeypatch.setattr(writers, "_MAX_BROADCAST_HASHES", most_hashes)
    table = AppendTable(spark, str(tmp_path / "unique"), partition_by=["month"])
    batches = [
        [(1, 1), (1, 1), (None, 1), (2, None)],
        [(3, 2)],
        [(1, 1), (None, 1), (2, None), (1, 2), (None, None)],
    ]

    for batch_id, batch in enumerate(batches):
        writers.append_deduplicated(
            table, make_df(spark, batch, "id int, month int"), f"batch-{batch_id}"
        )

    assert to_multiset(table.read()) == to_multiset(
        {row for batch in batches for row in batch}
    )


_SPEC = cdc.ChangeSpec(["key"], "seq", delete_when="value = 'gone'")
_CHANGE_STRATEGY = st.tuples(
    st.integers(0, 2), st.integers(0, 4), st.sampled_from([None, "a", "b", "gone"])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(_CHANGE_STRATEGY, min_size=3, max_size=9), min_size=3, max_size=3
    )
)
def test_incremental_merges_match_full_recompute(spark, tmp_path_factory, batches):
    folder = tempfile.mkdtemp(dir=tmp_path_factory.getbasetemp())
    current_table = KeyedTable(spark, f"{folder}/current", ["key"])
    history_table = KeyedTable(spark, f"{folder}/history", ["key"], unique=False)
    # Size the initial load so that batches of up to six changes are merged as patches and larger ones are not.
    batches = [[(key, 2, "a") for key in range(1, 61)], *batches]

    def make_changes_df(rows):
        return cdc.prepare_changes(
            make_df(spark, rows, "key int, seq int, value string"), _SPEC
        )

    for batch_id, batch in enumerate(batches):
        writers.merge_current(
            current_table, make_changes_df(batch), f"batch-{batch_id}", _SPEC
        )
        writers.merge_history(
            history_table, make_changes_df(batch), f"batch-{batch_id}", _SPEC
        )

    all_changes_df = make_changes_df([row for batch in batches for row in batch])
    assert to_multiset(current_table.read()) == to_multiset(
        cdc.build_scd1_state(all_changes_df, _SPEC)
    )
    assert to_multiset(history_table.read()) == to_multiset(
        cdc.build_scd2_history(all_changes_df, _SPEC)
    )
