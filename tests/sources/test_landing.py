"""Tests for landing directories and the initial snapshots that seed a feed."""

import gzip
from datetime import date
from decimal import Decimal
from unittest.mock import MagicMock

from ledgerfold.functions.utc import instant
from ledgerfold.operators import records
from ledgerfold.sources.landing import read_lines
from ledgerfold.sources.replay import FeedReplay
from ledgerfold.sources.snapshot import JdbcSource, as_inserts, land_snapshot
from tests.support import to_multiset, make_df, land_json_file

ARCHIVE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, body string"


def test_read_lines_tags_each_line_with_relative_file_path(spark, tmp_path):
    land_json_file(tmp_path / "2024" / "06", "a b+c%20ü.json", "one\rline")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"unpacked\n"))
    (tmp_path / "_uploading.json").write_text("not yet")

    lines_df = read_lines(spark, str(tmp_path))

    assert to_multiset(lines_df) == to_multiset(
        [("one\rline", "a b+c%20ü.json"), ("unpacked", "packed.json.gz")]
    )


def test_replay_lands_entire_file_in_batch_of_its_earliest_line(spark, tmp_path):
    january = instant("2024-01-01")
    cutoff = instant("2024-02-01")
    lines = [
        ("early/1=%.json", 1, cutoff, "a"),
        ("early/1=%.json", 2, january, "b"),
        ("_late", 1, cutoff, "c"),
    ]
    replay = FeedReplay(spark, str(tmp_path), [cutoff])
    replay.hold_files("feed", make_df(spark, lines, ARCHIVE_SCHEMA))

    landed = {
        batch_number: to_multiset(read_lines(spark, replay.folders["feed"]))
        for batch_number in replay
    }

    early_lines = [("a", "early/1=%.json"), ("b", "early/1=%.json")]
    assert landed == {
        1: to_multiset(early_lines),
        2: to_multiset([*early_lines, ("c", "_late")]),
    }


def test_land_snapshot_is_idempotent_and_round_trips_values(spark, tmp_path):
    rows = [
        (
            2**63 - 1,
            ' "a"\n\r \\ é😀 ',
            Decimal("9999999999999.99"),
            date(1900, 1, 1),
            instant("1969-12-31T23:59:59.999999"),
        ),
        (2, "", Decimal("0.00"), None, instant("2024-03-10T02:30:00.000001")),
        (3, None, None, None, None),
    ]
    source_df = make_df(
        spark,
        rows,
        "id bigint, text string, money decimal(15,2), day date, time timestamp",
    )
    snapshot_time = instant("2024-02-01")
    inserts_df = as_inserts(source_df, snapshot_time)

    landed_dfs = [
        land_snapshot(source_df, str(tmp_path), snapshot_time)
        for _ in ("first run", "retry")
    ]
    ingested_df = records.parse(read_lines(spark, str(tmp_path)), inserts_df.schema)

    assert (
        to_multiset(landed_dfs[-1])
        == to_multiset(ingested_df.select(*inserts_df.columns))
        == to_multiset(inserts_df)
    )


def test_jdbc_read_is_partitioned_by_key_range():
    spark = MagicMock()
    spark.read.jdbc.return_value.first.return_value = (10, 99)
    # The URL and password are dummy test values.
    source = JdbcSource(
        "jdbc:mysql://db.example/bank",
        {"accounts": "account_id"},
        4,
        {"password": "made-up"},
    )

    source.read(spark, "accounts")

    assert spark.read.jdbc.call_args.kwargs == {
        "column": "account_id",
        "lowerBound": 10,
        "upperBound": 100,
        "numPartitions": 4,
        "properties": {"password": "made-up"},
    }
    assert "made-up" not in repr(source)
