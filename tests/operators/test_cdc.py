"""Test the CDC operators against worked examples and a pure-Python replay of the change feed."""

import random
from collections import defaultdict

import pytest

from ledgerfold.operators import cdc
from tests.support import to_multiset, make_df

SPEC = cdc.ChangeSpec(
    ["key"], "seq", delete_when="op = 'D'", tie_breakers=["fine"], exclude=["op"]
)
SCHEMA = "key string, seq bigint, fine int, op string, value string"

# Each scenario pairs changes encoded as <op><seq><value> with the expected (value, valid_from, valid_to) versions.
SCENARIOS = {
    "update": ("I1a U3b", [("a", 1, 3), ("b", 3, None)]),
    "late change": ("I1a U3b U2c", [("a", 1, 2), ("c", 2, 3), ("b", 3, None)]),
    "delete": ("I1a D2", [("a", 1, 2)]),
    "late change behind a delete": ("I1a D3 U2b", [("a", 1, 2), ("b", 2, 3)]),
    "return": ("I1a D2 I4b", [("a", 1, 2), ("b", 4, None)]),
    "replay": ("I1a I1a", [("a", 1, None)]),
    "tie with a delete": ("I1a D2 U2b", [("a", 1, 2)]),
    "tie of values": ("U1a U1c U1", [("c", 1, None)]),
    "update without insert": ("U2b", [("b", 2, None)]),
    "update that changes nothing": ("I1a U2a", [("a", 1, 2), ("a", 2, None)]),
    "update to null": ("I1a U2", [("a", 1, 2), (None, 2, None)]),
    "delete of an unknown key": ("D1", []),
}


def make_scenario_changes(spark, **changes_by_key: str):
    rows = [
        (key, int(change[1]), None, change[0], change[2:] or None)
        for key, encoded_changes in changes_by_key.items()
        for change in encoded_changes.split()
    ]
    return cdc.prepare_changes(make_df(spark, rows, SCHEMA), SPEC)


def random_feed(seed: int, size: int = 400) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = [None, *["hot"] * 20, *map(str, range(40))]
    return [
        (
            choice(keys),
            choice([None, *range(30)]),
            choice([None, 0, 1]),
            choice("IUUD"),
            choice([None, "a", "b"]),
        )
        for _ in range(size)
    ]


def replay_feed(feed) -> dict[str, list[tuple]]:
    """Return each key's deduplicated changes as (seq, is_delete, value) tuples in sequence order."""
    valid_rows = [row for row in feed if row[0] is not None and row[1] is not None]
    changes_by_key = defaultdict(dict)
    for key, seq, _, op, value in sorted(
        valid_rows,
        key=lambda row: (
            row[1],
            -1 if row[2] is None else row[2],
            row[3] == "D",
            row[4] or "",
        ),
    ):
        changes_by_key[key][seq] = (seq, op == "D", value)
    return {key: list(changes.values()) for key, changes in changes_by_key.items()}


def build_expected_history(feed) -> list[tuple]:
    return [
        (key, value, seq, next_change[0])
        for key, changes in replay_feed(feed).items()
        for (seq, is_delete, value), next_change in zip(
            changes, [*changes[1:], (None,)]
        )
        if not is_delete
    ]


def collect_versions(history):
    return to_multiset(history.select("key", "value", "valid_from", "valid_to"))


def test_scenarios_produce_expected_history_and_state(spark, either_timeline):
    changes = make_scenario_changes(
        spark,
        **{name: encoded_changes for name, (encoded_changes, _) in SCENARIOS.items()}
    )
    expected = [
        (name, *version)
        for name, (_, history) in SCENARIOS.items()
        for version in history
    ]

    assert collect_versions(cdc.build_scd2_history(changes, SPEC)) == to_multiset(
        expected
    )
    assert to_multiset(
        cdc.build_scd1_state(changes, SPEC).select("key", "value")
    ) == to_multiset(row[:2] for row in expected if row[3] is None)


def test_history_and_state_match_python_replay(spark, either_timeline):
    feed = random_feed(seed=1)
    changes = cdc.prepare_changes(make_df(spark, feed, SCHEMA), SPEC)

    history = cdc.build_scd2_history(changes, SPEC)

    assert collect_versions(history) == to_multiset(build_expected_history(feed))
    assert to_multiset(
        history.filter("is_active").drop(*cdc.VALIDITY_COLUMNS)
    ) == to_multiset(cdc.build_scd1_state(changes, SPEC))


def test_join_as_of_returns_effective_version(spark, either_timeline):
    feed = random_feed(seed=2)
    fact_rows = [
        (key, as_of)
        for key in ("hot", "7", "unknown", None)
        for as_of in (None, *range(-1, 31), *[15] * 40)
    ]
    changes = cdc.prepare_changes(make_df(spark, feed, SCHEMA), SPEC)

    def get_effective_version(key, as_of):
        prior_changes = [
            change
            for change in replay_feed(feed).get(key, [])
            if as_of is not None and change[0] <= as_of
        ]
        return (
            (prior_changes[-1][2], prior_changes[-1][0])
            if prior_changes and not prior_changes[-1][1]
            else (None, None)
        )

    facts = make_df(spark, fact_rows, "key string, at bigint")
    joined = cdc.join_as_of(
        facts, changes, SPEC, "at", {"then": "value", "since": "seq"}
    )

    assert to_multiset(joined) == to_multiset(
        (*row, *get_effective_version(*row)) for row in fact_rows
    )


def test_log_compaction_preserves_history_from_horizon_onward(spark):
    changes = cdc.prepare_changes(make_df(spark, random_feed(seed=3), SCHEMA), SPEC)

    compacted = cdc.compact_change_log(changes, SPEC, horizon=20)

    still_valid = "valid_to IS NULL OR valid_to > 20"
    assert to_multiset(
        cdc.build_scd2_history(compacted, SPEC).filter(still_valid)
    ) == to_multiset(cdc.build_scd2_history(changes, SPEC).filter(still_valid))
    assert to_multiset(compacted.filter("seq < 20")) == to_multiset(
        cdc.get_latest_changes(changes.filter("seq < 20"), SPEC)
    )
    assert to_multiset(
        cdc.compact_change_log(compacted, SPEC, horizon=20)
    ) == to_multiset(compacted)


def test_filter_valid_at_includes_start_and_excludes_end(spark):
    history = cdc.build_scd2_history(
        make_scenario_changes(spark, kept="I1a U2b", gone="I1a D2"), SPEC
    )

    assert collect_versions(cdc.filter_valid_at(history, 2)) == to_multiset(
        [("kept", "b", 2, None)]
    )


def test_before_images_carry_forward_across_deletes(spark, either_timeline):
    images = cdc.add_before_images(
        make_scenario_changes(spark, k="I1a U2b D3 D4 I5c", first="D1 I2a"),
        SPEC,
        ["value"],
    )

    assert to_multiset(
        images.select("seq", "previous_value", "value", "after_delete")
    ) == to_multiset([(2, "a", "b", False), (5, "b", "c", True)])


def test_periods_close_on_tracked_value_change_or_delete(spark, either_timeline):
    periods = cdc.build_tracked_history(
        make_scenario_changes(spark, k="I1a U2a U3 U4 D5 I6 U7a"),
        SPEC,
        tracked=["value"],
        measured=["seq"],
    )

    assert to_multiset(periods.drop("key")) == to_multiset(
        [
            (1, 3, "a", 2, 1, 2),
            (3, 5, None, 2, 3, 4),
            (6, 7, None, 1, 6, 6),
            (7, None, "a", 1, 7, 7),
        ]
    )


def test_applied_deletes_report_prior_existence_and_reinsert_sequence(
    spark, either_timeline
):
    deletes = cdc.get_applied_deletes(
        make_scenario_changes(spark, k="D1 I2a D3 D4 U5b U6c D7"), SPEC
    )

    assert to_multiset(deletes.drop("key")) == to_multiset(
        [(1, False, 2), (3, True, 5), (4, False, 5), (7, True, None)]
    )


def test_out_of_order_requires_strictly_later_first_arrival(spark, either_timeline):
    arrivals = [
        ("k", 5, 1),
        ("k", 4, 1),
        ("k", 4, 3),
        ("k", 2, 2),
        ("k", 9, 2),
        ("k", 6, 3),
        ("k", None, 4),
    ]

    late_changes = cdc.find_out_of_order_changes(
        make_df(spark, arrivals, "key string, seq int, day int"), SPEC, arrival="day"
    )

    assert to_multiset(late_changes) == to_multiset([("k", 2, 2, 5), ("k", 6, 3, 9)])


def test_snapshot_diff_yields_inserts_updates_and_deletes(spark):
    old_snapshot = make_df(
        spark,
        [(1, "same"), (2, None), (3, "old"), (4, "gone"), (5, None)],
        "key int, value string",
    )
    new_snapshot = make_df(
        spark,
        [(1, "same"), (2, None), (3, None), (5, "set"), (6, "new")],
        "key int, value string",
    )

    assert to_multiset(
        cdc.derive_changes_from_snapshots(old_snapshot, new_snapshot, ["key"])
    ) == to_multiset(
        [(3, None, "U"), (4, "gone", "D"), (5, "set", "U"), (6, "new", "I")]
    )


def test_supports_composite_keys(spark, either_timeline):
    spec = cdc.ChangeSpec(["bank", "number"], "seq")
    feed = make_df(
        spark,
        [(1, 2, 1), (1, 2, 2), (1, 2, 3), (2, 1, 2), (2, None, 1)],
        "bank int, number int, seq int",
    )

    history = cdc.build_scd2_history(cdc.prepare_changes(feed, spec), spec).select(
        "bank", "valid_from", "valid_to"
    )

    assert to_multiset(history) == to_multiset(
        [(1, 1, 2), (1, 2, 3), (1, 3, None), (2, 2, None)]
    )


def test_scd2_history_rejects_string_sequence_column(spark):
    spec = cdc.ChangeSpec(["key"], "value")

    with pytest.raises(TypeError, match="timestamp, date or integer"):
        cdc.build_scd2_history(make_scenario_changes(spark, k="I1a"), spec)
