"""Tests for data quality rules with warn, drop and fail actions."""

import pytest

from ledgerfold.operators import quality
from ledgerfold.operators.quality import Action, Rule, RuleCount, RuleViolationError
from tests.support import to_multiset, make_df

RULES = [
    Rule("has_id", "id IS NOT NULL"),
    Rule("positive", "amount > 0", Action.DROP),
    Rule("small", "amount < 100", Action.DROP, scope="kind != 'bulk'"),
    Rule("known", "kind IN ('cash', 'bulk')", Action.FAIL),
]


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [
            (1, 5, "cash", "a"),
            (None, 500, "bulk", "a"),
            (None, None, "cash", "a"),
            (4, -1, "other", "a"),
            (5, 500, "cash", "b"),
            (6, 500, None, "b"),
        ],
        "id int, amount int, kind string, file string",
    )


def test_null_counts_as_violation_and_fail_rules_skip_dropped_rows(rows):
    assert quality.count_violations(rows, RULES) == [
        RuleCount("has_id", "warn", 6, 2),
        RuleCount("positive", "drop", 6, 2),
        RuleCount("small", "drop", 4, 2),
        RuleCount("known", "fail", 3, 1),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(rows):
    quarantined_df = quality.get_quarantined_rows(rows, RULES)

    assert to_multiset(quarantined_df.select("id", "rule_name")) == to_multiset(
        [(None, "positive"), (4, "positive"), (5, "small")]
    )
    assert to_multiset(quality.filter_valid_rows(rows, RULES)) + to_multiset(
        quarantined_df.drop("rule_name")
    ) == to_multiset(rows)


def test_only_fail_rule_violations_raise(rows):
    with pytest.raises(RuleViolationError, match=r"payments breaks known \(1 rows\)"):
        quality.enforce_fail_rules("payments", quality.count_violations(rows, RULES))
    quality.enforce_fail_rules(
        "payments", quality.count_violations(rows.filter("file = 'a'"), RULES)
    )


def test_downgraded_fail_rules_count_same_rows_without_raising(rows):
    counts = quality.count_violations(rows, quality.downgrade_fail_rules(RULES))

    assert counts[-1] == RuleCount("known", "warn", 3, 1)
    quality.enforce_fail_rules("payments", counts)


def test_chained_rules_check_only_rows_that_pass_first_stage(rows):
    rules = quality.chain_rules(RULES[1:2], [RULES[0]])

    assert quality.count_violations(rows, rules)[-1] == RuleCount(
        "has_id", "warn", 4, 1
    )


def test_each_file_is_validated_independently(rows):
    validation_df = quality.validate_groups(rows, RULES, by="file").select(
        "file", "row_count", "broken_rules", "accepted"
    )

    assert to_multiset(validation_df) == to_multiset(
        [("a", 4, [], True), ("b", 2, ["known"], False)]
    )


def test_quality_report_lists_all_rules_for_empty_input(rows):
    assert to_multiset(
        quality.build_quality_report(rows.filter("false"), RULES)
    ) == to_multiset((rule.name, rule.action, 0, 0) for rule in RULES)


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Rule("has_id", "id IS NOT NULL", "ignore")
