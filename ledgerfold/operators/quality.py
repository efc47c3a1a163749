"""Data quality rules: count violations, drop or quarantine invalid rows, or reject an update."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from ledgerfold.functions.sql import string


class Action(str, Enum):
    """The action to take when a rule is violated."""

    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that every row in scope should satisfy. A null result is a violation.

    Rules are applied as an ordered list. Warn and drop rules check every row in their scope, so one row
    can violate several. A fail rule skips rows removed by the drop rules listed before it.
    """

    name: str
    condition: str
    action: Action = Action.WARN
    scope: str = "true"

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    def only_where(self, scope: str) -> "Rule":
        """Return a copy of the rule restricted to rows that also match the SQL condition `scope`."""
        return replace(self, scope=f"({self.scope}) AND ({scope})")

    @property
    def violated(self) -> str:
        """A SQL predicate that is true for rows that violate the rule and false otherwise."""
        return f"(({self.scope}) IS TRUE AND ({self.condition}) IS NOT TRUE)"


class RuleCount(NamedTuple):
    """The checked and failed row counts for one rule."""

    rule_name: str
    rule_action: str
    checked_rows: int
    failed_rows: int


class RuleViolationError(Exception):
    """Raised when an update is rejected for violating at least one fail rule."""

    def __init__(self, dataset: str, violations: Sequence[RuleCount]):
        self.dataset = dataset
        self.broken = list(violations)
        details = ", ".join(
            f"{count.rule_name} ({count.failed_rows} rows)" for count in violations
        )
        super().__init__(f"The update of {dataset} breaks {details}")


def drop_rules_predicate(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate for rows that pass all drop rules, in a form that allows predicate pushdown."""
    conditions = [
        f"({rule.condition})" if rule.scope == "true" else f"NOT {rule.violated}"
        for rule in rules
        if rule.action is Action.DROP
    ]
    return " AND ".join(conditions) or "true"


def fail_rules_predicate(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate for rows that violate no fail rule."""
    return (
        " AND ".join(
            f"NOT {rule.violated}"
            for rule in _scope_fail_rules(rules)
            if rule.action is Action.FAIL
        )
        or "true"
    )


def chain_rules(
    first_stage: Sequence[Rule], second_stage: Sequence[Rule]
) -> list[Rule]:
    """Combine two stages of rules into one list. The second stage checks only rows that the first does not drop."""
    return [
        *first_stage,
        *(rule.only_where(drop_rules_predicate(first_stage)) for rule in second_stage),
    ]


def downgrade_fail_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules with each fail rule converted to a warn rule that checks the same rows."""
    return [
        replace(rule, action=Action.WARN) if rule.action is Action.FAIL else rule
        for rule in _scope_fail_rules(rules)
    ]


def _scope_fail_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Restrict each fail rule to the rows that pass the preceding drop rules."""
    return [
        (
            rule.only_where(drop_rules_predicate(rules[:index]))
            if rule.action is Action.FAIL
            else rule
        )
        for index, rule in enumerate(rules)
    ]


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all drop rules."""
    return df.filter(drop_rules_predicate(rules))


def first_violated_drop_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first drop rule that a row violates, or null if the row passes."""
    name_exprs = [
        f"if({rule.violated}, {string(rule.name)}, NULL)"
        for rule in rules
        if rule.action is Action.DROP
    ]
    return expr(f"coalesce({', '.join([*name_exprs, 'string(NULL)'])})")


def get_quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the full rows that `filter_valid_rows` excludes, each with the `rule_name` that dropped it."""
    return df.withColumn("rule_name", first_violated_drop_rule(rules)).filter(
        "rule_name IS NOT NULL"
    )


def rule_counts_agg(rules: Sequence[Rule]) -> Column:
    """Build the `rule_counts` aggregate, an array with one struct of `RuleCount` fields per rule."""
    count_exprs = [
        f"struct({string(rule.name)} AS rule_name, '{rule.action.value}' AS rule_action, "
        f"count_if({rule.scope}) AS checked_rows, count_if({rule.violated}) AS failed_rows)"
        for rule in _scope_fail_rules(rules)
    ]
    return expr(f"array({', '.join(count_exprs)})").alias("rule_counts")


def parse_rule_counts(result: Mapping) -> list[RuleCount]:
    """Convert a collected or observed `rule_counts_agg` result to `RuleCount` tuples."""
    return [RuleCount(*count) for count in result["rule_counts"]]


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> list[RuleCount]:
    """Count checked and failed rows for all rules in a single pass."""
    return parse_rule_counts(df.agg(rule_counts_agg(rules)).first())


def build_quality_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row of counts per rule and group, without dropping rows or raising on violations."""
    return (
        df.groupBy(*by)
        .agg(rule_counts_agg(rules))
        .select("*", inline("rule_counts"))
        .drop("rule_counts")
    )


def validate_groups(df: DataFrame, rules: Sequence[Rule], by: str) -> DataFrame:
    """Validate each group, such as one input file, as a separate update.

    Returns each group's `row_count`, `rule_counts`, violated fail rules (`broken_rules`) and `accepted` flag.
    """
    violated_rules_sql = "filter(rule_counts, rule -> rule.rule_action = 'fail' AND rule.failed_rows > 0).rule_name"
    return (
        df.groupBy(by)
        .agg(F.count("*").alias("row_count"), rule_counts_agg(rules))
        .selectExpr(
            "*",
            f"{violated_rules_sql} AS broken_rules",
            f"size({violated_rules_sql}) = 0 AS accepted",
        )
    )


def enforce_fail_rules(dataset: str, counts: Sequence[RuleCount]) -> None:
    """Raise `RuleViolationError` if any fail rule was violated."""
    violations = [
        count
        for count in counts
        if count.rule_action == Action.FAIL and count.failed_rows
    ]
    if violations:
        raise RuleViolationError(dataset, violations)
