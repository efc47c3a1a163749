"""Data quality checks on the feeds: violation counts, rejected values, file validation and record repair."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    when,
)

from ledgerfold.banking import schemas, silver
from ledgerfold.banking.feeds import CUSTOMERS, TRANSACTIONS, Feed, birth_date_rules
from ledgerfold.functions import json_lines
from ledgerfold.operators import quality
from ledgerfold.operators.combine import join_dimension
from ledgerfold.operators.quality import Action, Rule
from ledgerfold.operators.records import RESCUED_DATA_COLUMN
from ledgerfold.sources.tables import AppendTable

# The column that each drop rule validates.
_COLUMN_BY_RULE = {
    "valid_email": "email",
    "valid_dob": "date_of_birth",
    "valid_balance": "balance",
    "valid_amount": "amount",
}

_REPAIRABLE_COLUMNS = (
    "amount",
    "balance",
    "transaction_date",
    "date_of_birth",
    "opened_date",
)


def business_rules(
    feed: Feed, today: date, key_only_deletes: bool = False
) -> list[Rule]:
    """Chain a feed's bronze and silver rules over its normalized changes, keeping each rule's row scope."""
    chained_rules = quality.chain_rules(
        feed.cleaning_rules(key_only_deletes), silver.rules(feed, today)
    )
    return [
        rule for rule in chained_rules if rule.name != feed.spec.placement_rule.name
    ]


def count_rule_violations(feed: Feed, raw_df: DataFrame, today: date) -> DataFrame:
    """Count checked and failed rows per rule in a single pass, labeled with the `dataset` the rule applies to."""
    is_bronze_rule = col("rule_name").isin([rule.name for rule in feed.rules])
    dataset = when(is_bronze_rule, f"{feed.entity}_bronze_clean").otherwise(
        f"{feed.entity}_silver"
    )
    return quality.build_quality_report(
        feed.normalized(raw_df), business_rules(feed, today)
    ).select(dataset.alias("dataset"), "*")


def get_rejected_values(feed: Feed, quarantine_df: DataFrame) -> DataFrame:
    """Return each quarantined change with the rule it violated and the rejected value as a string."""
    column_by_rule = {
        rule: column
        for rule, column in _COLUMN_BY_RULE.items()
        if column in feed.record.names
    }
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN string({column})"
        for rule, column in column_by_rule.items()
    )
    return quarantine_df.selectExpr(
        "rule_name",
        f"{feed.key} AS record_id",
        f"CASE rule_name {when_clauses} END AS bad_value",
        "op_type",
        "op_ts",
        "_file_name",
    )


def find_files_violating_fail_rules(
    feed: Feed, raw_df: DataFrame, today: date, key_only_deletes: bool = False
) -> DataFrame:
    """Return the `_file_name` and `broken_rules` of each file that would fail a run on its own."""
    validation_df = quality.validate_groups(
        feed.normalized(raw_df),
        business_rules(feed, today, key_only_deletes),
        by="_file_name",
    )
    return validation_df.filter("NOT accepted").select("_file_name", "broken_rules")


def ingest_valid_files(
    raw_df: DataFrame, today: date, target: AppendTable, log: AppendTable, label: str
) -> None:
    """Append customer files that pass all fail rules, each as a unit, and log every file's validation result."""
    ordered_rules = sorted(
        [*CUSTOMERS.rules, *birth_date_rules(today)],
        key=lambda rule: rule.action is Action.FAIL,
    )
    rules = [
        rule.only_where(f"op_type IN {CUSTOMERS.operations}") for rule in ordered_rules
    ]
    log.append(quality.validate_groups(raw_df, rules, by="_file_name"), label)
    accepted_files_df = log.read(label).filter("accepted").select("_file_name")
    valid_df = quality.filter_valid_rows(CUSTOMERS.normalized(raw_df), rules)
    target.append(
        join_dimension(valid_df, accepted_files_df, "_file_name", "left_semi"), label
    )


def build_file_validation_report(
    validation_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return each customer file's validation result with its actual row count in the target table."""
    published_counts_df = published_df.groupBy("_file_name").agg(
        count("*").alias("found")
    )
    failed_rows_sql = "map_from_arrays(rule_counts.rule_name, rule_counts.failed_rows)"
    return validation_df.join(published_counts_df, "_file_name", "left").selectExpr(
        "_file_name AS file_name",
        "row_count",
        f"{failed_rows_sql}['valid_timestamp'] AS missing_timestamps",
        f"{failed_rows_sql}['adult_customers'] AS minors",
        "accepted",
        "coalesce(found, 0) AS published_rows",
    )


def _get_rescued_field(name: str) -> Column:
    return when(
        isnotnull(RESCUED_DATA_COLUMN),
        json_lines.extract_string_fields(RESCUED_DATA_COLUMN)[name],
    )


def _day_first_to_iso_sql(expr: str, time_pattern: str = "") -> str:
    pattern = rf"r'\A(\d\d)/(\d\d)/(\d{{4}})({time_pattern})\z'"
    return (
        f"regexp_replace(regexp_extract({expr}, {pattern}, 0), {pattern}, '$3-$2-$1$4')"
    )


def repair_from_rescued_data(feed: Feed, changes_df: DataFrame) -> DataFrame:
    """Fill null amounts, balances and dates from the rescued data, where it can be parsed.

    Accepts monetary values with $ signs and commas, and day-first dates. Non-null values are never overwritten.
    """
    parse_sql_by_type = {
        schemas.MONEY: r"regexp_extract(translate(_text, '$,', ''), r'\A-?[\d.]+\z', 0)",
        schemas.DATE: _day_first_to_iso_sql("_text"),
        schemas.TIME: _day_first_to_iso_sql("_text", r" \d\d:\d\d:\d\d"),
    }
    for field in (field for field in feed.record if field.name in _REPAIRABLE_COLUMNS):
        parsed_value = F.expr(
            json_lines.lossless_cast_sql(
                parse_sql_by_type[field.dataType], field.dataType
            )
        )
        # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
        rescued_text = explode(
            array(when(isnull(field.name), _get_rescued_field(field.name)))
        )
        changes_df = changes_df.withColumn("_text", rescued_text).withColumn(
            field.name, coalesce(field.name, parsed_value)
        )
    return changes_df.drop("_text")


def repair_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the transaction changes with an amount, date or `channel` recovered from their rescued data.

    All columns are preserved so that the rows can be replayed.
    """
    column_by_flag = {"amount_repaired": "amount", "date_repaired": "transaction_date"}
    candidates_df = (
        raw_df.filter(isnotnull(RESCUED_DATA_COLUMN))
        .withColumn("channel", explode(array(_get_rescued_field("channel"))))
        .withColumns({flag: isnull(column) for flag, column in column_by_flag.items()})
    )
    return (
        repair_from_rescued_data(TRANSACTIONS, candidates_df)
        .withColumns(
            {
                flag: col(flag) & isnotnull(column)
                for flag, column in column_by_flag.items()
            }
        )
        .filter("amount_repaired OR date_repaired OR channel IS NOT NULL")
    )
