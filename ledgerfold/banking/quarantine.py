"""Quarantine the changes rejected by drop rules, repair them, and replay those that then pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, monotonically_increasing_id

from ledgerfold.banking import screening
from ledgerfold.banking.feeds import FEEDS, Feed
from ledgerfold.banking.run import BankingRun
from ledgerfold.banking.schemas import ENTRY
from ledgerfold.functions import utc
from ledgerfold.operators import quality
from ledgerfold.operators.combine import diff_snapshots, union_with_labels
from ledgerfold.operators.records import RESCUED_DATA_COLUMN
from ledgerfold.scratch import materialized
from ledgerfold.session import run_concurrently

# Report name -> (key columns, count column, amount column), used to summarize changed rows.
_REPORTS = {
    "customer_summary_gold": (["customer_id"], "total_accounts", "total_balance"),
    "daily_transaction_summary_gold": (
        ["transaction_date", "account_type", "transaction_type"],
        "transaction_count",
        "total_amount",
    ),
    "customer_behavior_gold": (
        ["customer_id"],
        "total_transactions",
        "total_transaction_amount",
    ),
}


class Quarantine:
    """Manages one feed's quarantine table and its log of released changes."""

    def __init__(self, run: BankingRun, feed: Feed):
        self._run, self._feed = run, feed
        self.dropped = run.tables[f"{feed.entity}_quarantine"]
        self.released = run.tables[f"{feed.entity}_released"]

    def catch_up(self) -> None:
        """Quarantine the changes in unprocessed raw batches that violate the run's drop rules."""
        flows = self._run.flows[self._feed]

        def write_batch(raw: DataFrame, label: str) -> None:
            # Temporarily rename the rescued data column: cleaning drops it for customers, but repairs need it.
            changes = self._feed.normalized(
                flows.carried(raw).withColumnRenamed(RESCUED_DATA_COLUMN, "_kept")
            )
            rules = self._rules(self._run.settings.key_only_deletes)
            rejected_rows = quality.get_quarantined_rows(
                changes, rules
            ).withColumnRenamed("_kept", RESCUED_DATA_COLUMN)
            entry_id = concat_ws("-", lit(label), monotonically_increasing_id())
            self.dropped.append(rejected_rows.withColumn(ENTRY, entry_id), label)

        flows.runner.follow(
            self._run.tables.raw(self._feed), self.dropped, write_batch
        ).wait()

    def held(self) -> DataFrame:
        """Return the changes still in quarantine, each with the `rule_name` that rejected it."""
        rejected_rows = self.dropped.read()
        replay_labels = self.released.labels()
        return (
            rejected_rows.join(self.released.read(*replay_labels), ENTRY, "left_anti")
            if replay_labels
            else rejected_rows
        )

    def release(self, key_only_deletes: bool) -> None:
        """Repair quarantined changes, log those that now pass every drop rule, and apply them to the silver table."""
        if not self.dropped.is_new:
            repaired = screening.repair_from_rescued_data(
                self._feed, self.held().drop("rule_name")
            ).drop(*self._feed.raw_only)
            rules = self._rules(key_only_deletes)
            with materialized(
                quality.filter_valid_rows(repaired, rules), "admitted"
            ) as valid_rows:
                if self._run.settings.stop_on_failure:
                    # Leave changes that violate a fail rule in quarantine, since they would abort the run.
                    valid_rows = valid_rows.filter(quality.fail_rules_predicate(rules))
                if not valid_rows.isEmpty():
                    self.released.append(
                        valid_rows, f"replay-{len(self.released.labels())}"
                    )
        self._run.flows[self._feed].apply_released()

    def _rules(self, key_only_deletes: bool) -> list[quality.Rule]:
        return screening.business_rules(
            self._feed, utc.today(self._run.settings.now()), key_only_deletes
        )


def replay(run: BankingRun, key_only_deletes: bool = True) -> DataFrame:
    """Release eligible quarantined changes in all feeds, refresh the reports, and return the changed report rows.

    Silver and gold end up as if the released changes had passed validation originally. Replay is idempotent.
    """
    before = {name: run.tables[name].read() for name in _REPORTS}

    def release_feed(feed: Feed) -> None:
        quarantine = Quarantine(run, feed)
        quarantine.catch_up()
        quarantine.release(key_only_deletes)

    run_concurrently(run.spark, release_feed, FEEDS)
    run.refresh_reports()
    after = {name: run.tables[name].read() for name in _REPORTS}
    report_diffs = union_with_labels(
        "report",
        {name: _diff_report(name, before[name], after[name]) for name in _REPORTS},
    )
    key_columns = dict.fromkeys(key for keys, _, _ in _REPORTS.values() for key in keys)
    return report_diffs.select(
        "report",
        *key_columns,
        "change_kind",
        "old_count",
        "new_count",
        "old_amount",
        "new_amount",
    )


def _diff_report(report_name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    keys, count_column, amount_column = _REPORTS[report_name]
    return diff_snapshots(
        old, new, keys, old.drop(*keys, "last_updated").columns
    ).selectExpr(
        *keys,
        "difference AS change_kind",
        *(f"{side}.{count_column} AS {side}_count" for side in ("old", "new")),
        *(f"{side}.{amount_column} AS {side}_amount" for side in ("old", "new")),
    )
