"""Example-based tests for detecting and repairing data quality issues in the feeds."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from ledgerfold.banking import arrivals, audits, schemas, screening
from ledgerfold.banking.feeds import ACCOUNTS, TRANSACTIONS
from ledgerfold.banking.run import BankingRun
from ledgerfold.functions.utc import instant
from ledgerfold.operators.timeline import HOT_KEY_ROWS_SETTING
from ledgerfold.plans import checks
from ledgerfold.plans.extract import SNAPSHOT_TIME, Extract
from tests.banking.changes import (
    make_account_change,
    books,
    make_customer_change,
    make_transaction_change,
)
from tests.support import to_multiset, executed_plans, make_df, session_settings


def test_feed_gap_ends_at_heartbeat_or_extends_to_as_of_time(spark):
    changes = [
        make_account_change(1, 1, at=f"2024-01-01T{time}")
        for time in ("00:30", "01:30", "05:00", "23:00")
    ]
    heartbeat = {"op_type": "H", "source_ts": instant("2024-01-01T04:15")}
    rows_by_feed = {
        "alive": [*changes, heartbeat, {}],
        "dead": [changes[0], changes[-1]],
        "empty": [],
    }
    feeds = {
        name: make_df(spark, rows, ACCOUNTS.raw_schema)
        for name, rows in rows_by_feed.items()
    }

    assert to_multiset(
        arrivals.find_feed_gaps(feeds, timedelta(hours=1), instant("2024-01-01T06:00"))
    ) == to_multiset(
        [
            (
                "alive",
                datetime(2024, 1, 1, 1, 30),
                datetime(2024, 1, 1, 4, 15),
                9900,
                False,
            ),
            ("dead", datetime(2024, 1, 1, 0, 30), datetime(2024, 1, 1, 6), 19800, True),
            ("empty", None, datetime(2024, 1, 1, 6), None, True),
        ]
    )


def test_changes_with_equal_op_ts_are_ordered_by_source_ts(spark, either_timeline):
    def make_lifecycle(key, delete_millis, insert_millis):
        millis_by_op = {"D": delete_millis, "I": insert_millis}
        source_ts_by_op = {
            op: millis and instant(f"2024-01-02T00:00:00.{millis}")
            for op, millis in millis_by_op.items()
        }
        tied_changes = [
            make_account_change(key, 1, op=op, at="2024-01-02", source_ts=ts)
            for op, ts in source_ts_by_op.items()
        ]
        return [
            make_account_change(key, 1),
            *tied_changes,
            make_account_change(key, 1, op="U", at="2024-01-03"),
        ]

    changes = [
        *make_lifecycle(1, "100", "200"),
        *make_lifecycle(2, "200", "100"),
        *make_lifecycle(3, "100", None),
        *make_lifecycle(4, "100", "100"),
    ]

    violations_df = arrivals.find_lifecycle_violations(
        ACCOUNTS, make_df(spark, changes, ACCOUNTS.raw_schema)
    )

    assert to_multiset(violations_df.select("record_id", "finding")) == to_multiset(
        [(2, "LOST_DELETE"), (2, "LOST_INSERT")]
    )


def test_change_with_invalid_op_or_null_timestamp_is_unusable_not_lost(
    spark, either_timeline
):
    changes = [
        make_account_change(key, 1, op="U", at="2024-01-02") for key in (1, 2, 3)
    ]
    changes += [
        make_account_change(1, 1, op="i"),
        make_account_change(2, 1, op_ts=None),
        make_account_change(3, 1, op="i", at="2024-01-03"),
    ]
    changes += [
        make_account_change(4, 1, op=op, at=f"2024-01-0{day}")
        for day, op in enumerate("IdII", 1)
    ]

    violations_df = arrivals.find_lifecycle_violations(
        ACCOUNTS, make_df(spark, changes, ACCOUNTS.raw_schema)
    )

    assert to_multiset(violations_df.select("record_id", "finding")) == to_multiset(
        [
            (1, "UNUSABLE_INSERT"),
            (2, "UNUSABLE_INSERT"),
            (3, "LOST_INSERT"),
            (4, "UNUSABLE_DELETE"),
            (4, "LOST_DELETE"),
        ]
    )


def test_detects_lost_inserts_and_deletes_from_subsequent_changes(spark):
    ops_by_key = {1: "IUDI", 2: "UU", 3: "II", 4: "IDD"}
    changes = [
        make_account_change(key, 1, op=op, at=f"2024-01-0{day}")
        for key in ops_by_key
        for day, op in enumerate(ops_by_key[key], 1)
    ]

    violations_df = arrivals.find_lifecycle_violations(
        ACCOUNTS, make_df(spark, changes * 2, ACCOUNTS.raw_schema)
    )

    findings_df = violations_df.select("record_id", "finding")
    assert to_multiset(findings_df) == to_multiset(
        [(2, "LOST_INSERT"), (3, "LOST_DELETE"), (4, "LOST_INSERT")]
    )


def test_lifecycle_check_scales_shuffle_partitions_with_input_size(spark):
    changes_df = spark.range(80_000).selectExpr(
        "if(id < 40000, 0, id div 4) AS account_id",
        "timestamp_seconds(id) AS op_ts",
        "timestamp_seconds(id) AS source_ts",
        "if(id IN (0, 20000) OR id > 40000 AND id % 4 = 0, 'I', 'U') AS op_type",
    )

    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "2000"}), executed_plans(
        spark
    ) as plans:
        violations = to_multiset(
            arrivals.find_lifecycle_violations(ACCOUNTS, changes_df).select(
                "record_id", "finding"
            )
        )

    assert violations == to_multiset([(0, "LOST_DELETE"), (10_000, "LOST_INSERT")])
    key_partition_counts, key_ts_partition_counts = (
        [
            int(num_partitions)
            for num_partitions in re.findall(
                rf"Exchange hashpartitioning\({columns}, (\d+)\)", "".join(plans)
            )
        ]
        for columns in (r"account_id#\w+", r"account_id#\w+, op_ts#\w+")
    )
    # The other shuffle on account_id carries only one row per slice of the hot key.
    assert max(key_partition_counts) >= 18 and min(key_ts_partition_counts) >= 18


def test_corrections_reconcile_accounts_with_snapshot(spark, settings):
    run = BankingRun(spark, settings)
    flows = run.flows[ACCOUNTS]
    table = run.tables.silver(ACCOUNTS)
    flows.apply_once(
        make_df(
            spark,
            [make_account_change(key, 1) for key in (1, 2, 3)],
            ACCOUNTS.raw_schema,
        ),
        "feed",
    )
    snapshot_df = make_df(
        spark,
        [
            make_account_change(1, 1, status=" active"),
            make_account_change(2, 9, "5"),
            make_account_change(4, 1),
        ],
        schemas.ACCOUNT,
    )

    corrections_df = audits.build_account_corrections(
        snapshot_df, table.read(), instant("2024-02-01")
    )
    flows.apply_once(corrections_df.drop("blocked_by"), "corrections")

    assert to_multiset(corrections_df.select("account_id", "op_type")) == to_multiset(
        [(2, "U"), (3, "D"), (4, "I")]
    )
    assert audits.reconcile_accounts(snapshot_df, table.read()).count() == 0


def test_only_blocked_accounts_remain_mismatched_after_corrections(
    spark, settings, data_root
):
    extract = Extract(spark, str(data_root / "sf0.1"))
    run = BankingRun(spark, settings)
    run.flows[ACCOUNTS].apply_once(
        extract.raw(ACCOUNTS).filter(col("op_ts") < lit(SNAPSHOT_TIME)), "feed"
    )
    corrections_df = checks.account_snapshot_corrections(spark, extract.folder)

    run.flows[ACCOUNTS].apply_once(
        corrections_df.filter("blocked_by IS NULL").drop("blocked_by"), "corrections"
    )

    blocked_df = corrections_df.filter(
        "blocked_by = 'valid_balance' AND (balance >= 0) IS NOT TRUE"
    )
    mismatches_df = audits.reconcile_accounts(
        extract.snapshot(ACCOUNTS), run.tables.silver(ACCOUNTS).read()
    )
    assert to_multiset(mismatches_df.select("account_id")) == to_multiset(
        blocked_df.select("account_id")
    )
    assert 0 < blocked_df.count() < corrections_df.count()


def test_orphan_reason_is_first_unresolved_foreign_key(spark):
    customers = [
        make_customer_change(1),
        make_customer_change(2),
        make_customer_change(2, "D", "2024-02-01"),
        make_customer_change(3, "D"),
    ]
    accounts = [
        make_account_change(1, 1),
        make_account_change(2, 2),
        make_account_change(3, 3),
        make_account_change(4, None),
        make_account_change(5, 1, op="D"),
    ]
    datasets = books(
        spark,
        customers,
        accounts,
        [make_transaction_change(1, key) for key in (1, 2, 3, 4, 5, 6, None)],
    )

    orphans_df = audits.find_orphan_transactions(
        datasets.ledger, datasets.account_changes, datasets.customer_changes
    )

    assert dict(orphans_df.select("account_id", "reason").collect()) == {
        2: "CUSTOMER_DELETED",
        3: "CUSTOMER_UNKNOWN",
        4: "NO_CUSTOMER_ID",
        5: "ACCOUNT_DELETED",
        6: "ACCOUNT_UNKNOWN",
        None: "NO_ACCOUNT_ID",
    }


def test_repair_requires_well_formed_rescued_data_and_preserves_existing_values(spark):
    # The malformed values are synthetic.
    rescued_data = [
        '{"amount":"-$1,234.5"}',
        '{"amount":12}',
        '{"amount":"1.005"}',
        '{"amount":"7"} x',
        '{"Amount":"7"}',
    ]
    changes = [
        make_transaction_change(key, 1, None, _rescued_data=text)
        for key, text in enumerate(rescued_data)
    ]
    changes.append(
        make_transaction_change(
            9, 1, "10", _rescued_data='{"amount":"99","channel":""}'
        )
    )

    repaired_df = screening.repair_transactions(
        make_df(spark, changes, TRANSACTIONS.raw_schema)
    )

    assert to_multiset(
        repaired_df.select("transaction_id", "amount", "amount_repaired", "channel")
    ) == to_multiset([(0, Decimal("-1234.50"), True, None), (9, 10, False, "")])
