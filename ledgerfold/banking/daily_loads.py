"""Replay an archived feed in daily batches to measure the cost of each incremental merge."""

import json
import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.banking.feeds import TRANSACTIONS, Feed
from ledgerfold.banking.run import BankingRun
from ledgerfold.folders import Folder
from ledgerfold.functions import utc

_FLOW_NAME = "daily"


def apply_daily_batches(run: BankingRun, feed: Feed, raw: DataFrame) -> None:
    """Append typed changes to the raw history in one batch per UTC load date, and merge each into silver separately.

    Batches run in date order, and the table is up to date after each merge. A rerun processes only new dates.
    """
    if feed is TRANSACTIONS:
        raise ValueError(
            "The ledger is appended to, not merged, so the next update would add these rows again"
        )
    raw_table = run.tables.raw(feed)
    flows = run.flows[feed]
    log_dir = _log_folder(run, feed)
    raw_table.append_each(raw, utc.day("_load_timestamp").cast("string"))

    def merge_batch(load_day_df: DataFrame, batch_label: str) -> None:
        ((load_day,),), start_time = load_day_df.collect(), time.monotonic()
        flows.apply_once(flows.carried(raw_table.read(load_day)), batch_label)
        if not log_dir.holds(f"{batch_label}.json"):
            entry = {
                "batch": batch_label,
                "load_day": load_day,
                "seconds": time.monotonic() - start_time,
            }
            log_dir.write_text(f"{batch_label}.json", json.dumps(entry))

    runner = replace(flows.runner, interval=None)
    runner.start(
        raw_table.label_stream(one_at_a_time=True),
        flows.silver_table(),
        merge_batch,
        name=_FLOW_NAME,
    ).wait()


def read_merge_log(run: BankingRun, feed: Feed) -> DataFrame:
    """Return each merge's `load_day`, input row count (`rows`) and duration (`seconds`)."""
    log_dir = _log_folder(run, feed)
    log_dir.make()
    timings = run.spark.read.schema("batch string, load_day date, seconds double").json(
        log_dir.path
    )
    row_counts = (
        run.tables.silver(feed)
        .quality_log()
        .groupBy("batch")
        .agg(F.max("checked_rows").alias("rows"))
    )
    return timings.join(row_counts, "batch").select("load_day", "rows", "seconds")


def _log_folder(run: BankingRun, feed: Feed) -> Folder:
    table = run.tables.silver(feed)
    return Folder(run.spark, table.root / f"timings-{table.generation}")
