"""Command-line interface: `python -m ledgerfold <command>`."""

import argparse
import json
import signal
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from threading import Event

from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerfold.banking import day_end, quarantine
from ledgerfold.banking.feeds import ACCOUNTS, FEEDS
from ledgerfold.banking.monitors import MONITORS, EnrichedTransactions
from ledgerfold.banking.run import BankingRun
from ledgerfold.banking.settings import Settings
from ledgerfold.functions import utc
from ledgerfold.operators.quality import RuleViolationError
from ledgerfold.plans.registry import JOBS
from ledgerfold.session import build_session
from ledgerfold.sources.snapshot import ExportedSource, JdbcSource
from ledgerfold.sources.tables import MissingTableError

_DEFAULT_INTERVAL = "1 minute"

# Large enough to show every table or rule.
_MAX_DISPLAY_ROWS = 100


def _run(arguments: argparse.Namespace, interval: str | None = None) -> BankingRun:
    return BankingRun(build_session(), replace(arguments.settings, interval=interval))


def _cmd_update(arguments: argparse.Namespace) -> None:
    _run(arguments).update()


def _cmd_serve(arguments: argparse.Namespace) -> None:
    run = _run(arguments, arguments.settings.interval or _DEFAULT_INTERVAL)
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    run.serve(stop_event, arguments.report_seconds)


def _cmd_full_refresh(arguments: argparse.Namespace) -> None:
    print("Reset and rebuilt:", ", ".join(sorted(_run(arguments).full_refresh())))


def _cmd_recover(arguments: argparse.Namespace) -> None:
    _run(arguments).recover().orderBy(desc("refused_at"), "_file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_replay(arguments: argparse.Namespace) -> None:
    report_changes_df = quarantine.replay(
        _run(arguments),
        arguments.key_only_deletes or arguments.settings.key_only_deletes,
    )
    report_changes_df.groupBy("report", "change_kind").count().orderBy(
        "report", "change_kind"
    ).show(truncate=False)


def _cmd_compact(arguments: argparse.Namespace) -> None:
    _run(arguments).tables.compact().show(truncate=False)


def _cmd_day_end(arguments: argparse.Namespace) -> None:
    warehouse = _run(arguments).tables
    warehouse.control_totals(day_end.run_day_end(warehouse)).drop("money_total").show(
        truncate=False
    )


def _cmd_seed(arguments: argparse.Namespace) -> None:
    if arguments.export:
        source = ExportedSource(arguments.export)
    else:
        primary_keys = {feed.name: feed.key for feed in FEEDS}
        source = JdbcSource(
            arguments.jdbc_url, primary_keys, properties=arguments.jdbc_properties
        )
    _run(arguments).seed(source, arguments.taken_at)


def _cmd_monitor(arguments: argparse.Namespace) -> None:
    run = _run(arguments)
    monitor = MONITORS[arguments.name](run.spark, run.settings)
    if isinstance(monitor, EnrichedTransactions):
        monitor.refresh_context(
            run.tables.silver(ACCOUNTS).read(),
            run.tables["customer_summary_gold"].read(),
        )
    monitor.follow(run.tables.raw(monitor.feed)).wait()
    if arguments.compact:
        monitor.compact()
    monitor.read().show()


def _tables(arguments: argparse.Namespace) -> None:
    warehouse = _run(arguments).tables
    warehouse.publish()
    warehouse.inventory().orderBy("dataset").show(_MAX_DISPLAY_ROWS, truncate=False)


def _cmd_quality(arguments: argparse.Namespace) -> None:
    group_columns = ["dataset", "rule_name", "rule_action"]
    aggregations = (F.sum(name).alias(name) for name in ("checked_rows", "failed_rows"))
    _run(arguments).tables.quality_log().groupBy(*group_columns).agg(
        *aggregations
    ).orderBy(*group_columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _cmd_superseded(arguments: argparse.Namespace) -> None:
    for path in _run(arguments).tables.superseded():
        print(path)


def _cmd_list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _cmd_run_job(arguments: argparse.Namespace) -> None:
    result_df = JOBS[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _file_argument(loader: Callable[[Path], object]) -> Callable[[str], object]:
    """Return an argparse type that loads a file and reports failures as usage errors."""

    def load_file(path: str) -> object:
        try:
            return loader(Path(path))
        except (OSError, TypeError, ValueError) as exc:
            raise argparse.ArgumentTypeError(f"cannot use {path}: {exc}") from exc

    return load_file


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Keep the banking warehouse up to date."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    update = add_command(
        "update",
        _cmd_update,
        "take the files that have arrived through every table, then stop",
    )
    serve = add_command(
        "serve",
        _cmd_serve,
        "keep the flows running and the reports fresh until interrupted",
    )
    refresh = add_command(
        "full-refresh",
        _cmd_full_refresh,
        "rebuild every derived table from the raw history",
    )
    recover = add_command(
        "recover",
        _cmd_recover,
        "set aside the customer files that break a fail rule, and finish the update",
    )
    replay = add_command(
        "replay",
        _cmd_replay,
        "repair dropped changes, and apply those that pass the rules now",
    )
    compact = add_command(
        "compact", _cmd_compact, "rewrite the appended tables into few files"
    )
    end_of_day = add_command(
        "day-end",
        _cmd_day_end,
        "run the append flows and the audits on the stored tables",
    )
    seed = add_command(
        "seed", _cmd_seed, "land a snapshot of the source database as inserts"
    )
    monitor = add_command(
        "monitor",
        _cmd_monitor,
        "bring a monitor's table up to date with the raw history",
    )
    tables = add_command(
        "tables", _tables, "publish the tables in the catalog and list them"
    )
    quality = add_command(
        "quality",
        _cmd_quality,
        "show how many rows each rule has checked and how many violated it",
    )
    superseded = add_command(
        "superseded",
        _cmd_superseded,
        "list the folders that no table reads, for a storage clean-up",
    )
    add_command("jobs", _cmd_list_jobs, "list the ready-made jobs")
    job = add_command("job", _cmd_run_job, "run a ready-made job on an extract")

    settings_type = _file_argument(Settings.from_file)
    write_commands = (
        update,
        serve,
        refresh,
        recover,
        replay,
        compact,
        end_of_day,
        seed,
        monitor,
    )
    for command in (*write_commands, tables, quality, superseded):
        command.add_argument(
            "--settings",
            required=True,
            type=settings_type,
            help="a JSON file of run settings",
        )

    serve.add_argument(
        "--report-seconds",
        type=float,
        default=900,
        help="pause between report refreshes",
    )

    seed.add_argument(
        "--taken-at",
        required=True,
        type=utc.instant,
        help="the ISO time of the snapshot",
    )
    source_group = seed.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--export",
        help="the path of each table's Parquet export, with {table} for its name",
    )
    source_group.add_argument("--jdbc-url", help="the source database")
    properties_type = _file_argument(
        lambda path: json.loads(path.read_text(encoding="utf-8"))
    )
    seed.add_argument(
        "--jdbc-properties",
        type=properties_type,
        default={},
        help="a JSON file of connection properties",
    )

    replay.add_argument(
        "--key-only-deletes",
        action="store_true",
        help="also admit deletes that carry only a key",
    )

    monitor.add_argument("name", choices=MONITORS)
    monitor.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, compact the tables that it appends to",
    )

    job.add_argument(
        "name", choices=JOBS, metavar="name", help="one of those that `jobs` lists"
    )
    job.add_argument("--data", required=True, help="the folder of the extract")
    job.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if an update violates a fail rule, or a table or directory is missing."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (RuleViolationError, MissingTableError, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
