"""Extract reader, reference dates and scratch table helpers shared by the ready-to-run jobs."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.banking.books import Books
from ledgerfold.banking.feeds import FEEDS, Feed
from ledgerfold.banking.settings import Settings
from ledgerfold.functions import utc
from ledgerfold.operators.combine import union_with_labels
from ledgerfold.scratch import new_scratch_path, temporary_folder
from ledgerfold.session import run_concurrently
from ledgerfold.sources.landing import stream_parquet
from ledgerfold.sources.replay import FeedReplay
from ledgerfold.sources.tables import AppendTable, SnapshotTable

RUN_CLOCK = utc.instant("2024-06-30T18:00:00")
TODAY = utc.today(RUN_CLOCK)
SNAPSHOT_TIME = utc.instant("2024-02-01")
FEED_START = utc.instant("2023-12-01")
FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    utc.instant(f"2024-{month:02d}-01") for month in range(2, 7)
)

_ARCHIVE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, body string"


@dataclass(frozen=True)
class Extract:
    """A directory of Parquet tables, each named `<name>.parquet`.

    <entity>_cdc       a feed's typed raw CDC history, with `_file_name` and `_load_timestamp`
    <entity>_json      a feed's landed files, archived line by line
    source_<feed>      a snapshot of the source table, taken at `SNAPSHOT_TIME`
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table in the extract."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table from the extract with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw CDC history."""
        return self.table(f"{feed.entity}_cdc", feed.raw_schema)

    def raw_stream(self, feed: Feed) -> DataFrame:
        """Read a feed's raw CDC history as a stream."""
        return stream_parquet(
            self.spark, self.path(f"{feed.entity}_cdc"), feed.raw_schema
        )

    def archive(self, feed: Feed) -> DataFrame:
        """Read the archived lines of a feed's landed files."""
        return self.table(f"{feed.entity}_json", _ARCHIVE_SCHEMA)

    def snapshot(self, feed: Feed) -> DataFrame:
        """Read the snapshot of a feed's source table."""
        return self.table(f"source_{feed.name}", feed.record)

    def books(self, key_only_deletes: bool = False) -> Books:
        """Return the datasets derived from the raw CDC histories."""
        return Books(self.raw, RUN_CLOCK, key_only_deletes)

    @contextmanager
    def replay_files(
        self, feeds: Sequence[Feed], cutoffs: Sequence[datetime] = ()
    ) -> Iterator[FeedReplay]:
        """Stage the feeds' JSON files for replay in batches. The staged files are deleted on exit."""
        with temporary_folder(self.spark, "replay") as replay_dir:
            replay = FeedReplay(self.spark, replay_dir, cutoffs)
            run_concurrently(
                self.spark,
                lambda feed: replay.hold_files(feed.name, self.archive(feed)),
                feeds,
            )
            yield replay

    @contextmanager
    def replay_loads(
        self,
        feeds: Sequence[Feed],
        cutoffs: Sequence[datetime],
        exclude_cols: Sequence[str] = (),
    ) -> Iterator[tuple[FeedReplay, dict[Feed, DataFrame]]]:
        """Stage raw CDC histories in batches by load time, and yield the replay and one stream per feed.

        Each stream reads the batches as they land. Columns in `exclude_cols` are not copied and are read as null.
        """
        with temporary_folder(self.spark, "replay") as replay_dir:
            replay = FeedReplay(self.spark, replay_dir, cutoffs)

            def stage_feed(feed: Feed) -> DataFrame:
                replay.hold_rows(
                    feed.name, self.raw(feed).drop(*exclude_cols), "_load_timestamp"
                )
                return stream_parquet(
                    self.spark, replay.folders[feed.name], feed.raw_schema
                )

            yield replay, dict(
                zip(feeds, run_concurrently(self.spark, stage_feed, feeds))
            )


def run_per_feed(spark: SparkSession, job: Callable[[Feed], DataFrame]) -> DataFrame:
    """Run a job concurrently for the three feeds, and union the results with a leading `feed` column."""
    return union_with_labels(
        "feed",
        {feed.name: df for feed, df in zip(FEEDS, run_concurrently(spark, job, FEEDS))},
    )


def create_scratch_settings(spark: SparkSession, **overrides) -> Settings:
    """Create settings for a new, empty warehouse in the shared scratch space, with the clock fixed at `RUN_CLOCK`."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    return Settings(
        storage=f"{warehouse_dir}/tables",
        checkpoints=f"{warehouse_dir}/progress",
        namespace=f"banking_{uuid.uuid4().hex[:12]}",
        clock=RUN_CLOCK,
        **overrides,
    )


def create_scratch_snapshot_table(
    spark: SparkSession, name: str, partition_by: Sequence[str] = ()
) -> SnapshotTable:
    """Create an overwritable snapshot table in the shared scratch space."""
    return SnapshotTable(
        spark, new_scratch_path(spark, name), partition_by=partition_by
    )


def create_scratch_append_table(spark: SparkSession, name: str) -> AppendTable:
    """Create an append table in the shared scratch space."""
    return AppendTable(spark, new_scratch_path(spark, name))
