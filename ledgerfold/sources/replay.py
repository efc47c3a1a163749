"""Replay archived changes into landing directories to restore a feed or test a job on historical data."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json

from ledgerfold.folders import Folder
from ledgerfold.functions import json_lines
from ledgerfold.operators.combine import join_dimension
from ledgerfold.scratch import parquet_writer
from ledgerfold.session import run_concurrently
from ledgerfold.sources.landing import FILE_NAME_COLUMN


class FeedReplay:
    """Replays archived feeds in batches, split at the given cutoff times.

    `folders` maps each staged feed to its landing directory. Each iteration releases one batch for
    all feeds and yields its batch number, starting at 1.
    """

    def __init__(
        self, spark: SparkSession, path: str, cutoffs: Sequence[datetime] = ()
    ):
        self.folders: dict[str, str] = {}
        self._root = Folder(spark, path)
        self._cutoffs = sorted(cutoffs)
        self._released = 0

    def hold_files(self, feed: str, archive_df: DataFrame) -> None:
        """Stage text files from rows of `file_name`, `line_no`, `arrived_at` and `body`.

        A whole file is assigned to the batch of its earliest line. Large files are written in parallel as parts.
        """
        if self._cutoffs:
            arrivals_df = archive_df.groupBy("file_name").agg(
                F.min("arrived_at").alias("arrived_at")
            )
            archive_df = join_dimension(
                archive_df.drop("arrived_at"), arrivals_df, "file_name"
            )
        partition_columns = ["_wave", FILE_NAME_COLUMN]
        batch_index = sum(
            (
                (col("arrived_at") >= lit(cutoff)).cast("int")
                for cutoff in self._cutoffs
            ),
            lit(0),
        )
        lines_df = archive_df.select(
            batch_index.alias("_wave"),
            col("file_name").alias(FILE_NAME_COLUMN),
            "line_no",
            "body",
        )
        sorted_df = (
            lines_df.hint("rebalance", *partition_columns)
            .sortWithinPartitions(*partition_columns, "line_no")
            .drop("line_no")
        )
        sorted_df.write.partitionBy(*partition_columns).text(
            self._root / f"{feed}/held"
        )
        self._open_landing(feed)

    def hold_rows(self, feed: str, df: DataFrame, arrival_column: str) -> None:
        """Stage rows as Parquet files, batched by the timestamps in `arrival_column`, which must not be null."""

        def stage_batch(batch_index: int) -> None:
            batch_df = df
            if batch_index > 0:
                batch_df = batch_df.filter(
                    col(arrival_column) >= lit(self._cutoffs[batch_index - 1])
                )
            if batch_index < len(self._cutoffs):
                batch_df = batch_df.filter(
                    col(arrival_column) < lit(self._cutoffs[batch_index])
                )
            parquet_writer(batch_df).save(
                self._root / f"{feed}/held/_wave={batch_index}"
            )

        run_concurrently(df.sparkSession, stage_batch, range(len(self._cutoffs) + 1))
        self._open_landing(feed)

    def release(self) -> int:
        """Move the next batch into the landing directories and return its 1-based number."""
        for feed in self.folders:
            staging_path = f"{feed}/held/_wave={self._released}"
            if self._root.holds(staging_path):
                self._root.rename(staging_path, f"{feed}/landed/wave-{self._released}")
        self._released += 1
        return self._released

    def __iter__(self) -> Iterator[int]:
        while self._released <= len(self._cutoffs):
            yield self.release()

    def _open_landing(self, feed: str) -> None:
        self._root.make(f"{feed}/landed")
        self.folders[feed] = self._root / f"{feed}/landed"


def land_rows(
    df: DataFrame, fields: Sequence[str], landing_path: str, delivery_id: str
) -> None:
    """Atomically redeliver typed rows as JSON. Each `_file_name` becomes the file `<delivery_id>-<name>`."""
    lines_df = df.select(
        concat(lit(f"{delivery_id}-"), FILE_NAME_COLUMN).alias(FILE_NAME_COLUMN),
        to_json(struct(*fields), json_lines.EXACT_TIMESTAMP_OPTIONS),
    )
    with Folder(df.sparkSession, landing_path).staged(delivery_id) as staging_path:
        lines_df.hint("rebalance", FILE_NAME_COLUMN).write.partitionBy(
            FILE_NAME_COLUMN
        ).text(staging_path)
