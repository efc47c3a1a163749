"""Flows: checkpointed streaming queries that write to a table and can be stopped safely at any point.

Spark replays any micro-batch that is not committed to the checkpoint. To keep writes idempotent, each
batch is labelled `<flow>-<batch id>`, and tables skip labels that they have already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.folders import Folder
from ledgerfold.session import tuned
from ledgerfold.sources.tables import AppendTable, Table

BatchWriter = Callable[[DataFrame, str], object]
AfterWriteHook = Callable[[Table, int], None]


class Flow:
    """A handle to a started streaming query. Batch writer errors are re-raised without Spark's wrapper."""

    def __init__(self, query: StreamingQuery, failures: list[Exception]):
        self.query = query
        self._failures = failures

    def wait(self) -> None:
        """Block until the query terminates, as an `availableNow` query does once its input is processed."""
        self._block(self.query.awaitTermination)

    def catch_up(self) -> None:
        """Block until all available input has been written. The query keeps running."""
        self._block(self.query.processAllAvailable)

    def stop(self) -> None:
        """Stop the query immediately. An in-flight batch is replayed on restart."""
        self.query.stop()

    def _block(self, wait_fn: Callable[[], object]) -> None:
        try:
            wait_fn()
        except StreamingQueryException:
            if self._failures:
                raise self._failures[0] from None
            raise


@dataclass(frozen=True)
class FlowChain:
    """Running flows in dependency order, upstream first."""

    flows: Sequence[Flow]

    def catch_up(self) -> None:
        """Block until all available input has been processed by every flow."""
        for flow in self.flows:
            flow.catch_up()

    def check(self) -> None:
        """Raise the first failure, if any flow has failed."""
        for flow in self.flows:
            if not flow.query.isActive:
                flow.wait()


@dataclass(frozen=True)
class FlowRunner:
    """Runs flows with shared checkpoint and trigger settings.

    Without an `interval`, a flow processes the available input and terminates; with one, it keeps polling.
    `after_write` is called with the table and batch ID before Spark commits the checkpoint.
    With `batch_by_batch`, a flow that reads a table processes one source batch per trigger instead of all pending ones.
    """

    checkpoints: str
    interval: str | None = None
    after_write: AfterWriteHook | None = None
    batch_by_batch: bool = False

    def append(
        self, stream_df: DataFrame, target: AppendTable, name: str = "main"
    ) -> Flow:
        """Start or resume a flow that appends the stream's rows unchanged."""
        target.declare(stream_df.schema)
        return self.start(stream_df, target, target.append, name=name)

    def follow(
        self,
        source: AppendTable,
        target: Table,
        batch_writer: BatchWriter,
        name: str = "main",
    ) -> Flow:
        """Start or resume a flow that incrementally processes a source table's batches.

        Only batch labels are streamed. The data is read with a batch scan using the source's schema at
        that time, and compacted rows are never reprocessed as new data.
        """

        def write_source_batches(labels_df: DataFrame, label: str) -> None:
            if source_labels := [row.label for row in labels_df.collect()]:
                batch_writer(source.read(*source_labels), label)

        return self.start(
            source.label_stream(self.batch_by_batch),
            target,
            write_source_batches,
            name=name,
        )

    def start(
        self,
        stream_df: DataFrame,
        target: Table,
        batch_writer: BatchWriter,
        *,
        name: str = "main",
    ) -> Flow:
        """Start or resume the flow `name`, which writes to the target by calling `batch_writer(batch_df, label)`."""
        checkpoint_dir = Folder(
            target.spark, f"{self.checkpoints}/{target.name}-{target.generation}-{name}"
        )
        _validate_checkpoint_consistency(checkpoint_dir, target, name)
        failures: list[Exception] = []

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                batch_writer(batch_df, f"{name}-{batch_id}")
                if self.after_write:
                    self.after_write(target, batch_id)
            except Exception as exc:
                failures.append(exc)
                raise

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_writer = stream_df.writeStream.foreachBatch(write_batch).trigger(
            **trigger
        )
        with tuned(stream_df.sparkSession):
            return Flow(
                stream_writer.start(checkpointLocation=checkpoint_dir.path), failures
            )


def _validate_checkpoint_consistency(
    checkpoint_dir: Folder, target: Table, flow_name: str
) -> None:
    """Raise if a flow's checkpoint is missing while its output exists, or vice versa."""
    if not checkpoint_dir.names("offsets") and any(
        label.rpartition("-")[0] == flow_name for label in target.labels()
    ):
        raise RuntimeError(
            f"{target.name} holds batches of the flow {flow_name}, but its progress is missing from {checkpoint_dir.path}. "
            "New batches would be taken for repeats; restore it or reset the table."
        )
    if target.is_new and any(
        name.isdigit() for name in checkpoint_dir.names("commits")
    ):
        raise RuntimeError(
            f"{checkpoint_dir.path} records finished batches, but the rows are missing from {target.name}. "
            "They would not be written again; restore them or reset the table."
        )
