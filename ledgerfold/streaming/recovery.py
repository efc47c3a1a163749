"""Fault injection: stop a flow before its checkpoint commit to verify that a restart loses or duplicates no rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from ledgerfold.sources.tables import Table
from ledgerfold.streaming.flows import AfterWriteHook


class PlannedStop(Exception):
    """Injected failure that stops a flow between writing a batch and committing its checkpoint."""


def stop_after_write(table_name: str) -> AfterWriteHook:
    """Return an `after_write` hook that raises `PlannedStop` once a batch is written to the given table."""

    def inject_failure(table: Table, batch_id: int) -> None:
        if table.name == table_name:
            raise PlannedStop(f"Stopped after writing batch {batch_id} of {table_name}")

    return inject_failure


@contextmanager
def stopping(table: Table) -> Iterator[AfterWriteHook]:
    """Yield a `stop_after_write` hook and suppress its `PlannedStop`. Raise if a batch is written without a stop."""
    initial_labels = table.labels()
    try:
        yield stop_after_write(table.name)
    except PlannedStop:
        return
    if table.labels() != initial_labels:
        raise RuntimeError(
            f"The drill proves nothing: {table.name} was written, but its flow was not stopped"
        )
