"""Configuration for a banking pipeline run."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from pathlib import Path

from ledgerfold.banking.feeds import FEEDS
from ledgerfold.functions import utc


@dataclass(frozen=True)
class Settings:
    """Paths and options for a run. Directories may be on any Hadoop-compatible file system.

    storage: the root directory, with one subdirectory per table.
    checkpoints: the checkpoint directory for the streaming flows.
    sources: the landing directory of each feed, keyed by name: customers, accounts or transactions.
    namespace: the catalog database in which the tables are published.
    clock: a fixed time for processing timestamps and "today". By default each batch uses the system time.
    interval: the trigger interval in always-on mode, such as "30 seconds". A file passes through
        three flows, so it reaches silver within about three intervals.
    max_bytes_per_batch: splits a large backlog into separately checkpointed batches of about this many bytes.
    optimize_writes: shuffle before each write to get fewer, larger files. Always on for the three silver tables.
    rows_per_file: the maximum number of rows per compacted file.
    carry_new_fields: propagate columns added to a raw table to the cleaned and silver tables.
    key_only_deletes: exempt deletes from the drop rules, for a source whose deletes contain only the key.
    stop_on_failure: whether a fail rule violation stops the run. If not, it is only counted.
    """

    storage: str
    checkpoints: str
    sources: Mapping[str, str] = field(default_factory=dict)
    namespace: str = "banking"
    clock: datetime | None = None
    interval: str | None = None
    max_bytes_per_batch: int | None = None
    optimize_writes: bool = False
    rows_per_file: int = 1_000_000
    carry_new_fields: bool = True
    key_only_deletes: bool = False
    stop_on_failure: bool = True

    def __post_init__(self) -> None:
        if self.clock is not None and self.clock.tzinfo is None:
            raise ValueError("clock needs a time zone")
        max_bytes = self.max_bytes_per_batch
        if max_bytes is not None and not (isinstance(max_bytes, int) and max_bytes > 0):
            raise ValueError("max_bytes_per_batch must be a positive whole number")
        if not (isinstance(self.rows_per_file, int) and self.rows_per_file > 0):
            raise ValueError("rows_per_file must be a positive whole number")
        if unknown_feeds := sorted(set(self.sources) - {feed.name for feed in FEEDS}):
            raise ValueError(f"sources names unknown feeds: {', '.join(unknown_feeds)}")

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a JSON object keyed by field name. `clock` is an ISO timestamp."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not isinstance(config, dict):
            raise ValueError("the settings must be a JSON object")
        if config.get("clock"):
            config["clock"] = utc.instant(config["clock"])
        return cls(**config)

    def now(self) -> datetime:
        """Return the fixed `clock` if set, otherwise the current UTC time."""
        return self.clock or datetime.now(timezone.utc)
