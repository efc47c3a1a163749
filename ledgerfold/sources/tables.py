"""Parquet-backed tables with atomic writes.

Each write goes to a staging directory and is committed with a single rename. Committed data is never
modified or deleted, so a DataFrame keeps reading the snapshot it was opened on, and a failed write
leaves the table unchanged. Like streaming checkpoints, this requires a file system with atomic
directory renames.

    <table>/definition-000000.json         schema, comment and properties; the highest revision is current
    <table>/generation-0/<one per write>   data files; a reset starts the next generation
    <table>/batches-0/<one per batch>      labels of appended batches, consumed by downstream flows
    <table>/quality-0/<one per batch>      data quality rule counts for that generation, as JSON lines
"""

import json
import re
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by
from pyspark.sql.types import StringType, StructField, StructType

from ledgerfold.folders import Folder
from ledgerfold.functions.sql import identifier
from ledgerfold.operators import layout
from ledgerfold.operators.combine import create_literal_df, union_by_name
from ledgerfold.operators.quality import RuleCount
from ledgerfold.scratch import parquet_writer
from ledgerfold.sources.landing import ANY_FILE_AGE_OPTIONS

# Table properties: "false" protects a table against resets, and "true" shuffles each write into fewer files.
RESET_ALLOWED_PROPERTY = "reset.allowed"
OPTIMIZE_WRITES_PROPERTY = "optimize.writes"

BATCH_COLUMN = "_batch"

# A compacted directory is named like a batch, with a prefix that no valid label can have. A manifest file
# lists the directories it replaces, and a column stores each row's original batch label.
_COMPACTED = "_compacted-"
_REPLACES = "_replaces"
_LABEL = "_label"

_QUALITY_SCHEMA = "batch string, attempt bigint, rule_name string, rule_action string, checked_rows bigint, failed_rows bigint"


class ProtectedTableError(Exception):
    """Raised when resetting a table whose properties forbid it."""


class MissingTableError(LookupError):
    """Raised when a table is used before its schema has been defined."""


def validate_batch_label(label: str) -> str:
    """Validate that a batch label is safe to use in a directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"A label takes letters and digits, and after the first also _ . and -, unlike {label!r}"
        )
    return label


class Table(ABC):
    """Base class that manages a table's persisted definition, data quality log and resets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        comment: str = "",
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.name = self.root.path.rpartition("/")[2]
        revisions = [
            name for name in self.root.names() if name.startswith("definition-")
        ]
        self._revision = len(revisions)
        self._stored = (
            json.loads(self.root.read_text(revisions[-1])) if revisions else {}
        )
        self.generation: int = self._stored.get("generation", 0)
        self.schema = (
            StructType.fromJson(self._stored["schema"])
            if self._stored
            else StructType()
        )
        self.partition_by: list[str] = self._stored.get(
            "partition_by", list(partition_by)
        )
        self.comment: str = comment or self._stored.get("comment", "")
        self.properties: dict[str, str] = {
            **self._stored.get("properties", {}),
            **(properties or {}),
        }

    @property
    def reset_allowed(self) -> bool:
        """Whether the table's properties allow a reset."""
        return self.properties.get(RESET_ALLOWED_PROPERTY) != "false"

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written since the table was created or reset."""
        return not self._writes()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""

    def labels(self) -> list[str]:
        """Return the labels of committed batches, which are skipped if written again."""
        return []

    def require_columns(self) -> None:
        """Raise `MissingTableError` unless the table has been declared or written."""
        if not self.schema:
            raise MissingTableError(f"{self.root.path} has not been written yet")

    def declare(self, schema: StructType) -> None:
        """Persist the definition, merging new columns into the schema. Existing rows read them as null."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for field in schema:
            if (
                stored_types.get(field.name, field.dataType.simpleString())
                != field.dataType.simpleString()
            ):
                raise TypeError(
                    f"{self.name}.{field.name} is stored as {stored_types[field.name]}; reset the table first"
                )
        self._define(
            [
                *self.schema,
                *(field for field in schema if field.name not in stored_types),
            ]
        )

    def reset(self) -> None:
        """Start a new generation with no data, schema or rule counts. Flows keep one checkpoint per generation."""
        if not self.reset_allowed:
            raise ProtectedTableError(f"{self.name} has {RESET_ALLOWED_PROPERTY}=false")
        self.generation += 1
        self._define([])

    def superseded(self) -> list[str]:
        """List unused directories, including those staged by killed runs. Delete them only while no job is running."""
        prefixes = ("generation", "batches", "quality")
        stale_dirs = {
            f"{prefix}-{generation}"
            for prefix in prefixes
            for generation in range(self.generation)
        }
        return [
            self.root / name for name in self.root.names() if name in stale_dirs
        ] + self.root.drafts()

    def record_quality(self, label: str, counts: Sequence[RuleCount]) -> None:
        """Log the rule counts of a batch, whether or not the batch is then committed."""
        attempt = time.time_ns()
        lines = "".join(
            json.dumps({"batch": label, "attempt": attempt, **count._asdict()}) + "\n"
            for count in counts
        )
        self.root.write_text(
            f"quality-{self.generation}/{validate_batch_label(label)}-{attempt}.json",
            lines,
        )

    def quality_log(self) -> DataFrame:
        """Return the logged counts per `batch` and rule, using the latest attempt of a retried batch."""
        log_dir = f"quality-{self.generation}"
        if self.root.holds(log_dir):
            attempts_df = self.spark.read.schema(_QUALITY_SCHEMA).json(
                self.root / log_dir
            )
        else:
            attempts_df = create_literal_df(self.spark, [], _QUALITY_SCHEMA)
        return attempts_df.groupBy("batch", "rule_name", "rule_action").agg(
            *(
                max_by(name, "attempt").alias(name)
                for name in ("checked_rows", "failed_rows")
            )
        )

    @property
    def _rows(self) -> str:
        return f"generation-{self.generation}"

    def _writes(self) -> list[str]:
        """Return the sorted names of this generation's data directories."""
        return self.root.names(self._rows)

    def _folder(self, dir_name: str) -> str:
        return self.root / f"{self._rows}/{dir_name}"

    def _next_number(self) -> str:
        """Return the next sequence number, zero-padded so that directory names sort in write order."""
        dir_names = self._writes()
        return f"{int(dir_names[-1].partition('-')[0]) + 1 if dir_names else 0:09d}"

    def _define(self, fields: Sequence[StructField]) -> None:
        self.schema = StructType(
            [StructField(f.name, f.dataType, metadata=f.metadata) for f in fields]
        )
        definition = {
            "generation": self.generation,
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "comment": self.comment,
            "properties": dict(self.properties),
        }
        if definition != self._stored:
            self.root.write_text(
                f"definition-{self._revision:06d}.json",
                json.dumps(definition, indent=1),
            )
            self._revision, self._stored = self._revision + 1, definition

    def _write(
        self,
        rows: DataFrame,
        path: str,
        rows_per_file: int | None = None,
        file_per: str | None = None,
    ) -> None:
        """Write Parquet, repartitioning first where needed to avoid small files."""
        if file_per:
            rows = layout.repartition_by_value(rows, self.partition_by, file_per)
        elif rows_per_file:
            rows = layout.spread_for_files(rows, self.partition_by, rows_per_file)
        elif (
            self.partition_by or self.properties.get(OPTIMIZE_WRITES_PROPERTY) == "true"
        ):
            rows = rows.hint("rebalance", *self.partition_by)
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        parquet_writer(rows).save(
            path, partitionBy=self.partition_by or None, **options
        )

    def _require_same_rows(self, source_df: DataFrame, compacted_df: DataFrame) -> None:
        if not layout.have_same_rows(source_df, compacted_df):
            raise RuntimeError(
                f"Compacting {self.name} changed its rows; the old files stay in use"
            )

    def _in_declared_order(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(identifier, self.schema.names))

    def _empty(self) -> DataFrame:
        self.require_columns()
        return create_literal_df(self.spark, [], self.schema).filter("false")


class AppendTable(Table):
    """An append-only table of labelled batches. Multiple flows can append to it while others stream from it."""

    @property
    def location(self) -> str:
        """The data directory, with one subdirectory per batch."""
        return self.root / self._rows

    def labels(self) -> list[str]:
        return self.root.names(self._labels)

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.root.holds(f"{self._labels}/{validate_batch_label(label)}")

    def append(
        self, rows: DataFrame, label: str, approve: Callable[[], None] | None = None
    ) -> None:
        """Append a batch idempotently, skipping it if its label is already committed.

        `approve` is a pre-commit hook that runs after the rows are staged. It can raise to abort the write.
        """
        if self.holds(label):
            return
        if not self.root.holds(self._part(label)):
            with self.root.staged(self._part(label)) as staging_path:
                self._write(rows, staging_path)
                if approve:
                    approve()
                self.declare(rows.schema)
        self._announce(label)

    def append_each(self, rows: DataFrame, label_col: Column) -> None:
        """Append one batch per value of `label_col`, in label order, with a single pass over the rows."""
        self.declare(rows.schema)
        with self.root.temporary("_split-") as temp_dir:
            labelled_df = rows.withColumn(BATCH_COLUMN, label_col).hint(
                "rebalance", BATCH_COLUMN, *self.partition_by
            )
            parquet_writer(labelled_df).save(
                self.root / temp_dir, partitionBy=[BATCH_COLUMN, *self.partition_by]
            )
            for name in (
                name
                for name in self.root.names(temp_dir)
                if name.startswith(BATCH_COLUMN)
            ):
                if not self.holds(label := name.removeprefix(f"{BATCH_COLUMN}=")):
                    if not self.root.holds(self._part(label)):
                        self.root.rename(f"{temp_dir}/{name}", self._part(label))
                    self._announce(label)

    def read(self, *labels: str) -> DataFrame:
        """Read all rows, or only the given batches, even if they have since been compacted."""
        if not labels:
            return self._in_declared_order(self._scan(self.parts()))
        if len(labels) == 1 and self.root.holds(self._part(*labels)):
            return self._in_declared_order(self._scan(labels))
        parts, requested = self.parts(), set(labels)
        full_parts_df = self._scan(
            part for part, batches in parts.items() if batches <= requested
        )
        partial_parts = {
            part: batches & requested
            for part, batches in parts.items()
            if batches - requested
        }
        filtered_dfs = [
            self._scan([part]).filter(col(_LABEL).isin(*batches))
            for part, batches in partial_parts.items()
            if batches
        ]
        return self._in_declared_order(union_by_name([full_parts_df, *filtered_dfs]))

    def label_stream(self, one_at_a_time: bool = False) -> DataFrame:
        """Stream the batch labels. Each `label` is emitted once, oldest first, regardless of compaction."""
        self.require_columns()
        self.root.make(self._labels)
        options = ANY_FILE_AGE_OPTIONS | (
            {"maxFilesPerTrigger": "1"} if one_at_a_time else {}
        )
        return (
            self.spark.readStream.options(**options)
            .text(self.root / self._labels)
            .toDF("label")
        )

    def stream(self) -> DataFrame:
        """Stream the rows with the current schema. Skips compacted batches whose original directories were deleted."""
        self.require_columns()
        self.root.make(self._rows)
        df = (
            self.spark.readStream.schema(self.folder_schema())
            .options(**ANY_FILE_AGE_OPTIONS)
            .parquet(self.location)
        )
        return self._in_declared_order(
            df.filter(~col(BATCH_COLUMN).startswith(_COMPACTED))
        )

    def compact(self, rows_per_file: int) -> None:
        """Compact the batches into fewer files, committing only if the rows are unchanged.

        Already compacted directories are skipped if their files average at least half full.
        Flows can append concurrently.
        """

        def meets_min_fill_ratio(part: str) -> bool:
            part_df = self._scan([part])
            return 2 * part_df.count() >= rows_per_file * len(part_df.inputFiles())

        parts = self.parts()
        candidates = [
            part
            for part in parts
            if not (part.startswith(_COMPACTED) and meets_min_fill_ratio(part))
        ]
        if all(part.startswith(_COMPACTED) for part in candidates):
            return
        # Reopen the table after listing, so its schema includes any columns another writer added in these batches.
        reopened = AppendTable(self.spark, self.root.path)
        source_df = (
            reopened._scan(candidates)
            .withColumn(_LABEL, coalesce(_LABEL, BATCH_COLUMN))
            .drop(BATCH_COLUMN)
        )
        with self.root.staged(
            self._part(f"{_COMPACTED}{uuid.uuid4().hex}")
        ) as staging_path:
            self._write(source_df, staging_path, rows_per_file)
            self._require_same_rows(
                source_df,
                self.spark.read.schema(source_df.schema).parquet(staging_path),
            )
            if not self.parts().keys() >= set(candidates):
                raise RuntimeError(f"Another job has compacted {self.name} meanwhile")
            replaced = sorted(
                set(candidates).union(*(parts[part] for part in candidates))
            )
            Folder(self.spark, staging_path).write_text(_REPLACES, "\n".join(replaced))

    def parts(self) -> dict[str, set[str]]:
        """Map each active `_batch` partition value to the labels of the batches it contains."""
        names = [name.removeprefix(f"{BATCH_COLUMN}=") for name in self._writes()]
        compacted = (name for name in names if name.startswith(_COMPACTED))
        manifests = {
            name: self.root.read_text(f"{self._part(name)}/{_REPLACES}").split()
            for name in compacted
        }
        replaced = set().union(*manifests.values())
        return {
            name: {
                label
                for label in manifests.get(name, [name])
                if not label.startswith(_COMPACTED)
            }
            for name in names
            if name not in replaced
        }

    def superseded(self) -> list[str]:
        existing_dirs = self._writes()
        active_dirs = {f"{BATCH_COLUMN}={part}" for part in self.parts()}
        return super().superseded() + [
            self._folder(name) for name in existing_dirs if name not in active_dirs
        ]

    def folder_schema(self) -> StructType:
        """Return the schema Spark reads from `location`: data columns followed by partition columns."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        partition_fields = [self.schema[name] for name in self.partition_by]
        return StructType(
            [*data_fields, StructField(BATCH_COLUMN, StringType()), *partition_fields]
        )

    @property
    def _labels(self) -> str:
        return f"batches-{self.generation}"

    def _announce(self, label: str) -> None:
        self.root.write_text(f"{self._labels}/{label}", label)

    def _part(self, name: str) -> str:
        return f"{self._rows}/{BATCH_COLUMN}={name}"

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        self.require_columns()
        schema = self.folder_schema().add(_LABEL, StringType())
        if paths := [self.root / self._part(part) for part in parts]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.location)
                .parquet(*paths)
            )
        return create_literal_df(self.spark, [], schema).filter("false")


class SnapshotTable(Table):
    """A table that is fully replaced on each refresh."""

    @property
    def location(self) -> str:
        """The directory of the current version."""
        return self.root / "/".join([self._rows, *self._writes()[-1:]])

    @property
    def version(self) -> str:
        """The identifier of the current snapshot, which changes with every refresh."""
        return "-".join([str(self.generation), *self._writes()[-1:]])

    def replace(
        self,
        rows: DataFrame,
        *,
        rows_per_file: int | None = None,
        file_per: str | None = None,
        approve: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically commit a new snapshot and read it back. The previous snapshot stays current on failure.

        `rows_per_file` limits the file size, and `file_per` writes each value of a column to its own
        file. `approve` is a pre-commit hook that receives the staged rows and can raise to abort the write.
        """
        with self.root.staged(f"{self._rows}/{self._next_number()}") as staging_path:
            self._write(rows, staging_path, rows_per_file, file_per)
            if approve:
                approve(self.spark.read.schema(rows.schema).parquet(staging_path))
            self.declare(rows.schema)
        return self.read()

    def read(self) -> DataFrame:
        if not self.root.holds(self._rows):
            return self._empty()
        return self._in_declared_order(
            self.spark.read.schema(self.schema).parquet(self.location)
        )

    def compact(
        self, rows_per_file: int, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Rewrite this table's rows, or `source_df`, into fewer files, committing only if the rows are unchanged."""
        input_df = self.read() if source_df is None else source_df
        return self.replace(
            input_df,
            rows_per_file=rows_per_file,
            approve=partial(self._require_same_rows, input_df),
        )

    def superseded(self) -> list[str]:
        return super().superseded() + [
            self._folder(name) for name in self._writes()[:-1]
        ]
