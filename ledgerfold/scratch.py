"""Scratch storage shared by all executors, and helpers for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import TimestampType

from ledgerfold.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a folder that is accessible to all executors and outlives the application."""
    return _get_scratch_root(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like `new_scratch_path`, but the folder is deleted when the context exits."""
    scratch_root = _get_scratch_root(spark)
    with scratch_root.temporary(f"{purpose}-") as name:
        yield scratch_root / name


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Like `new_scratch_path`, but the folder is created immediately and deleted when the application exits."""
    scratch_root = _get_scratch_root(spark)
    return scratch_root / scratch_root.until_exit(f"{purpose}-")


def _get_scratch_root(spark: SparkSession) -> Folder:
    return Folder(
        spark,
        f"{_get_shared_folder(spark).rstrip('/')}/{spark.sparkContext.applicationId}",
    )


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a session-scoped temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_root = Folder(spark, f"file://{tempfile.gettempdir()}")
    sc.setCheckpointDir(temp_root / temp_root.until_exit("ledgerfold-"))
    return sc.getCheckpointDir()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that skips costly dictionary encoding for timestamps, which rarely repeat."""
    timestamp_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    return rows.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in timestamp_columns}
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics for choosing join strategies. The files are deleted when the application exits.
    """
    return _stored(rows, create_temp_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but the files are deleted when the context exits."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield _stored(rows, folder)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    parquet_writer(rows).mode("append").save(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
