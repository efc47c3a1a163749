"""Spark session creation, performance tuning and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A run generates several hundred classes, and continuous mode reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_LISTING_TASKS = 16

_tuning_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create a tuned one. Jobs produce the same results in any session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("ledgerfold").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_tuning_defaults(spark)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply the tuning defaults to a caller-owned session until the context exits.

    Streaming queries started inside the context keep these settings because they run in a cloned session.
    """
    with _tuning_lock:
        applied_keys = _apply_tuning_defaults(spark)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _apply_tuning_defaults(spark: SparkSession) -> list[str]:
    """Apply performance defaults to unset configs and return their keys. None of them affects query results."""
    listing_parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    defaults = {
        # Unlike legacy INT96, this encoding provides the statistics that let scans skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # With an isolated class loader, every streaming query would recompile all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # By default, parallel file listing uses one task per path, and task startup takes longer than the listing.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        # Parsing a change file costs far more than opening it, so tasks are balanced mainly by bytes.
        "spark.sql.files.openCostInBytes": "1m",
        # Use a shuffled hash join to avoid sorting the ledger when the build side's partitions are small.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, waiting for all to finish before raising the first failure."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
