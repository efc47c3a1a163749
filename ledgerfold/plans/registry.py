"""Registry of built-in jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import analyses, changes, checks, ingest, layers, runs, upkeep

Job = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in (runs, layers, ingest, checks, changes, upkeep, analyses)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
