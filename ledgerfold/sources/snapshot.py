"""Bootstrap CDC feeds from a full snapshot of the source database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from ledgerfold.folders import Folder
from ledgerfold.functions import json_lines
from ledgerfold.session import run_concurrently

_JSON_FORMAT = json_lines.EXACT_TIMESTAMP_OPTIONS | {"lineSep": "\n"}


class Source(Protocol):
    """A database or database export whose tables can be read by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ExportedSource:
    """Tables exported as files. `path` has a `{table}` placeholder."""

    path: str
    format: str = "parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.format).load(self.path.replace("{table}", table))


@dataclass(frozen=True)
class JdbcSource:
    """Live database tables read in parallel over JDBC, range-partitioned by numeric primary key.

    Each partition is read in a separate transaction, so use a replica that is paused at the snapshot time.
    """

    url: str
    primary_keys: Mapping[str, str]
    connections: int = 32
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        primary_key = self.primary_keys[table]
        properties = dict(self.properties)
        bounds_query = f"(SELECT MIN({primary_key}) AS lowest, MAX({primary_key}) AS highest FROM {table}) extent"
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        return spark.read.jdbc(
            self.url,
            table,
            column=primary_key,
            lowerBound=min_key or 0,
            upperBound=(max_key or 0) + 1,
            numPartitions=self.connections,
            properties=properties,
        )


def as_inserts(snapshot_df: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Convert snapshot records to CDC insert events timestamped at `snapshot_time`."""
    return snapshot_df.withColumns(
        {
            "op_type": lit("I"),
            "op_ts": lit(snapshot_time),
            "source_ts": lit(snapshot_time),
        }
    )


def land_tables(
    spark: SparkSession,
    source: Source,
    landing_paths: Mapping[str, str],
    snapshot_time: datetime,
) -> dict[str, DataFrame]:
    """Concurrently write each table in `landing_paths` to its landing directory. See `land_snapshot`."""

    def land_table(table: str) -> DataFrame:
        return land_snapshot(
            source.read(spark, table), landing_paths[table], snapshot_time
        )

    return dict(zip(landing_paths, run_concurrently(spark, land_table, landing_paths)))


def land_snapshot(
    snapshot_df: DataFrame, landing_path: str, snapshot_time: datetime
) -> DataFrame:
    """Write a source table to its feed's landing directory as JSON insert events, and read them back.

    The files are committed atomically, and only if their line count matches the source row count.
    A snapshot that already exists is not rewritten.
    """
    spark = snapshot_df.sparkSession
    inserts_df = as_inserts(snapshot_df, snapshot_time)
    root = Folder(spark, landing_path)
    snapshot_name = f"snapshot-{int(snapshot_time.timestamp())}"
    if not root.holds(snapshot_name):
        with root.staged(snapshot_name) as staging_path:
            observation = Observation()
            inserts_df.observe(observation, count("*").alias("rows")).write.options(
                **_JSON_FORMAT
            ).json(staging_path)
            written_count = spark.read.text(staging_path, lineSep="\n").count()
            if written_count != observation.get["rows"]:
                raise RuntimeError(
                    f"The source gave {observation.get['rows']} rows, but {written_count} were written to {landing_path}"
                )
    return spark.read.schema(inserts_df.schema).json(root / snapshot_name)
