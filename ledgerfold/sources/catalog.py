"""Publish tables to the Spark catalog so they can be queried by name, and list the published tables."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerfold.folders import Folder
from ledgerfold.functions.sql import identifier, string
from ledgerfold.operators.cdc import IS_DELETE
from ledgerfold.operators.combine import create_literal_df, union_by_name
from ledgerfold.sources.keyed import KeyedTable
from ledgerfold.sources.tables import BATCH_COLUMN, AppendTable, SnapshotTable, Table

# Marks a catalog entry as published by this library and records its source table and generation.
_ORIGIN_PROPERTY = "published.from"

# View properties that store the names of the backing tables and a copy of the view's comment.
_FILES = "published.files"
_COMMENT = "published.comment"

# Spark's placeholder for null in partition directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{string(name)} = {string(value)}" for name, value in properties.items()
    )


def _format_identifiers(names: list[str]) -> str:
    return ", ".join(map(identifier, names))


def _build_table_properties(table: Table) -> dict[str, str]:
    return {
        **table.properties,
        _ORIGIN_PROPERTY: f"{table.root.path}#{table.generation}",
    }


class Namespace:
    """A catalog database whose entries reference table directories without owning the data files.

    Tables are published as views, which are updated atomically and expose only the declared columns, in
    order. The external tables backing the views live in a second database with the suffix `_files`.

    Dropping a database deletes its `location`, so that directory must not contain table data.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name, self._files = (
            ".".join(map(identifier, namespace.split(".")))
            for namespace in (name, f"{name}_files")
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {string(location)}"
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._files} LOCATION {string(f'{location}_files')}"
        )
        self._turns: dict[str, Lock] = defaultdict(Lock)

    def qualified(self, table_name: str) -> str:
        """Return the qualified SQL name of a published table."""
        return f"{self.name}.{identifier(table_name)}"

    def properties(self, table_name: str) -> dict[str, str]:
        """Return a published table's properties from the catalog."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table_name)}").collect()
        )

    def publish(self, table: AppendTable | SnapshotTable | KeyedTable) -> None:
        """Create or update the table's view to reflect its current data, comment and properties."""
        table.require_columns()
        with self._turns[table.name]:
            existing_properties = self._earlier(table.name)
            if isinstance(table, KeyedTable):
                self._publish_layers(table, existing_properties)
            elif isinstance(table, AppendTable):
                self._publish_batches(table, existing_properties)
            else:
                self._publish_version(table, existing_properties)

    def inventory(self) -> DataFrame:
        """List each published `dataset` with its `table_comment`, `properties` and the `row_count` of its view."""
        tables = [
            table
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        ]
        metadata_df = create_literal_df(
            self.spark,
            [
                (table.name, table.description, self.properties(table.name))
                for table in tables
            ],
            "dataset string, table_comment string, properties map<string,string>",
        )
        row_marker_dfs = [
            self.spark.table(self.qualified(table.name)).selectExpr(
                f"{string(table.name)} AS dataset", "1 AS found"
            )
            for table in tables
        ]
        by_dataset = union_by_name(
            [metadata_df.selectExpr("dataset", "0 AS found"), *row_marker_dfs]
        ).groupBy("dataset")
        return metadata_df.join(
            by_dataset.agg(F.sum("found").alias("row_count")), "dataset"
        )

    def _earlier(self, table_name: str) -> dict[str, str]:
        """Return the existing view's properties, or `{}` if absent. Raise if this library did not publish it."""
        if not self.spark.catalog.tableExists(self.qualified(table_name)):
            return {}
        properties = self.properties(table_name)
        if _ORIGIN_PROPERTY not in properties:
            raise ValueError(
                f"{self.qualified(table_name)} exists and was not published by this library"
            )
        return properties

    def _publish_version(
        self, table: SnapshotTable, existing_properties: Mapping[str, str]
    ) -> None:
        """Publish the current version of a snapshot table."""
        partition_clause = (
            f"PARTITIONED BY ({_format_identifiers(table.partition_by)})"
            if table.partition_by
            else ""
        )
        backing_table = self._files_entry(
            table, table.schema, partition_clause, table.location
        )
        if table.partition_by and not table.is_new:
            self.spark.sql(f"ALTER TABLE {backing_table} RECOVER PARTITIONS")
        self._point_view(
            table,
            f"SELECT {_format_identifiers(table.schema.names)} FROM {backing_table}",
            [backing_table],
            existing_properties,
        )

    def _publish_batches(
        self, table: AppendTable, existing_properties: Mapping[str, str]
    ) -> None:
        """Register new batches as partitions. Directories that are already registered are not listed again."""
        columns = _format_identifiers(table.schema.names)
        parts = table.parts()
        partition_columns = [BATCH_COLUMN, *table.partition_by]
        compactions = [part for part, labels in parts.items() if part not in labels]
        partition_clause = f"PARTITIONED BY ({_format_identifiers(partition_columns)})"
        backing_table = self._files_entry(
            table, table.folder_schema(), partition_clause, table.location, *compactions
        )
        registered_batches = {
            row[0].partition("/")[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
        }
        location = Folder(self.spark, table.location)
        for batch_dir in sorted(
            {f"{BATCH_COLUMN}={part}" for part in parts} - registered_batches
        ):
            if clauses := " ".join(
                _list_partition_clauses(location, batch_dir, len(table.partition_by))
            ):
                self.spark.sql(
                    f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {clauses}"
                )
        self._point_view(
            table,
            f"SELECT {columns} FROM {backing_table}",
            [backing_table],
            existing_properties,
        )

    def _publish_layers(
        self, table: KeyedTable, existing_properties: Mapping[str, str]
    ) -> None:
        """Publish a merge-on-read view that applies the patch to the base and filters out tombstones."""
        layer_paths = table.folders()
        schema = table.schema
        visible_columns = _format_identifiers(
            [name for name in schema.names if name != IS_DELETE]
        )
        not_deleted = f"NOT {IS_DELETE}" if IS_DELETE in schema.names else "true"
        if not layer_paths:
            empty_query = (
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema.toDDL()}>>))"
            )
            self._point_view(
                table,
                f"SELECT {visible_columns} FROM ({empty_query})",
                [],
                existing_properties,
            )
            return
        buckets = table.buckets_of(layer_paths[0])
        base_table = self._files_entry(
            table, buckets.stored_schema(schema), buckets.clause, layer_paths[0]
        )
        backing_tables = relations = [base_table]
        if layer_paths[1:]:
            patch_table = self._files_entry(table, schema, "", layer_paths[1])
            bucket_columns = _format_identifiers(buckets.columns)
            patch_keys_query = (
                f"SELECT /*+ REPARTITION({buckets.count}, {bucket_columns}) */ {', '.join(['*', *buckets.each_lane])} "
                f"FROM (SELECT DISTINCT {_format_identifiers(table.keys)} FROM {patch_table})"
            )
            backing_tables, relations = [base_table, patch_table], [
                patch_table,
                f"{base_table} ANTI JOIN ({patch_keys_query}) USING ({bucket_columns})",
            ]
        query = " UNION ALL ".join(
            f"SELECT {visible_columns} FROM {relation} WHERE {not_deleted}"
            for relation in relations
        )
        self._point_view(table, query, backing_tables, existing_properties)

    def _files_entry(
        self,
        table: Table,
        schema: StructType,
        layout_clause: str,
        location: str,
        *versions: str,
    ) -> str:
        """Create an external table if needed and return its name, which changes with the definition or `versions`."""
        definition = f"({schema.toDDL()}) USING parquet {layout_clause} LOCATION {string(location)}"
        digest = hashlib.sha256(repr((definition, versions)).encode()).hexdigest()[:16]
        name = f"{self._files}.{identifier(f'{table.name}_{digest}')}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return name

    def _point_view(
        self,
        table: Table,
        query: str,
        backing_tables: list[str],
        existing_properties: Mapping[str, str],
    ) -> None:
        """Atomically set the view's query, then drop the backing tables it no longer uses."""
        view_name = self.qualified(table.name)
        sql = self.spark.sql
        properties = _build_table_properties(table) | {
            _FILES: json.dumps(backing_tables),
            _COMMENT: table.comment,
        }
        if existing_properties.get(_COMMENT) != table.comment:
            metadata_clauses = f"COMMENT {string(table.comment)} TBLPROPERTIES ({_format_properties(properties)})"
            sql(f"CREATE OR REPLACE VIEW {view_name} {metadata_clauses} AS {query}")
        else:
            sql(f"ALTER VIEW {view_name} AS {query}")
            if not properties.items() <= existing_properties.items():
                sql(
                    f"ALTER VIEW {view_name} SET TBLPROPERTIES ({_format_properties(properties)})"
                )
        for stale_table in set(json.loads(existing_properties.get(_FILES, "[]"))) - set(
            backing_tables
        ):
            sql(f"DROP TABLE IF EXISTS {stale_table}")


def _list_partition_clauses(location: Folder, path: str, depth: int) -> Iterator[str]:
    """Yield a `PARTITION ... LOCATION` clause for each partition directory `depth` levels below `path`."""
    if depth:
        for name in (name for name in location.names(path) if "=" in name):
            yield from _list_partition_clauses(location, f"{path}/{name}", depth - 1)
        return
    partition_values = (map(unquote, segment.split("=")) for segment in path.split("/"))
    partition_spec = (
        f"{identifier(name)} = {'NULL' if value == _HIVE_DEFAULT_PARTITION else string(value)}"
        for name, value in partition_values
    )
    yield f"PARTITION ({', '.join(partition_spec)}) LOCATION {string(location / path)}"
