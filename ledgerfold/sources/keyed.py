"""Parquet tables with upserts and deletes by key, which Spark only supports for other table formats."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from ledgerfold.folders import Folder
from ledgerfold.operators.cdc import IS_DELETE, drop_deletes
from ledgerfold.operators.combine import union_by_name
from ledgerfold.scratch import cached, materialized
from ledgerfold.sources.buckets import BUCKET_COLUMN, ROWS_PER_BUCKET, Buckets
from ledgerfold.sources.tables import Table, validate_batch_label

# A batch with up to this fraction of the table's rows is merged without rewriting the table.
_SMALL_BATCH_SHARE = 0.1

_LAYERS_FILE = "_layers.json"


class LayerMetadata(NamedTuple):
    """A keyed table's base and patch layers after a merge, with the cumulative count of rows written to patches."""

    base: str
    base_rows: int
    base_columns: list[str]
    buckets: Buckets
    patch: str | None = None
    rows_patched: int = 0

    def fit_buckets(self, batch_rows: int) -> bool:
        """Return whether the patch and a batch fit the base's existing buckets, regardless of key skew."""
        is_small = batch_rows <= min(
            _SMALL_BATCH_SHARE * self.base_rows, ROWS_PER_BUCKET
        )
        return is_small and self.rows_patched <= 2 * self.base_rows


class KeyedTable(Table):
    """A merge-on-read table that merges batches by key. Keys must not be null.

    Rewriting a large table for a small batch is too expensive, so rows are stored in a base layer
    and a patch layer that overrides it for keys changed since. A small batch rewrites only the patch.
    The base is rewritten when a batch is large or adds a column, or when the cumulative cost of
    writing patches reaches that of a full rewrite.

    The base is bucketed by key so that small merges and reads do not shuffle it. When keys are not
    `unique`, as in a history table, hot keys are salted across multiple buckets.

    Tombstones (rows flagged `is_delete`) are retained so that late-arriving changes cannot undo a
    delete, but are hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        unique: bool = True,
        **description,
    ):
        super().__init__(spark, path, **description)
        self.keys, self.unique = list(keys), unique

    def labels(self) -> list[str]:
        return [name.partition("-")[2] for name in self._writes()]

    def holds(self, label: str) -> bool:
        """Return whether the batch with this label has been merged."""
        return label in self.labels()

    def merge(
        self,
        batch: DataFrame,
        label: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_rows: int | None = None,
    ) -> None:
        """Merge a batch into the table, skipping it if its label has already been merged.

        `merge_fn` receives the batch plus all stored rows for its keys, and possibly for other keys. It must
        process each key independently and return at least one row per key, even if only a tombstone. The
        batch is read more than once, so pass a scan rather than the result of expensive joins. Pass an
        upper bound as `batch_rows` to avoid counting the batch.
        """
        if self.holds(label):
            return
        layers = self._layers(self._writes())
        batch_rows = batch.count() if batch_rows is None else batch_rows
        if layers and self.unique and layers.fit_buckets(batch_rows):
            self._merge_by_bucket(batch, label, merge_fn, layers, batch_rows)
        elif (
            not layers
            or self._needs_new_base(layers, batch)
            or batch_rows > _SMALL_BATCH_SHARE * layers.base_rows
        ):
            combined_df = (
                union_by_name([batch, self._resolved(layers)]) if layers else batch
            )
            buckets = self._sized(layers, batch_rows)
            self._store_base(
                merge_fn(combined_df),
                label,
                buckets if self.unique else buckets.splitting_hot_keys(combined_df),
            )
        elif self.unique:
            self._store_patch(
                merge_fn(union_by_name([batch, self._resolved(layers, keys_of=batch)])),
                label,
                layers,
            )
        else:
            # A history merge reads its input several times, so materialize it to scan the base only once.
            with materialized(
                union_by_name([batch, self._resolved(layers, keys_of=batch)]),
                "touched-rows",
            ) as affected_df:
                self._store_patch(merge_fn(affected_df), label, layers)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert `rows`, replacing any stored row with the same key. Expects one row per key."""
        if self.holds(label):
            return

        def apply_upserts(existing_df: DataFrame) -> DataFrame:
            combined_df = union_by_name(
                [
                    existing_df.withColumn("_age", lit(1)),
                    rows.withColumn("_age", lit(0)),
                ]
            )
            rank = row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
            return (
                combined_df.withColumn("_rank", rank)
                .filter("_rank = 1")
                .drop("_age", "_rank")
            )

        layers = self._layers(self._writes())
        if layers is None or self._needs_new_base(layers, rows):
            with cached(rows):
                buckets = self._sized(layers, rows.count())
                self._store_base(
                    apply_upserts(self._resolved(layers)) if layers else rows,
                    label,
                    buckets,
                )
        else:
            self._store_patch(
                apply_upserts(self._scan(layers.patch)) if layers.patch else rows,
                label,
                layers,
            )

    def read(self) -> DataFrame:
        return self._visible(self.with_deletes())

    def with_deletes(self) -> DataFrame:
        """Return all stored rows, including tombstones."""
        return self._resolved(self._layers(self._writes()))

    def before_and_after(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the visible rows just before and after a merge, covering at least the keys it changed."""
        merges = self._writes()[: self.labels().index(label) + 1]
        old_layers = self._layers(merges[:-1])
        new_layers = self._layers(merges)
        after_df = self._scan(merges[-1])
        before_df = self._resolved(
            old_layers, keys_of=after_df if new_layers.patch else None
        )
        return self._visible(before_df), self._visible(after_df)

    def folders(self) -> list[str]:
        """Return the paths of the base and the patch, if any. The list is empty before the first merge."""
        return self._folders(self._writes())

    def buckets_of(self, base_path: str) -> Buckets:
        """Return the bucket spec of the base at `base_path`."""
        return self._layers([base_path.rpartition("/")[2]]).buckets

    def superseded(self) -> list[str]:
        merges = self._writes()
        # Retain the previous state too, since the last merge may be replayed after a restart.
        retained_paths = {*self._folders(merges), *self._folders(merges[:-1])}
        return super().superseded() + [
            path for path in map(self._folder, merges) if path not in retained_paths
        ]

    def _merge_by_bucket(
        self,
        batch: DataFrame,
        label: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        layers: LayerMetadata,
        batch_rows: int,
    ) -> None:
        """Co-partition the batch and patch with the base, and merge each bucket in the task that scans it.

        A union of co-partitioned inputs preserves their partitioning, so `merge_fn` needs no extra shuffle.
        When the base is due for a rewrite, unchanged rows are copied without passing through `merge_fn`.
        """
        buckets = layers.buckets
        patch_dfs = [self._scan(layers.patch)] if layers.patch else []
        changes_df = union_by_name([batch, *patch_dfs]).repartition(
            buckets.count, *self.keys
        )
        base_df = buckets.read(self.spark, self._folder(layers.base), self.schema)

        def get_unpatched_base_rows(join_type: str) -> DataFrame:
            df = buckets.join(
                base_df, batch.select(*self.keys).hint("shuffle_hash"), join_type
            )
            for patch_df in patch_dfs:
                df = buckets.join(
                    df, patch_df.select(*self.keys).hint("shuffle_hash"), "left_anti"
                )
            return df

        merged_df = merge_fn(
            union_by_name([changes_df, get_unpatched_base_rows("left_semi")])
        )
        if self._needs_new_base(layers, batch):
            self._store_base(
                union_by_name([merged_df, get_unpatched_base_rows("left_anti")]),
                label,
                self._sized(layers, batch_rows),
            )
        else:
            self._store_patch(merged_df, label, layers)

    def _needs_new_base(self, layers: LayerMetadata, batch: DataFrame) -> bool:
        return layers.rows_patched >= layers.base_rows or not set(batch.columns) <= set(
            layers.base_columns
        )

    def _sized(self, layers: LayerMetadata | None, new_rows: int) -> Buckets:
        max_rows = new_rows + (layers.base_rows + layers.rows_patched if layers else 0)
        return Buckets.sized(
            self.keys, max_rows, self.spark.sparkContext.defaultParallelism
        )

    def _store_base(self, rows: DataFrame, label: str, buckets: Buckets) -> None:
        self._store(
            rows,
            label,
            buckets.write,
            lambda name, count: LayerMetadata(name, count, rows.columns, buckets),
        )

    def _store_patch(self, rows: DataFrame, label: str, layers: LayerMetadata) -> None:
        rows_patched = layers.rows_patched
        self._store(
            rows,
            label,
            self._write,
            lambda name, count: layers._replace(
                patch=name, rows_patched=rows_patched + count
            ),
        )

    def _store(
        self,
        rows: DataFrame,
        label: str,
        write_fn: Callable[[DataFrame, str], None],
        metadata_fn: Callable[[str, int], LayerMetadata],
    ) -> None:
        """Write the next layer. `metadata_fn` builds the layer metadata from its directory name and row count."""
        name = f"{self._next_number()}-{validate_batch_label(label)}"
        observation = Observation()
        with self.root.staged(f"{self._rows}/{name}") as staging_path:
            write_fn(
                rows.observe(observation, F.count("*").alias("rows")), staging_path
            )
            layers = metadata_fn(name, observation.get["rows"])
            Folder(self.spark, staging_path).write_text(
                _LAYERS_FILE, json.dumps(layers._asdict(), default=asdict)
            )
            self.declare(rows.schema)

    def _layers(self, merges: Sequence[str]) -> LayerMetadata | None:
        """Load the layer metadata written by the last of `merges`."""
        if not merges:
            return None
        metadata = json.loads(
            self.root.read_text(f"{self._rows}/{merges[-1]}/{_LAYERS_FILE}")
        )
        return LayerMetadata(**metadata | {"buckets": Buckets(**metadata["buckets"])})

    def _folders(self, merges: Sequence[str]) -> list[str]:
        layers = self._layers(merges)
        return (
            [self._folder(name) for name in (layers.base, layers.patch) if name]
            if layers
            else []
        )

    def _resolved(
        self, layers: LayerMetadata | None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the patch plus the base rows it does not override. `keys_of` limits the base rows to its keys."""
        if layers is None:
            return self._empty()
        if layers.patch is None and keys_of is None:
            return self._scan(layers.base)
        base_df = layers.buckets.read(
            self.spark, self._folder(layers.base), self.schema
        )
        if keys_of is not None:
            base_df = layers.buckets.join(
                base_df, keys_of.select(*self.keys).distinct(), "left_semi"
            )
        if layers.patch is None:
            return self._in_declared_order(base_df)
        patch_df = self._scan(layers.patch)
        if self.unique:
            return patch_df.unionByName(base_df.join(patch_df, self.keys, "left_anti"))
        return patch_df.unionByName(
            layers.buckets.join(
                base_df, patch_df.select(*self.keys).distinct(), "left_anti"
            ).drop(BUCKET_COLUMN)
        )

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(name))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return drop_deletes(rows) if IS_DELETE in self.schema.names else rows
