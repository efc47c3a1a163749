"""Read and write folders in Spark's bucketed layout, so they can be joined by key without a shuffle.

Spark keeps bucketing metadata only in the catalog, so a folder is briefly registered as a table in the current
database while it is written or opened. The table is external, so dropping it never deletes the files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerfold.functions.sql import identifier, string
from ledgerfold.scratch import parquet_writer

ROWS_PER_BUCKET = 2_000_000
# Below this row count, a separate file is not worth the overhead, even if a core stays idle.
FEWEST_ROWS_PER_BUCKET = 100_000

BUCKET_COLUMN = "_lane"

# The largest power of two within Spark's default bucket limit. Past this count, bucket size grows instead.
_MAX_BUCKETS = 65_536


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgerfold_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    """A hash bucketing spec: the key columns and the number of buckets.

    Each bucket is read by a single task. To reduce skew, the `hot` keys (identified by their hashes) are salted
    across `lanes` values, and the salt is added to the bucket columns.
    """

    keys: Sequence[str]
    count: int
    hot: Sequence[int] = ()
    lanes: int = 1

    @classmethod
    def sized(cls, keys: Sequence[str], max_rows: int, num_cores: int = 1) -> "Buckets":
        """Create a spec sized for `max_rows`, with at least one bucket per core if there are enough rows."""
        buckets_for_rows = 1 << (max_rows // ROWS_PER_BUCKET).bit_length()
        buckets_for_cores = min(num_cores, max_rows // FEWEST_ROWS_PER_BUCKET)
        return cls(keys, min(max(buckets_for_rows, buckets_for_cores), _MAX_BUCKETS))

    def splitting_hot_keys(self, rows: DataFrame) -> "Buckets":
        """Return a spec that salts keys with over `ROWS_PER_BUCKET` rows. There are fewer such keys than buckets."""
        if self.count == 1:
            return self
        hot_keys_df = (
            rows.groupBy(expr(self._key_hash))
            .count()
            .filter(col("count") > ROWS_PER_BUCKET)
        )
        hot_key_counts = dict(hot_keys_df.collect())
        return replace(
            self,
            hot=sorted(hot_key_counts),
            lanes=math.ceil(
                4 * max(hot_key_counts.values(), default=1) / ROWS_PER_BUCKET
            ),
        )

    @property
    def columns(self) -> list[str]:
        """The bucket columns, including the salt column if there are hot keys."""
        return [*self.keys, BUCKET_COLUMN] if self.hot else list(self.keys)

    @property
    def clause(self) -> str:
        """The bucketing clause for `CREATE TABLE`."""
        columns = ", ".join(map(identifier, self.columns))
        return (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count} BUCKETS"
        )

    @property
    def each_lane(self) -> list[str]:
        """SQL expressions that replicate a row once per salt value, so it matches all stored rows with its key."""
        return (
            [f"explode(sequence(0, {self._lanes_of_key} - 1)) AS {BUCKET_COLUMN}"]
            if self.hot
            else []
        )

    def stored_schema(self, schema: StructType) -> StructType:
        """Return the file schema, including the salt column if there are hot keys."""
        return (
            StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())])
            if self.hot
            else schema
        )

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write one sorted file per bucket into a new folder."""
        if self.hot:
            rows = rows.selectExpr(
                "*", f"pmod(hash(*), {self._lanes_of_key}) AS {BUCKET_COLUMN}"
            )
        writer = parquet_writer(rows.repartition(self.count, *self.columns))
        with _temp_catalog_table(rows.sparkSession) as table_name:
            writer.bucketBy(self.count, *self.columns).sortBy(
                *self.columns
            ).saveAsTable(table_name, path=folder)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder as a DataFrame that Spark knows is hash-partitioned by `columns`."""
        schema_ddl = self.stored_schema(schema).toDDL()
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {self.clause} LOCATION {string(folder)}"
            )
            return spark.table(table_name)

    def join(
        self, bucketed_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join by shuffling only `other_df`. Otherwise Spark would shuffle `bucketed_df` if it had fewer partitions."""
        repartitioned_df = other_df.selectExpr("*", *self.each_lane).repartition(
            self.count, *self.columns
        )
        return bucketed_df.join(repartitioned_df, self.columns, how)

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(map(identifier, self.keys))})"

    @property
    def _lanes_of_key(self) -> str:
        return f"if({self._key_hash} IN ({', '.join(map(str, self.hot))}), {self.lanes}, 1)"
