"""Exact deduplication using a cuckoo filter index over the digests of live documents.

The index has one row per digest shard, holding a filter and the stored keys with their reference counts. A text
that misses the filter has no duplicate. Only the hits are bucketed by digest and compared in full, so neither a
false positive nor a hash collision can cause a document to be dropped.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from ledgerfold.llm.batches import unique_column_name
from ledgerfold.llm.cuckoo import CuckooFilter, probe_shards
from ledgerfold.operators.combine import create_literal_df, join_dimension
from ledgerfold.scratch import materialize

KEYS_PER_SHARD = 200_000
MAX_BROADCAST_BYTES = 64 << 20

_SHARD_SCHEMA = "shard long, slots binary, digests array<long>, copies array<long>"
_MIN_LOAD_FACTOR = 0.2


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _digest() -> Column:
    return xxhash64(_text_or_empty())


@dataclass(frozen=True)
class DigestIndex:
    """An immutable, sharded index of a corpus's text digests. Updates return a new index.

    The shard count doubles before shards average more than `shard_keys` keys. Filters are broadcast for probing
    if they fit in `max_broadcast_bytes`. Otherwise the query digests are shuffled to their shards.
    """

    shards: DataFrame
    n_shards: int = 1
    shard_keys: int = KEYS_PER_SHARD
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    @classmethod
    def empty(cls, spark: SparkSession, **limits: int) -> "DigestIndex":
        """Create an empty index."""
        return cls(create_literal_df(spark, [], _SHARD_SCHEMA), **limits)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **limits: int) -> "DigestIndex":
        """Load a saved index."""
        saved = spark.read.parquet(folder)
        return cls(
            saved.drop("n_shards"),
            saved.agg(F.max("n_shards")).first()[0] or 1,
            **limits,
        )

    def save(self, folder: str) -> None:
        """Write the index to a folder that must not exist yet."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(folder)

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Increment the reference count of each row's digest."""
        return self._changed(
            docs.groupBy(_digest().alias("digest")).agg(count("*").alias("copies"))
        )

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Decrement the reference count of each row's digest, removing it at zero. Unknown texts are ignored."""
        return self._changed(
            docs.groupBy(_digest().alias("digest")).agg((-count("*")).alias("copies"))
        )

    def keys(self) -> DataFrame:
        """Return each live `digest` with its reference count, `copies`."""
        return self.shards.select(inline(arrays_zip("digests", "copies"))).toDF(
            "digest", "copies"
        )

    def repeated(self) -> "DigestIndex":
        """Return an index of only the digests that occur more than once."""
        return self._applied(
            self.keys().filter("copies = 1").withColumn("copies", -col("copies"))
        )

    def probe(self, docs: DataFrame, column: str = "hit") -> DataFrame:
        """Add a boolean column that is true for every text in the index, with rare false positives."""
        if (
            self.shards.agg(F.sum(length("slots"))).first()[0] or 0
        ) > self.max_broadcast_bytes:
            return self._probe_at_shards(docs, column)
        filter_by_shard = dict(self.shards.select("shard", "slots").collect())
        empty_filter = bytes(CuckooFilter())
        filters = [
            filter_by_shard.get(shard, empty_filter) for shard in range(self.n_shards)
        ]
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(
            (b"".join(filters), np.array([*map(len, filters)]))
        )

        @arrow_udf("boolean")
        def might_contain(digests: pa.Array) -> pa.Array:
            keys, (slots, sizes) = digests.to_numpy(), broadcast_filters.value
            return pa.array(probe_shards(keys, keys % len(sizes), slots, sizes))

        return docs.withColumn(column, might_contain(_digest()))

    def _probe_at_shards(self, docs: DataFrame, column: str) -> DataFrame:
        def find_hits(shard: pa.Table, queries: pa.Table) -> pa.Table:
            return queries.select(["digest"]).filter(
                _load_filter(shard).contains(queries["digest"].to_numpy())
            )

        digest_col = unique_column_name(docs, f"{column}_digest")
        queries = docs.select(_digest().alias("digest")).distinct()
        hits = (
            self.shards.select("shard", "slots")
            .groupBy("shard")
            .cogroup(self._by_shard(queries))
        )
        hits = (
            hits.applyInArrow(find_hits, "digest long")
            .toDF(digest_col)
            .withColumn(column, lit(True))
        )
        joined = join_dimension(
            docs.drop(column).withColumn(digest_col, _digest()),
            hits,
            digest_col,
            "left",
        )
        return joined.withColumn(column, col(column).isNotNull()).drop(digest_col)

    def _by_shard(self, digests: DataFrame):
        return digests.withColumn("shard", pmod("digest", lit(self.n_shards))).groupBy(
            "shard"
        )

    def _changed(self, changes: DataFrame) -> "DigestIndex":
        changes = materialize(changes, "digest-changes")
        max_keys = (
            self.shards.agg(F.sum(size("copies"))).first()[0] or 0
        ) + changes.filter("copies > 0").count()
        if max_keys <= self.n_shards * self.shard_keys:
            return self._applied(changes)
        n_shards = 1 << math.ceil(math.log2(max_keys / self.shard_keys))
        return replace(self, shards=self.shards.limit(0), n_shards=n_shards)._applied(
            self.keys().union(changes)
        )

    def _applied(self, changes: DataFrame) -> "DigestIndex":
        shards = (
            self.shards.groupBy("shard")
            .cogroup(self._by_shard(changes))
            .applyInArrow(_update_shard, _SHARD_SCHEMA)
        )
        return replace(self, shards=materialize(shards, "digest-index"))


def _load_filter(shard: pa.Table) -> CuckooFilter:
    return CuckooFilter(*shard["slots"].to_pylist())


def _update_shard(key: tuple, shard: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply the `copies` deltas to a shard's reference counts and update its filter to match."""
    stored_digests, stored_counts = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("digests", "copies")
    )
    digests, inverse = np.unique(
        np.concatenate([stored_digests, changes["digest"].to_numpy()]),
        return_inverse=True,
    )
    counts = np.zeros(len(digests), np.int64)
    was_live = np.zeros(len(digests), bool)
    np.add.at(
        counts, inverse, np.concatenate([stored_counts, changes["copies"].to_numpy()])
    )
    was_live[inverse[: len(stored_digests)]] = True
    is_live = counts > 0

    cuckoo_filter = _load_filter(shard)
    cuckoo_filter.delete(digests[was_live & ~is_live])
    if (
        not cuckoo_filter.insert(digests[is_live & ~was_live])
        or cuckoo_filter.load < _MIN_LOAD_FACTOR
    ):
        cuckoo_filter = CuckooFilter.of(digests[is_live])
    return pa.table(
        {
            "shard": key,
            "slots": [bytes(cuckoo_filter)],
            "digests": [digests[is_live]],
            "copies": [counts[is_live]],
        }
    )


def mark_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Group identical texts and add `keep_id` (the largest `doc_id`), `group_size` and `kept` (true for that id).

    Pass an `index` covering at least these rows to avoid building one. Null text is treated as empty, and long
    texts are compared in full. Duplicate rows each count, and all rows with the kept id are kept. A null `doc_id`
    is kept only if its group has no other id. Empty input returns no rows. Other columns pass through unless an
    output column has the same name.
    """
    index = index or DigestIndex.empty(docs.sparkSession).insert(docs)
    docs = docs.drop("keep_id", "group_size", "kept")
    hit_col, bucket_col, content_col = (
        unique_column_name(docs, name) for name in ("hit", "bucket", "content")
    )
    probed = index.repeated().probe(docs, hit_col)

    hits = probed.filter(hit_col).withColumns(
        {bucket_col: _digest(), content_col: _text_or_empty()}
    )
    groups = hits.groupBy(bucket_col, content_col).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    verified = join_dimension(hits, groups, [bucket_col, content_col]).drop(
        bucket_col, content_col
    )
    misses = probed.filter(~col(hit_col)).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return (
        misses.unionByName(verified)
        .drop(hit_col)
        .withColumn("kept", expr("doc_id <=> keep_id"))
    )


def filter_new_documents(
    incoming: DataFrame, corpus: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return incoming rows whose text is not in `corpus`, using its `index`. Null text is treated as empty."""
    hit_col = unique_column_name(incoming, "hit")
    content_col = unique_column_name(incoming, "content")
    probed = index.probe(incoming, hit_col)
    hits = probed.filter(hit_col)
    candidate_index = replace(index, shards=index.shards.limit(0), n_shards=1).insert(
        hits
    )
    existing_texts = (
        candidate_index.probe(corpus.select("text"))
        .filter("hit")
        .select(_text_or_empty().alias(content_col))
        .distinct()
    )
    false_positives = join_dimension(
        hits.withColumn(content_col, _text_or_empty()),
        existing_texts,
        content_col,
        "left_anti",
    ).drop(content_col)
    return probed.filter(~col(hit_col)).unionByName(false_positives).drop(hit_col)
