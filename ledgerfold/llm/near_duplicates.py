"""Groups of near duplicates, by MinHash with tensored banding.

Documents that share a table key are candidates. Candidate pairs never become rows. The documents of a bucket meet
in blocks of bounded size, where their full sets are compared and just enough links to connect them are kept.

1. Documents with equal sets are represented by one of them.
2. Each candidate goes to one cell, named after the smallest document that it shares a bucket with. Large cells
   are cut into overlapping blocks. This connects a group of near copies, however large, at linear cost.
3. Buckets that still span several groups are completed exactly: block meets block, except within their largest
   group. So no bucket is capped, and every candidate pair is either compared or already connected.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    least,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ledgerfold.llm.batches import add_arrow_columns, vectorize, whole_text
from ledgerfold.llm.minhash import SimilarityConfig
from ledgerfold.llm.private_shingles import find_prunable_documents
from ledgerfold.operators.combine import join_dimension
from ledgerfold.operators.graph import connected_components
from ledgerfold.scratch import materialize

BLOCK_DOCUMENTS = 256

# This many ids take less than 100 MB as a lookup table.
MAX_BROADCAST_IDS = 1_000_000

# For block sizing, a document's weight is its length in bytes divided by this value, rounded up.
_DOCUMENT_BYTES = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum id in the connected component, and `kept` is true for that id. Every edge is
    verified on full shingle sets, and the false negative rate per edge is `similarity.miss_probability`.
    `block_documents` controls the work per comparison; lowering it never drops candidates.

    Null, empty or blank texts have no shingles or edges, and long texts are not truncated. A row with a null id
    has no edges, gets a null component and is kept. Rows with the same id are all returned and treated as one
    document with the edges of all their texts. Empty input yields empty output, and other columns are ignored.
    """
    docs = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    sketches = materialize(_compute_sketches(docs, similarity), "minhash-sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        valid_sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"), first("halves").alias("halves")
        ),
        "minhash-sets",
    )
    representatives = distinct_sets.selectExpr("set_digest", "doc_id AS target")
    exact_edges = join_dimension(
        valid_sketches, representatives, "set_digest"
    ).selectExpr("doc_id AS source", "target")

    candidates = materialize(_find_candidates(distinct_sets), "minhash-candidates")
    texts = _join_ids(docs, candidates.select("doc_id", "cell"), "inner").distinct()
    texts = materialize(
        texts.withColumn("weight", ceil(length("text") / _DOCUMENT_BYTES)),
        "minhash-texts",
    )
    groups = _cluster_within_cells(texts, similarity, block_documents)
    cross_group_edges = _find_cross_group_edges(
        candidates.join(groups, "doc_id"), texts, similarity, block_documents
    )

    components = connected_components(
        exact_edges.union(groups.select("doc_id", "group")).union(cross_group_edges)
    )
    return (
        join_dimension(
            sketches, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return _join_ids(docs, materialize(duplicate_ids, "near-duplicates"), "left_anti")


def _join_ids(docs: DataFrame, materialized_ids: DataFrame, how: str) -> DataFrame:
    """Join the corpus with a subset of its ids, broadcasting small subsets to avoid shuffling the text."""
    can_broadcast = materialized_ids.count() <= MAX_BROADCAST_IDS
    return join_dimension(
        docs,
        broadcast(materialized_ids) if can_broadcast else materialized_ids,
        "doc_id",
        how,
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            similarity.half_keys(shingles),
        )

    schema = "n_shingles long, set_digest binary, halves array<long>"
    return add_arrow_columns(docs, schema, vectorize(compute_sketch), col("text")).drop(
        "text"
    )


def _explode_lsh_buckets(docs: DataFrame) -> DataFrame:
    """Return one row per document and hash table, where `bucket` is a hash of two of its sorted half keys.

    Spark's row estimate does not account for the explode, so the merge hint prevents it from broadcasting the result.
    """
    return (
        docs.selectExpr("*", "posexplode(halves) AS (place, first_half)")
        .selectExpr(
            "*", "explode(slice(halves, place + 2, size(halves))) AS second_half"
        )
        .select(
            *docs.drop("halves").columns,
            xxhash64("first_half", "second_half").alias("bucket"),
        )
        .hint("merge")
    )


def _find_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, each with its `cell` and its shared half keys (`halves`).

    A half key unique to one document cannot be part of a shared bucket key. Filtering these out first means most
    documents produce one row per collection rather than one per table.
    """
    half_keys = distinct_sets.select("doc_id", explode("halves").alias("half")).hint(
        "merge"
    )
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    shared_keys_by_doc = materialize(
        join_dimension(half_keys, shared_keys, "half", "left_semi")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .filter("size(halves) > 1"),
        "minhash-halves",
    )
    members = _explode_lsh_buckets(shared_keys_by_doc)
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), count("*").alias("size")
    )
    cells = (
        join_dimension(members, buckets.filter("size > 1"), "bucket")
        .groupBy("doc_id")
        .agg(F.min("cell").alias("cell"))
    )
    return shared_keys_by_doc.join(cells, "doc_id")


def _load(block_documents: int) -> Column:
    """Sum document weights, capping each at half a block so that very large texts do not create empty blocks."""
    return F.sum(least("weight", lit(max(1, block_documents // 2))))


def _cluster_within_cells(
    texts: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Cluster candidates within each cell and return their `weight`, `group` and `compared_whole`.

    `compared_whole` is the cell id if the cell was compared as a single block, and null otherwise.
    """
    cell_sizes = texts.groupBy("cell").agg(
        ceil(2 * _load(block_documents) / block_documents).alias("blocks")
    )
    large_cells = materialize(cell_sizes.filter("blocks > 2"), "minhash-cells")
    with_block_counts = join_dimension(texts, large_cells, "cell", "left")
    # In a large cell, hash each document to two blocks so that the overlap connects the blocks.
    block_expr = "explode(array_distinct(transform(array(1, 2), seed -> pmod(xxhash64(doc_id, seed), nvl(blocks, 1)))))"
    blocks = with_block_counts.selectExpr(
        "cell", f"{block_expr} AS block", "doc_id AS group", "text"
    )
    components = connected_components(
        _links_in_blocks(blocks, similarity)
    ).withColumnRenamed("node", "doc_id")
    return materialize(
        join_dimension(with_block_counts, components, "doc_id", "left").selectExpr(
            "doc_id",
            "weight",
            "coalesce(component, doc_id) AS group",
            "if(blocks IS NULL, cell, NULL) AS compared_whole",
        ),
        "minhash-groups",
    )


def _find_cross_group_edges(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Find edges between groups in buckets whose documents are not yet connected or fully compared."""
    members = _explode_lsh_buckets(candidates.drop("cell"))
    is_connected = F.min("group") == F.max("group")
    is_compared = expr(
        "every(compared_whole IS NOT NULL) AND min(compared_whole) = max(compared_whole)"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), (is_connected | is_compared).alias("settled")
    )
    unresolved_members = join_dimension(
        members, buckets.filter("NOT settled"), "bucket"
    )
    cells = _sized(
        unresolved_members.select("cell", "doc_id", "weight", "group").distinct(),
        block_documents,
    )
    texts = texts.select("doc_id", "text")

    # With two or more minor blocks, block pairs grow superlinearly with cell size, so prune these cells first.
    is_large = col("minor_blocks") > 1
    large_cell_docs = (
        cells.filter(is_large)
        .groupBy("doc_id", "group")
        .agg(F.max("weight").alias("weight"))
    )
    if total_weight := large_cell_docs.agg(F.sum("weight")).first()[0]:
        prunable_ids = find_prunable_documents(
            texts.join(large_cell_docs, "doc_id"),
            similarity,
            total_weight * _DOCUMENT_BYTES,
        )
        remaining = cells.filter(~is_large).unionByName(
            join_dimension(cells.filter(is_large), prunable_ids, "doc_id", "left_anti")
        )
        cells = _sized(
            remaining.select("cell", "doc_id", "weight", "group"), block_documents
        )

    block_pairs = (
        cells.withColumn("major", expr("group = major_group"))
        .selectExpr(
            "*",
            "if(major, minor_blocks, 0) + pmod(xxhash64(doc_id), if(major, major_blocks, minor_blocks)) AS own",
            "explode(sequence(0, if(major, 0, major_blocks) + minor_blocks - 1)) AS other",
        )
        .filter("own != other")
        .selectExpr(
            "doc_id",
            "group",
            "cell",
            "shiftleft(least(own, other), 32) + greatest(own, other) AS block",
        )
    )
    return _links_in_blocks(
        block_pairs.join(texts, "doc_id").drop("doc_id"), similarity
    )


def _sized(cells: DataFrame, block_documents: int) -> DataFrame:
    """Add each cell's largest group and the block counts for that group and the rest. Drop single-group cells."""
    cell_sizes = (
        cells.groupBy("cell", "group")
        .agg(_load(block_documents).alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("major_group"),
            ceil(F.max("weight") / block_documents).alias("major_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_documents).alias(
                "minor_blocks"
            ),
        )
    )
    return materialize(
        join_dimension(cells, cell_sizes.filter("minor_blocks > 0"), "cell"),
        "minhash-unsettled",
    )


def _links_in_blocks(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare texts per `cell` and `block`, and link each `group` to the minimum group in its local component."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        groups = block["group"].to_numpy().astype(np.int64)
        adjacency = similarity.linked(
            [similarity.shingles(text) for text in block["text"].to_pylist()]
        )
        adjacency |= groups[:, None] == groups
        labels, previous_labels = groups, None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                np.where(adjacency, labels, labels[:, None]).min(axis=1),
                labels,
            )
        sources, first_indices = np.unique(groups, return_index=True)
        is_relabeled = sources != labels[first_indices]
        return pa.table(
            {
                "source": sources[is_relabeled],
                "target": labels[first_indices][is_relabeled],
            }
        )

    # A full block is about 100 times a typical one. Range partitioning balances rows per task; hashing would skew them.
    grouped_blocks = blocks.repartitionByRange("cell", "block").groupBy("cell", "block")
    return materialize(
        grouped_blocks.applyInArrow(find_block_edges, "source long, target long"),
        "minhash-links",
    )
