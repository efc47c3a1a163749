"""Jobs that run each operator with its production parameters on the Parquet tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from ledgerfold.llm import bpe, packing, toxicity
from ledgerfold.llm.boilerplate import remove_boilerplate
from ledgerfold.llm.decontamination import find_contamination
from ledgerfold.llm.exact_duplicates import mark_exact_duplicates
from ledgerfold.llm.minhash import SimilarityConfig
from ledgerfold.llm.near_duplicates import find_near_duplicates
from ledgerfold.llm.passages import remove_repeated_passages
from ledgerfold.llm.personal_data import RECOGNIZERS, find_personal_data
from ledgerfold.llm.quality import score_quality
from ledgerfold.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate selecting the third of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack and write the corpus as training sequences of 2,048 16-bit ids, padded with the first unused id."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = bpe.Vocabulary.from_file()
    # Byte count is an upper bound on token count, so shards can be sized without encoding the corpus twice.
    n_shards = packing.compute_num_shards(
        docs.agg(F.sum(octet_length("text"))).first()[0]
    )
    tokens = bpe.encode(docs, vocabulary, bpe.UINT16)
    packed = packing.pack(
        tokens, pad_id=len(vocabulary), id_type=bpe.UINT16, shards=n_shards
    )
    return packing.write_sequences(packed, new_scratch_path(spark, "sequences"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, a digest of matched item ids, and passage spans."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        to_json("passages").alias("passages"),
    )


def add_token_digests(tokens: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and decoded bytes for auditing a round trip."""
    return tokens.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.from_file()
    )
    return add_token_digests(tokens).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def _summarize_removed_spans(docs: DataFrame) -> DataFrame:
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return docs.select(
        "doc_id", "text", n_removed.alias("n_removed_chars"), "removed_spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return _summarize_removed_spans(
        remove_repeated_passages(read_table(spark, data_dir, "documents"))
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 10% of a source's documents, and report the removed spans."""
    return _summarize_removed_spans(
        remove_boilerplate(read_table(spark, data_dir, "documents"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for always-reported kinds, plus all `spans` and `scores`."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        array_join(col("findings.score").cast("array<string>"), ",").alias("scores"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, overall and separately from content and metadata."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses the default threshold and `rejected` the per-language one."""
    scored = toxicity.classify_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    text_sha256 = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by 80% word bigram similarity and mark the smallest id in each cluster as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
