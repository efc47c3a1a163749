"""Corpus preprocessing pipeline: toxicity filtering, boilerplate removal, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing `labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerfold.llm import bpe, toxicity
from ledgerfold.llm.boilerplate import remove_boilerplate
from ledgerfold.llm.decontamination import find_contamination
from ledgerfold.llm.jobs import read_table, add_token_digests, read_training_labels
from ledgerfold.llm.near_duplicates import drop_near_duplicates
from ledgerfold.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold. Null text is scored as an empty string.

    Like every stage, this processes text without truncation, ignores extra columns, treats duplicate rows
    identically, and returns an empty result for empty input.
    """
    classified = toxicity.classify_toxicity(
        docs.select(*DOCUMENT_COLUMNS), read_training_labels(spark, sf_dir)
    )
    return classified.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars`. No rows are dropped; null text becomes empty."""
    return (
        remove_boilerplate(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID in each cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens`, 32-bit `token_ids`, and digests of the IDs and decoded text. Null text yields no tokens."""
    return add_token_digests(
        bpe.round_trip(docs.select(*DOCUMENT_COLUMNS), bpe.Vocabulary.from_file())
    ).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
