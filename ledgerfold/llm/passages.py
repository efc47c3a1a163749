"""Deduplicate passages across the corpus by hashing paragraphs, lines or clauses.

Grouping uses only digests. The earliest occurrence is found with an aggregate, so partial aggregation reduces even
a unit shared by a third of the corpus to one row per task before the shuffle. The indices of first occurrences are
then joined back by document, so the digest is never used as a join key.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, struct, xxhash64

from ledgerfold.llm.batches import (
    add_arrow_columns,
    vectorize,
    unique_column_name,
    whole_text,
)
from ledgerfold.llm.units import (
    CLAUSE_END,
    SPAN_REMOVAL_SCHEMA,
    count_words,
    hash_unit,
    iter_unit_spans,
    remove_spans,
)
from ledgerfold.operators.combine import join_dimension

MIN_PASSAGE_WORDS = 25


def remove_repeated_passages(
    docs: DataFrame,
    unit_end: re.Pattern = CLAUSE_END,
    min_words: int = MIN_PASSAGE_WORDS,
    rank: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep the earliest occurrence of each unit in `text`, remove later ones, and record them in `removed_spans`.

    `unit_end` is one of the patterns in `units`. The default splits on both line breaks and clause boundaries,
    which catches passages pasted into the middle of a line. Adjacent duplicate units and the whitespace between
    them form a passage. Only passages of at least `min_words` words are removed, so common short sentences are
    preserved. Spans are code point offsets into the original text.

    Occurrences are ordered by the `rank` columns, then `doc_id`, nulls first, then by text hash and position in
    the text. Duplicates within a document also count. Rows with identical sort keys are treated as one document
    and get the same result. Null text becomes an empty string, blank units are never duplicates, long texts are not
    truncated, and empty input yields empty output. Other columns pass through unless an output column replaces them.
    """
    key_col = unique_column_name(docs, "document")
    first_units_col = unique_column_name(docs, "firsts")
    sort_cols = [
        *(col(column) if isinstance(column, str) else column for column in rank),
        col("doc_id"),
    ]
    doc_key = struct(
        *(
            column.alias(f"by_{i}")
            for i, column in enumerate([*sort_cols, xxhash64("text")])
        )
    )

    def hash_units(text: str) -> tuple:
        return (
            [
                hash_unit(text[start:end])
                for start, end in iter_unit_spans(text, unit_end)
            ],
        )

    first_occurrences = (
        add_arrow_columns(
            docs.select(doc_key.alias(key_col), "text"),
            "digests array<binary>",
            vectorize(hash_units),
            whole_text(),
        )
        .select(key_col, posexplode("digests").alias("number", "digest"))
        .groupBy("digest")
        .agg(F.min(struct(key_col, "number")).alias("earliest"))
        .select("earliest.*")
        .groupBy(key_col)
        .agg(collect_list("number").alias(first_units_col))
    )

    def deduplicate_text(text: str, first_units: list[int] | None) -> tuple:
        first_indices = set(first_units or ())
        passages = []
        for is_first, run in groupby(
            enumerate(iter_unit_spans(text, unit_end)),
            lambda unit: unit[0] in first_indices,
        ):
            if not is_first:
                spans = [span for _, span in run]
                passages.append((spans[0][0], spans[-1][1]))
        return remove_spans(
            text,
            [
                (start, end)
                for start, end in passages
                if count_words(text[start:end]) >= min_words
            ],
        )

    joined = join_dimension(
        docs.withColumn(key_col, doc_key), first_occurrences, key_col, "left"
    )
    return add_arrow_columns(
        joined,
        SPAN_REMOVAL_SCHEMA,
        vectorize(deduplicate_text),
        whole_text(),
        col(first_units_col),
    ).drop(key_col, first_units_col)
