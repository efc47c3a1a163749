"""Remove boilerplate lines, such as menus and footers, that appear on a large share of a site's pages.

Pages and lines are counted with aggregations, so large sites and common lines do not cause task skew. Regardless
of page count, a site has fewer boilerplate lines than its mean lines per page divided by `max_share`. These
small per-site lists are joined back to the pages, and Spark broadcasts them if their measured size allows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    lower,
    named_struct,
    regexp_replace,
    try_parse_url,
)

from ledgerfold.llm.batches import (
    add_arrow_columns,
    vectorize,
    unique_column_name,
    whole_text,
)
from ledgerfold.llm.units import (
    SPAN_REMOVAL_SCHEMA,
    LINE_END,
    hash_unit,
    iter_unit_spans,
    remove_spans,
)
from ledgerfold.operators.combine import join_dimension
from ledgerfold.scratch import materialize

MAX_SHARE = 0.1
MIN_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_share` of the site's pages, and add `removed_spans`.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all their text. Matching
    ignores case and spacing, and a line counts once per page. Blank lines and lines at exactly `max_share` are kept.
    Spans are code point offsets into the original text and include the line break.

    Every row counts as a page, including duplicates and rows without text. Null sites are grouped as one site.
    Null text becomes an empty string, long texts are not truncated, and empty input returns no rows. Other
    columns pass through unless an output column has the same name.
    """
    site_key = unique_column_name(docs, "site")
    boilerplate_col = unique_column_name(docs, "boilerplate")
    # Wrap the site in a struct to make the join key null-safe.
    pages = docs.withColumn(site_key, named_struct(lit("name"), site))

    lines = add_arrow_columns(
        pages.select(site_key, "text"),
        "digests array<binary>",
        vectorize(
            lambda text: (
                sorted(
                    {
                        hash_unit(text[start:end])
                        for start, end in iter_unit_spans(text, LINE_END)
                    }
                ),
            )
        ),
        whole_text(),
    ).select(site_key, explode_outer("digests").alias("digest"))
    line_counts = (
        lines.groupBy(site_key, "digest")
        .agg(count("digest").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    site_sizes = pages.groupBy(site_key).agg(count("*").alias("site_pages"))
    boilerplate = (
        join_dimension(line_counts, site_sizes, site_key)
        .filter(col("pages") / col("site_pages") > max_share)
        .groupBy(site_key)
        .agg(collect_list("digest").alias(boilerplate_col))
    )

    def remove_lines(text: str, digests: list[bytes] | None) -> tuple:
        digest_set = set(digests or ())
        line_spans = iter_unit_spans(text, LINE_END) if digest_set else ()
        return remove_spans(
            text,
            [
                (start, end)
                for start, end in line_spans
                if hash_unit(text[start:end]) in digest_set
            ],
        )

    joined = join_dimension(
        pages, materialize(boilerplate, "boilerplate"), site_key, "left"
    )
    return add_arrow_columns(
        joined,
        SPAN_REMOVAL_SCHEMA,
        vectorize(remove_lines),
        whole_text(),
        col(boilerplate_col),
    ).drop(site_key, boilerplate_col)
