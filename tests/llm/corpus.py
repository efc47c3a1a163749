"""Synthetic test documents and pure-Python reference implementations of several corpus operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from tests.support import to_dicts, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_documents(spark, texts, source="site"):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def index_by_doc_id(df) -> dict[int, dict]:
    rows = to_dicts(df)
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}


def read_sample_table(sample_dir, name: str) -> list[dict]:
    return pq.read_table(sample_dir / f"{name}.parquet").to_pylist()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def components_by_brute_force(
    texts: dict[int, str | None], width: int
) -> dict[int, int]:
    """Map each document to its connected component's minimum ID, using exact Jaccard similarity of pairs sharing a shingle."""
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, right_id), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        min_label, max_label = sorted((components[left_id], components[right_id]))
        if min_label != max_label and 100 * overlap >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


def contamination_by_brute_force(
    texts: dict[int, str | None], items: list[tuple]
) -> dict[int, tuple]:
    """Return the word count, matched word count and matching benchmark item IDs for each document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(1, len(tokenize(text)) - 12) if tokenize(text) else 0):
            item_ids_by_ngram[tokenize(text)[start : start + 13]].add(str(item_id))
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + width]]
        results[doc_id] = len(words), len(matched_positions), sorted(matched_item_ids)
    return results
