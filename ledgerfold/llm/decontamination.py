"""Find corpus passages that overlap with benchmark items, using an Aho-Corasick automaton.

Items and documents are normalised the same way: A-Z are lowercased, and words are runs of digits, letters and
non-ASCII characters. An automaton built from the items is broadcast and scans each document once, so the corpus is
not shuffled.

Using every 13-word window as a pattern would store the benchmark 13 times. Instead, the patterns are anchors:
five words out of every nine, so each window contains a complete anchor. When an anchor matches, the surrounding
windows are verified by exact lookup.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, flatten, sha2

from ledgerfold.llm.batches import (
    add_arrow_columns,
    vectorize,
    unique_column_name,
    whole_text,
)
from ledgerfold.operators.combine import join_dimension, union_by_name
from ledgerfold.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Memory budget per Python worker, sized for small executors. Fits about 500,000 windows.
MAX_MEMORY_BYTES = 256 << 20

# Worker memory cost per pattern byte, and overhead per window excluding its text.
_STATE_BYTES, _WINDOW_BYTES = 70, 200

_ANCHOR_WORDS = 5

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")

_PASSAGES_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCH_COLUMN_TYPES = {"item_ids": "array<string>", "passages": _PASSAGES_TYPE}


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join words with a space on both sides so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@dataclass
class _Matcher:
    """An automaton mapping anchors to word counts, a window-to-items lookup, and their estimated memory usage."""

    window_words: int
    automaton: ahocorasick.Automaton = field(default_factory=ahocorasick.Automaton)
    items_of: dict[str, list[str | None]] = field(default_factory=dict)
    memory: int = 0

    def add(self, item_id: str | None, words: Sequence[bytes], start: int) -> None:
        """Index the item's window at word offset `start`. An item shorter than a window is its own anchor."""
        window = words[start : start + self.window_words]
        width = (
            len(window)
            if len(window) < self.window_words
            else min(_ANCHOR_WORDS, len(window))
        )
        anchor_start = -start % (len(window) - width + 1)
        anchor = _join_padded(window[anchor_start : anchor_start + width])
        text = _join_padded(window)
        if self.automaton.add_word(anchor, width):
            self.memory += _STATE_BYTES * len(anchor)
        self.items_of.setdefault(text, []).append(item_id)
        self.memory += _WINDOW_BYTES + len(text)

    def finished(self) -> "_Matcher":
        self.automaton.make_automaton()
        return self

    def find(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the [start, end) word offsets of every window match, and the ids of the matched items."""
        text = _join_padded(words)
        anchors = list(self.automaton.iter(text)) if self.items_of else []
        if not anchors:
            return [], set()
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        spans = set()
        for last_space, width in anchors:
            end = bisect_left(space_offsets, last_space)
            starts = range(
                max(end - self.window_words, 0),
                min(end - width, len(words) - self.window_words) + 1,
            )
            spans.update(
                [(end - width, end)],
                ((start, start + self.window_words) for start in starts),
            )
        candidates = (
            ((start, end), text[space_offsets[start] : space_offsets[end] + 1])
            for start, end in spans
        )
        matches = {
            span: window for span, window in candidates if window in self.items_of
        }
        return list(matches), set().union(
            *(self.items_of[window] for window in set(matches.values()))
        ) - {None}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    max_memory_bytes: int = MAX_MEMORY_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's `fields`, such as question and answer.

    A window is `window_words` consecutive words of a field, or the entire field if shorter. The output columns are
    `n_words`; `n_hit`, the number of words in any matched window; `item_ids`, the sorted `item_id` strings of those
    windows; `passages`, the runs of matched words, with `start` and `end` as code point offsets in the original text;
    and `contaminated`, true if there are matches and they cover at least `contaminated_percent` of the words.

    Null and empty texts have no words, so they never match. Duplicate items count once, and an item with a null
    id produces matches but is omitted from `item_ids`. An empty benchmark matches nothing. Each input row, including
    duplicates and texts of any length, produces one output row. Other columns pass through unless an output column
    has the same name.

    Windows beyond `max_memory_bytes` go into additional automata. Each adds a pass but does not affect results.
    """
    join_key = unique_column_name(docs, "text_digest")
    empty_matches = {
        name: array().cast(dtype) for name, dtype in _MATCH_COLUMN_TYPES.items()
    }
    digest = sha2(whole_text(), 256).alias(join_key)
    match_dfs = []
    matchers = _build_matchers(benchmark, fields, window_words, max_memory_bytes)
    matcher = next(matchers)
    for next_matcher in matchers:
        matches = _scan(docs.select("text").withColumns(empty_matches), matcher).filter(
            "n_hit > 0"
        )
        match_dfs.append(
            materialize(
                matches.select(digest, *_MATCH_COLUMN_TYPES).distinct(), "contamination"
            )
        )
        matcher = next_matcher

    docs = docs.withColumns(empty_matches)
    if match_dfs:
        prior_matches = (
            union_by_name(match_dfs)
            .groupBy(join_key)
            .agg(
                *(
                    flatten(collect_list(name)).alias(name)
                    for name in _MATCH_COLUMN_TYPES
                )
            )
        )
        docs = join_dimension(
            docs.drop(*_MATCH_COLUMN_TYPES).select("*", digest),
            prior_matches,
            join_key,
            "left",
        ).drop(join_key)
    contaminated = expr(
        f"n_hit > 0 AND 100 * n_hit >= {contaminated_percent} * n_words"
    )
    return _scan(docs, matcher).withColumn("contaminated", contaminated)


def _build_matchers(
    benchmark: DataFrame, fields: Sequence[str], window_words: int, max_bytes: int
) -> Iterator[_Matcher]:
    """Index all benchmark windows in as few matchers as `max_bytes` allows, always yielding at least one."""
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*map(whole_text, fields)))
    )
    matcher = _Matcher(window_words)
    for item_id, text in items.toLocalIterator():
        words = _tokenize(text)
        for start in range(max(len(words) - window_words, 0) + 1 if words else 0):
            if matcher.memory > max_bytes:
                yield matcher.finished()
                matcher = _Matcher(window_words)
            matcher.add(item_id, words, start)
    yield matcher.finished()


def _scan(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    """Scan documents with one matcher and merge its matches into the existing `item_ids` and `passages`."""
    # Broadcast variables do not serialize class definitions, so broadcast only the matcher's fields.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(matcher))

    def scan_text(
        text: str, prior_item_ids: list[str] | None, prior_passages: list[dict] | None
    ) -> tuple:
        words = _tokenize(text)
        windows, item_ids = _Matcher(**broadcast_state.value).find(words)
        merged = _merge_windows(
            windows
            + [
                (passage["first_word"], passage["end_word"])
                for passage in prior_passages or ()
            ]
        )
        word_spans = [word.span() for word in _WORD.finditer(text)] if merged else []
        passages = [
            (start, end, word_spans[start][0], word_spans[end - 1][1])
            for start, end in merged
        ]
        return (
            len(words),
            sum(end - start for start, end in merged),
            sorted(item_ids.union(prior_item_ids or ())),
            passages,
        )

    schema = (
        f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_TYPE}"
    )
    return add_arrow_columns(
        docs,
        schema,
        vectorize(scan_text),
        whole_text(),
        col("item_ids"),
        col("passages"),
    )


def _merge_windows(windows: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
