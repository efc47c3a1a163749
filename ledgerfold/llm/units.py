"""Text segmentation into units (paragraphs, lines, sentences or clauses), and span removal."""

import re
from collections.abc import Iterator

import xxhash

# Unit delimiters.
PARAGRAPH_END = re.compile(r"\n\s*\n")
LINE_END = re.compile(r"\n")
SENTENCE_END = re.compile(r"[\n.!?。！？](?:(?<=\n)|[ \t\r]*\n|[ \t]+|(?<=[。！？]))")
# Punctuation ends a clause only if it is at least 20 characters after the previous mark. Shorter units repeat by
# chance, and a run of them would be misdetected as a duplicate passage.
CLAUSE_END = re.compile(
    r"""[\n.!?,;:。！？] (?: (?<=\n)
                         | (?<=[。！？]) [ \t\r]*\n?
                         | (?<=[^\n.!?,;:]{20}.) [.!?]*+ (?:[ \t\r]*\n|[ \t]+) )""",
    re.VERBOSE,
)

# Kana and ideographs, which are written without spaces.
_CJK_CHAR = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")

SPAN_REMOVAL_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>"


def iter_unit_spans(text: str, delimiter: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end, in code points, of each non-blank unit, including its trailing delimiter."""
    start = 0
    for end in [*(match.end() for match in delimiter.finditer(text)), len(text)]:
        if text[start:end].strip():
            yield start, end
        start = end


def hash_unit(unit: str) -> bytes:
    """Return a 128-bit hash of the unit after normalising case and whitespace."""
    return xxhash.xxh3_128_digest(" ".join(unit.lower().split()).encode())


def count_words(passage: str) -> int:
    """Count whitespace-separated words. Two Chinese or Japanese characters count as one word."""
    non_cjk_text, n_cjk_chars = _CJK_CHAR.subn(" ", passage)
    return len(non_cjk_text.split()) + n_cjk_chars // 2


def remove_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove spans given in ascending order. Return the remaining text and the spans, as in `SPAN_REMOVAL_SCHEMA`."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        spans,
    )
