"""Pre-tokenize texts into the pieces that BPE encodes independently.

Regex matching costs more than all BPE merges combined. The default pattern only splits between character classes and
around contractions, so its matches are computed for a whole batch with vectorized array comparisons.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from ledgerfold.llm.arrays import binary_array, lengths_to_offsets

# The split pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added after Unicode 16, which tiktoken classifies as symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


def _build_char_class_table() -> np.ndarray:
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in _NEWER_CODE_POINTS):
        char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SYMBOL
    return char_classes


class PreTokenizer:
    """Finds the matches of a split pattern in a batch of texts."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._kinds = _build_char_class_table() if pattern == SPLIT_PATTERN else None

    def __call__(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as a flat binary array, and each text's offset into that array."""
        if self._kinds is None:
            pieces = [
                [match[0] for match in self._pattern.finditer(text)] for text in texts
            ]
            return pa.array(
                list(chain.from_iterable(pieces)), pa.binary()
            ), lengths_to_offsets(list(map(len, pieces)))
        joined = "".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        split_offsets = self._cuts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
        )
        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append((utf8_bytes & 0xC0) != 0x80, True))
        return binary_array(utf8_bytes, byte_offsets[split_offsets]), np.searchsorted(
            split_offsets, text_offsets
        )

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the boundaries of `SPLIT_PATTERN` matches in `code_points`, where `text_offsets` delimits texts."""
        classes = self._kinds[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_boundary[1:-1]
        )
        is_split[last_whitespace], is_split[last_whitespace + 1] = True, code_points[
            last_whitespace
        ] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            ends = apostrophes + 1
            for letter in suffix:
                ends = ends[~is_text_boundary[ends]]
                ends = ends[code_points[ends] == ord(letter)] + 1
            is_split[ends - len(suffix)], is_split[ends] = False, True
        return np.flatnonzero(is_split)
