"""Test that batch pre-tokenization matches applying the split pattern to each text."""

from itertools import pairwise, product

import pytest
import regex

from ledgerfold.llm.pieces import SPLIT_PATTERN, PreTokenizer


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+|\s"])
def test_pretokenizer_matches_regex_on_all_short_texts(pattern):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre \n1!é", repeat=length)
    ]
    texts += [
        "",
        "I'm sure they'd say we've won, isn't it\N{NO-BREAK SPACE}😀'",
        "s",
        "'",
    ]

    pieces, offsets = PreTokenizer(pattern)(texts)

    actual = pieces.cast("string").to_pylist()
    assert [actual[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(pattern, text) for text in texts
    ]
