"""Fixtures for the corpus operators."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from ledgerfold.llm import bpe


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    """Return the sample directory containing 1,000 documents, their labels and a benchmark."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    """Build a tiktoken encoding from the same vocabulary, as an independent reference implementation."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
