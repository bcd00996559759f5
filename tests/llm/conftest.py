"""Fixtures for the public tokenizers in TOKENIZER_DIR and the reference libraries used to validate the operators."""

import pytest
import tiktoken

from speciesmill.llm.queries import BYTE_RANKS, WORD_TOKENIZER
from speciesmill.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    return read_vocabulary(BYTE_RANKS)


@pytest.fixture(scope="session")
def byte_encoding(rank_file) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "tests",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(rank_file),
        special_tokens={},
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> bytes:
    return read_vocabulary(WORD_TOKENIZER)
