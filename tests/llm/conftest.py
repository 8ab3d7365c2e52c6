"""Fixtures for the public tokenizer that several tests use as a reference."""

import pytest
from tokenizers import Tokenizer

from arenalake.llm.queries import BYTE_TOKENIZER
from arenalake.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_path):
    """Return a function that encodes a whole text to token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
