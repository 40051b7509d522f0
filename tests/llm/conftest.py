"""Shared tokenizer fixtures for the corpus tests, loaded from TOKENIZER_DIR."""

import pytest
from tokenizers import Tokenizer

from wagemill.llm.bpe import BpeCodec
from wagemill.llm.queries import TOKENIZER
from wagemill.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def codec() -> BpeCodec:
    return BpeCodec(get_tokenizer_path(TOKENIZER))
