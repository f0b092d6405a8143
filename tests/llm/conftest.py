"""Fixtures for the vocabulary and an equivalent reference tokenizer from the `tokenizers` library."""

import os

import pytest
from tokenizers import Tokenizer

from flowwarden.llm.vocabulary import TOKENIZER_VARIABLE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def other_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_VARIABLE], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return tokenizer
