"""Shared fixtures for the text operator tests."""

import pytest

from tillage.llm.vocabulary import SPLIT_PATTERN, build_tiktoken_encoder, read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks):
    return build_tiktoken_encoder(ranks, SPLIT_PATTERN)
