"""Shared fixtures for the corpus operator tests."""

import pytest

from gridframe.llm.queries import load_piece_model


@pytest.fixture(scope="session")
def model():
    """Load the public SentencePiece model from `TOKENIZER_DIR`."""
    return load_piece_model()
