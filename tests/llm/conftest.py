"""Fixtures for the corpus operators: the public tokenizers and a DataFrame of edge-case documents."""

import pytest

from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.vocabularies import (
    PIECE_MODEL,
    load_sentencepiece_model,
    get_tokenizer_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def codec():
    return PieceCodec(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_model():
    """The model used by ``codec``, loaded directly with the SentencePiece library."""
    return load_sentencepiece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture
def odd_documents(spark):
    return make_documents(spark, EDGE_CASE_ROWS)
