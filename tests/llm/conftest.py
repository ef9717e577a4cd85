"""Shared corpus and trained model fixtures for the LLM tests."""

import pytest

from rosterflow.llm.pii import train_tagger
from rosterflow.llm.pii_examples import generate_synthetic_examples
from rosterflow.llm.tokenizer_file import TokenizerFile
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (0, 1, 0),
            (3, None, None),
            (4, 1, 0),
            (None, 0, 1),
            (9, 0, 1),
            (9, 0, 0),
        ],
        benchmark=[
            (0, generate_text(3, 20)),
            (0, generate_text(3, 20)),
            (1, None),
            (2, "?"),
            (None, "Two words"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["tiny_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def library():
    """Return the reference tokenizer from the ``tokenizers`` library."""
    return TokenizerFile.read().library


@pytest.fixture(scope="session")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))
