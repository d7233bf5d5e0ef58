"""Shared fixtures for the corpus operator tests."""

import pytest

from heatwise.llm.queries import read_documents
from tests.llm.made_up import make_edge_case_rows, make_corpus


@pytest.fixture
def awkward_docs(spark):
    return make_corpus(spark, make_edge_case_rows(), clashing=True)


@pytest.fixture
def no_docs(spark):
    return make_corpus(spark, [], clashing=True)


@pytest.fixture(scope="session")
def sample_docs(spark, small_dir) -> dict:
    """Return the rows of the smallest sample corpus, keyed by ``doc_id``."""
    return {row.doc_id: row for row in read_documents(spark, small_dir).collect()}
