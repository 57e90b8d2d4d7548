"""Shared corpus fixtures for the training-data operator tests."""

import pytest

from tests.llm.corpora import (
    edge_case_benchmark,
    edge_case_documents,
    edge_case_labels,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        edge_case_documents(),
        edge_case_labels(),
        edge_case_benchmark(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")
