"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize over the sample, edge-case (with column name collisions) and empty corpora."""
    return request.getfixturevalue(request.param)
