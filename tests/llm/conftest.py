"""Shared fixtures for corpus data directories."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_VECTORS,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_LABELS,
        EDGE_CASE_VECTORS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
