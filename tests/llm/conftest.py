import pytest

from tests.llm.corpora import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward_corpus"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})
