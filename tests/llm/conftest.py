import pytest

from tests.llm.support import write_edge_case_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))
