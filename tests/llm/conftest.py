import pytest

from tests.llm.made_up_corpus import write_synthetic_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_synthetic_corpus(tmp_path_factory.mktemp("odd-corpus"))
