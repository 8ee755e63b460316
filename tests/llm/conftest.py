import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.make_edge_case_corpus()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_rows)


@pytest.fixture(scope="session")
def no_rows_dir(spark, tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"))
