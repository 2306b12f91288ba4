import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_tables(
        tmp_path_factory.mktemp("corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_tables(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="session")
def blank_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with a single all-null row in every table."""
    tables = dict.fromkeys(corpora.SCHEMAS, [(None,)])
    return corpora.write_tables(tmp_path_factory.mktemp("blank_corpus"), **tables)
