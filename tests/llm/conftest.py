import pytest

from tests.llm import corpora


@pytest.fixture
def odd_docs(spark):
    """Return null, empty, very large and duplicate documents, plus a column for each name the operators use."""
    return corpora.with_conflicting_columns(
        corpora.create_docs_df(spark, corpora.EDGE_CASE_ROWS)
    )


@pytest.fixture
def no_docs(spark):
    return corpora.create_docs_df(spark, [], "lang")
