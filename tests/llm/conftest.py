"""Small document tables that the tests build, with odd rows among them."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a document frame from (doc_id, text, source) rows; an extra column has
    the name of an operator's own."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], DOCS)

    return make
