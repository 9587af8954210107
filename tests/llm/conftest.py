"""A table of documents with odd rows, made up for the tests."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, print long, line string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from ``(doc_id, text)`` pairs, with columns whose names operators use inside."""
    def build(pairs):
        return spark.createDataFrame(
            [(i, text, "en", None, len(text or ""), 1, "x") for i, text in pairs], DOCUMENTS)
    return build
