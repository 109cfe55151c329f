import pytest

ROWS = "doc_id long, text string, lang string, run string, keep_id string"


@pytest.fixture
def rows(spark):
    """A table of documents with further columns, two of which clash with names used inside."""
    return lambda *pairs: spark.createDataFrame([(i, t, "en", None, "x") for i, t in pairs], ROWS)
