import pytest


@pytest.fixture()
def docs_of(spark):
    """Builds a documents table from texts; an id is the text's place in the list."""

    def build(texts):
        rows = [(i, t, None, "made-up", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
