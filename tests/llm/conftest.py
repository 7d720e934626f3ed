import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from texts, ids from 0; other columns are filled in."""

    def make(texts, lang="en"):
        return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t in enumerate(texts)], DOCUMENT)

    return make
