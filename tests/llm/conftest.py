import pytest
from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table of texts, or of (id, text, source) rows, made up for the tests."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCS)

    return build
