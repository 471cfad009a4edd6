import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns that clash with the
    names operators use themselves."""
    def build(rows):
        schema = "doc_id long, text string, id string, key string, items string, kept string, component string"
        return spark.createDataFrame([(i, text, "x", None, "y", "z", None) for i, text in rows], schema)

    return build
