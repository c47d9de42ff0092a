import pytest
from pyspark.sql import types as T

# Column names that operators might use for themselves.
DOCS = (T.StructType().add("doc_id", "long").add("text", "string").add("source", "string")
        .add("row", "string").add("key", "string").add("score", "string"))


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text[, source]) with clashing extra columns."""
    def build(rows):
        return spark.createDataFrame([(row[0], row[1], row[2] if len(row) > 2 else None, "r", "k", "s") for row in rows],
                                     DOCS)
    return build


#: Nulls, empty and blank texts, repeated rows, ties, and a long text.
ODD = [(1, None), (None, "a b c"), (2, ""), (3, " \t\n"), (4, "a b c"), (4, "a b c"), (5, "a  bc"), (6, "é" * 70_000),
       (7, "one two three four five six"), (8, "ONE two three four five six")]
