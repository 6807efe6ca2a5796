import pytest
from pyspark.sql import functions as F


@pytest.fixture
def make_docs(spark):
    """Documents from a list of ``(doc_id, text)``, with further columns whose names the operators use inside."""

    def make(rows):
        docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
        extra = ("digest", "locator", "node", "part", "score", "ids", "shard", "row", "key", "toxic", "n", "words", "keep")
        return docs.withColumns({name: F.lit("x") for name in extra})

    return make


#: Null, empty and blank texts, one word, repeated rows, a row without an id, a very long word and a long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Same text here"), (5, "Same text here"), (6, "same text HERE"), (None, "no id at all"),
    (7, "a" * 50_000), (8, "over and over " * 4_000), (9, "élan — ünï 한국어 \U0001f600 \x00\x01 it's 12.5%"),
]


@pytest.fixture
def odd_docs(make_docs):
    return make_docs(ODD)
