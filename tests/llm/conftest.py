"""A documents table with odd rows, made up for the tests."""

import pytest

ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "a", 10),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank today", "en", "b", 10),
    (3, None, "en", None, None),
    (4, "", None, "a", 0),
    (5, "word", "de", "a", 4),
    (6, " \n\t ", "de", "b", 4),
    (7, "long " * 30_000 + "end", "en", "a", 150_003),
    (8, "naïve 語 👍  text\r\nwith odd   blanks ", "fr", None, 9),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = spark.createDataFrame(ROWS, schema)
    return rows.selectExpr("*", "1 AS shard", "'x' AS kept", "2 AS piece", "3 AS copies")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
