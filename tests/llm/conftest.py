from __future__ import annotations

import pytest

# Made-up texts: an ordinary one, a null, an empty one, repeated rows, a long one and odd white space.
TEXTS = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (4, "a  b\t c\n\nd"),
         (5, "word " * 3000), (6, "The quick brown fox jumps over the lazy dog."), (7, "é ü ß <|endoftext|> it's"),
         (7, "é ü ß <|endoftext|> it's"), (None, "no id")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, ids string, region string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts and with columns named like those the jobs make."""
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), "x", None, "y") for i, t in TEXTS],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
