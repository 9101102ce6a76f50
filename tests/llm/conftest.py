from __future__ import annotations

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls in every column, an empty and a very long text, repeats and extra columns."""
    rows = [(1, "the cat sat on the mat and looked at the dog", "en", "a", 44), (1, "the cat sat on the mat and looked at the dog", "en", "a", 44),
            (2, None, None, None, None), (3, "", "en", "a", 0), (4, "1234 --- !!!", "en", "b", 12), (None, "no id here at all today", None, "b", 23),
            (5, "word " * 60_000, "en", None, 300_000), (6, "un chat noir dort sur le lit de ma soeur", "fr", "b", 40)]
    return (spark.createDataFrame(rows, DOCS).withColumn("score", F.lit(7)).withColumn("first", F.lit("x"))
            .withColumn("size", F.lit(None).cast("int")))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
