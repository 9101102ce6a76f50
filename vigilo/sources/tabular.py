"""Log-query tabular results: column names plus positional rows of text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TABULAR_SCHEMA = StructType([StructField("tables", ArrayType(StructType([
    StructField("columns", ArrayType(StructType([StructField("name", StringType())]))),
    StructField("rows", ArrayType(ArrayType(StringType()))),
]))) ])

# Where the first table, its columns and a row of it stand: the keys of all open brackets, "" for members of lists.
TABLE = ["", "tables", ""]
COLUMNS, ROW = TABLE + ["columns"], TABLE + ["rows", ""]

# Strings up to the next bracket (the last one is its key), a bracket, a line end, or a string that does not end here.
_MARK = re.compile(r'(?:"((?:[^"\\\n]|\\.)*+)"[^][{}"\n]*+)++|[][{}\n]|"[^\n]*')


def small_documents(pieces: Iterable[str], n_rows: int = 1000) -> Iterator[str]:
    """Cut documents into small ones of the same form: the columns and up to ``n_rows`` rows of the first table.

    ``pieces`` is the text of the documents (one per line), split at every "]". A document can hold a whole
    day, so it is cut while it is read and never held as a whole, unless its rows come before its columns.
    Of a document that breaks off, the whole rows are kept.
    """
    path, key, columns, rows, value, rest = [], "", None, [], [], ""

    def document():
        return f'{{"tables":[{{"columns":{columns or "null"},"rows":[{",".join(rows)}]}}]}}'

    for some in batched(pieces, 1000):
        text, start, rest = rest + "]".join(some) + "]", 0, ""
        end = len(text)
        for mark in _MARK.finditer(text):
            first = text[mark.start()]
            if first == '"':
                if mark[1] is not None:
                    key = mark[1]
                elif mark.end() == len(text):
                    end, rest = mark.start(), text[mark.start():]
            elif first == "[" and not path:
                continue  # a list of documents
            elif first in "[{":
                path.append(key if path else "")
                key = ""
                if path in (COLUMNS, ROW):
                    value, start = [], mark.start()
            elif first == "\n":
                if rows and columns:
                    yield document()
                path, key, columns, rows = [], "", None, []
            elif path:
                if path in (COLUMNS, ROW):
                    done = "".join(value) + text[start:mark.end()]
                    if path == ROW:
                        rows.append(done)
                    else:
                        columns = done
                if rows and (path == TABLE or columns and len(rows) >= n_rows):
                    yield document()
                    rows = []
                if path == TABLE:
                    path[1], columns = "tables read", None
                path.pop()
                key = ""
        if path[:4] == COLUMNS or path[:5] == ROW:
            value.append(text[start:end])
    if rows and columns:
        yield document()


def tabular_rows(docs: DataFrame) -> DataFrame:
    """One map (column name to text) per row of each document's first table."""
    first = docs.select(F.col("tables")[0].alias("t"))
    names = F.transform(F.col("t.columns"), lambda c: c["name"])
    # The names are taken out before the rows are dealt out: else every row carries a copy of its whole document.
    parts = first.select(names.alias("names"), F.col("t.rows").alias("rows"))
    return parts.select("names", F.explode("rows").alias("row")).select(F.map_from_arrays("names", "row").alias("m"))


def read_tabular(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents (one per line) holding a tabular result; returns one map per row."""
    pieces = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={
            "textinputformat.record.delimiter": "]",
            "mapreduce.input.fileinputformat.input.dir.recursive": "true",
            # One task reads a file from its start, since a bracket's meaning depends on all text before it.
            "mapreduce.input.fileinputformat.split.minsize": str(2**62),
        }).values()
    return tabular_rows(spark.read.schema(TABULAR_SCHEMA).json(pieces.mapPartitions(small_documents)))
