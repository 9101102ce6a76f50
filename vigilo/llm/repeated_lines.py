"""Drop long lines that many documents repeat, such as licence texts and navigation, and keep one copy of each.

Lines are compared without the blanks around them and without regard to the case of A to Z. Only hashes and positions of
long lines are shuffled to find the repeated ones; each text is then put together again from the positions that stay.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.staging import staged
from vigilo.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
LEAST_LENGTH = 40  # characters of a line without the blanks around it
LEAST_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_hash(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """`doc_id`, `text_hash` and the positions (`dropped`, from 0) of the lines that other documents hold as well.

    A line counts if at least `least_documents` ids hold it; the largest of these ids keeps its copies. Rows without an
    id count for no line and keep no copy of a repeated one.
    """
    line = F.btrim("line", F.lit(BLANKS))
    lines = (docs.select("doc_id", _text_hash(F.col("text")).alias("text_hash"),
                         F.posexplode(_lines(F.col("text"))).alias("at", "line"))
             .where(F.length(line) >= least_length)
             .withColumn("line", F.translate(line, ascii_uppercase, ascii_lowercase))
             # Two hashes with different seeds make 128 bits.
             .select("doc_id", "text_hash", "at", F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b")))
    # As a table of its own, this side doesn't keep Spark from splitting a line that very many documents hold.
    common = staged(lines.groupBy("line_a", "line_b")
                    .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
                    .where(F.col("documents") >= least_documents), "common_lines")
    return (lines.join(common, ["line_a", "line_b"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped")))


def _kept_text(text: Column, dropped: Column) -> Column:
    """The lines at the other positions, in order. Wrapping them in an array makes Spark split the text once."""
    return F.transform(
        F.array(_lines(text)),
        lambda lines: F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda at: F.get(lines, at)), "\n"))[0]


def _thinned(docs: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    """Each row as `doc`, its text after dropping as `kept`, and `n_dropped`."""
    found = repeated_lines(docs, least_length, least_documents)
    given = docs.select(F.struct("*").alias("doc"), _text_hash(F.col("text")).alias("hash"))
    joined = given.join(found, F.col("doc.doc_id").eqNullSafe(found["doc_id"]) & (F.col("hash") == found["text_hash"]), "left")
    text, dropped = F.col("doc.text"), F.col("dropped")
    return joined.select("doc", F.when(dropped.isNull(), text).otherwise(_kept_text(text, dropped)).alias("kept"),
                         F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("long").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH,
                           least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents without their repeated lines.

    Every row stays, also if no line of it does (its text is then empty) or if it repeats another row. A null text stays
    null. Other columns stay as they are, whatever their names.
    """
    thinned = _thinned(docs, least_length, least_documents)
    return thinned.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def line_report(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per row: lines before dropping, lines dropped, and the SHA-256 of what is left. A null text is one empty line."""
    return _thinned(docs, least_length, least_documents).select(
        F.col("doc.doc_id").alias("doc_id"), F.size(_lines(F.col("doc.text"))).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to other documents that repeat them."""
    return line_report(read_table(spark, root, "documents"))
