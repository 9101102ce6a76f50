"""Pack tokenised documents into training sequences of a fixed length with little padding.

A document longer than a sequence is cut into full ones and a rest. The lengths of all pieces are counted in steps of a
few tokens, the cutting-stock program over these counts gives the patterns of lengths that fill sequences best, and the
pieces of each length, in a fixed order, take the places that the patterns have for it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.batches import parts
from vigilo.llm.cutting_stock import cutting_patterns
from vigilo.llm.staging import staged
from vigilo.llm.word_tokens import WordTokenizer
from vigilo.sources.tables import read_table

SEQUENCE = 2048
STEP = 16  # tokens; lengths are rounded up to a multiple of it when patterns are made
END_ID = 1  # closes every document
RANKED_TOGETHER = 100_000  # pieces that one task puts in order, about

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all documents; a null text is an empty one, which has the closing id alone."""
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            for part in parts(batch, "text"):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.ids(part["text"])):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    rows += [(doc_id, start, min(SEQUENCE, len(ids) - start), zlib.crc32(ids[start:start + SEQUENCE]),
                              len(ids)) for start in range(0, len(ids), SEQUENCE)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], columns)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """The pieces with their place, from 0, among those of their size; hash groups keep each task's share small."""
    groups = 1 + total // RANKED_TOGETHER
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (grouped.groupBy("size", "part").agg(F.count("*").alias("here"))
             .select("size", "part", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("ahead")))
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    return (grouped.withColumn("place", F.row_number().over(order) - 1).join(ahead, ["size", "part"])
            .withColumn("place", F.col("place") + F.col("ahead")).drop("part", "ahead"))


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where every piece of every document goes: its sequence and the offset there.

    Rows that repeat a document are packed as often. An empty table has no sequences.
    """
    pieces = staged(cut_documents(docs, tokenizer_path)
                    .withColumn("size", F.ceil(F.col("length") / STEP).cast("int")), "pieces")
    counts = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}  # at most SEQUENCE / STEP rows
    places: dict[int, list[tuple[int, int, int]]] = {size: [] for size in counts}  # first place, places each, sequence
    taken, sequences = dict.fromkeys(counts, 0), 0
    for pattern, times in cutting_patterns(counts, SEQUENCE // STEP):
        for size, each in pattern.items():
            places[size].append((taken[size], each, sequences))
            taken[size] += each * times
        sequences += times
    tables = {size: np.array(rows).T for size, rows in places.items()}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place, sequence = batch["place"].to_numpy(), np.zeros(len(batch), np.int64)
            for size, rows in batch.groupby("size").indices.items():
                first, each, base = tables[size]
                at = np.searchsorted(first, place[rows], "right") - 1
                sequence[rows] = base[at] + (place[rows] - first[at]) // each[at]
            yield batch.drop(columns=["size", "place"]).assign(sequence_id=sequence)

    before = (Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "doc_id", "start", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (_ranked(pieces, sum(counts.values())).select(*[c.split()[0] for c in PIECES.split(", ")], "size", "place")
            .mapInPandas(assign, PIECES + ", sequence_id long")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
