"""Ranked search for texts by their words, with the best position algorithm.

Every word of a query has a list of the documents that hold it, by falling impact. Reading the lists from the top, each
document found is looked up in all of them at once, which also marks its positions as seen. Down to its best position, a
list has no position unseen, so no document yet unknown can score more than the impacts there add up to. Reading stops
once that is less than the score of the last place.

Documents are searched in parts, each with lists of its own. A task carries its best scores from part to part, so later
parts stop sooner, and passes on one short result per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.batches import parts
from vigilo.llm.staging import staged
from vigilo.llm.words import word_hashes
from vigilo.sources.tables import read_table

PLACES = 10
QUERIES_TOGETHER = 10_000  # queries that are searched in one pass over the documents
READ_FIRST = 16  # entries of each list read at first; every further step reads twice as many
SALTS = 64

Query = tuple[np.ndarray, np.ndarray]  # its words, as positions in the sorted word hashes, and how often it holds each


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of ASCII letters and digits and of any other characters), A to Z in lower case."""
    return word_hashes(pc.ascii_lower(texts), lower=False)


def _parsed(texts: list[str]) -> tuple[np.ndarray, list[Query]]:
    hashes, bounds = _words(pa.array(texts, pa.string()))
    known, at = np.unique(hashes, return_inverse=True)
    return known, [np.unique(at[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]


def matches(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document with any word: `doc_id`, its number of words `n`, the known words it holds, and how often."""
    def count(batches):
        for batch in batches:
            for part in parts(batch, "text"):
                hashes, bounds = _words(part["text"])
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hits = np.flatnonzero(known[at] == hashes) if len(known) else np.zeros(0, np.int64)
                held = (np.searchsorted(bounds, hits, "right") - 1) * len(known) + at[hits]
                pairs, times = np.unique(held, return_counts=True)
                starts = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(values.astype(np.int32)))
                         for values in (pairs % max(len(known), 1), times)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "words", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInArrow(count, f"doc_id {kind}, n long, words array<int>, times array<int>").where("n > 0"))


class ImpactLists:
    """The impact lists of a part of the documents, and each document's places in them."""

    def __init__(self, word: np.ndarray, impact: np.ndarray, starts: np.ndarray, known: int):
        """Words and impacts stand by document; `starts` tells where each document's begin."""
        order = np.lexsort((-impact, word))
        self.word, self.impact, self.starts = word, impact, starts
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed_doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[order]
        self.listed_impact = impact[order]
        self.bounds = np.searchsorted(word[order], np.arange(known + 1))
        self.unseen = np.ones(len(order), bool)
        self.unknown = np.ones(len(starts) - 1, bool)
        self.repeats = np.zeros(known, np.int64)

    def search(self, query: Query, places: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, among them all of the best `places` that score above 0 and at least `floor`."""
        words, repeats = query
        held = self.bounds[words] < self.bounds[words + 1]
        words, repeats = words[held], repeats[held]
        self.repeats[words] = repeats
        begin, end = self.bounds[words], self.bounds[words + 1]
        read, best, step = begin.copy(), begin.copy(), READ_FIRST
        docs, scores, marked = [np.zeros(0, np.int64)], np.zeros(0, np.int64), []
        while (read < end).any():
            ahead = read[:, None] + np.arange(step)
            found = np.unique(self.listed_doc[ahead[ahead < end[:, None]]])
            found = found[self.unknown[found]]
            read, step = np.minimum(read + step, end), 2 * step
            if len(found):
                score, places_seen = self._look_up(found)
                self.unknown[found] = False
                self.unseen[places_seen] = False
                docs.append(found)
                scores = np.concatenate([scores, score])
                marked.append(places_seen)
            for k, (at, stop) in enumerate(zip(best, end)):
                ahead = self.unseen[at:stop]
                gap = int(ahead.argmax()) if at < stop else 0
                best[k] = at + gap if at < stop and ahead[gap] else stop
            last = np.where(best < end, self.listed_impact[np.maximum(best - 1, begin)], 0)
            kth = max(floor, int(np.partition(scores, -places)[-places])) if len(scores) >= places else floor
            if (repeats * last).sum() < kth:
                break
        docs = np.concatenate(docs)
        self.unknown[docs] = True
        for seen in marked:
            self.unseen[seen] = True
        self.repeats[words] = 0
        good = scores >= max(floor, 1)
        return docs[good], scores[good]

    def _look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of documents, and their places in the lists of the query."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes)
        repeats = self.repeats[self.word[entries]]
        scores = np.add.reduceat(self.impact[entries] * repeats, ends - sizes)
        return scores, self.place[entries[repeats > 0]]


def _best(found: DataFrame, places: int) -> DataFrame:
    """The best documents of each query. Salted groups are cut down first, so no task sorts all results of a query."""
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], ["query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return found


def _search_block(docs: DataFrame, texts: list[str], places: int) -> DataFrame:
    """`query` (position in `texts`), `rank`, `doc_id` and `score`."""
    known, queries = _parsed(texts)
    held = staged(matches(docs, known), "search_matches")
    total = held.agg(F.count("*"), F.sum("n")).first()
    n_docs, n_words = total[0], total[1] or 1
    weights = np.zeros(len(known), np.int64)
    # At most one row for each word of this block's queries comes back.
    for row in held.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[row["word"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))

    def search(batches):
        best = [(np.zeros(0, np.int64), pa.array([], kind)) for _ in queries]
        for batch in batches:
            words, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
            starts = batch["words"].offsets.to_numpy().astype(np.int64)
            starts -= starts[0]
            size = 25 + 75 * batch["n"].to_numpy() * n_docs // n_words
            impact = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(size, np.diff(starts))))
            lists = ImpactLists(words, impact, starts, len(known))
            for k, query in enumerate(queries):
                scores, ids = best[k]
                docs_found, more = lists.search(query, places, int(scores[-1]) if len(scores) >= places else 0)
                if len(more):
                    scores = np.concatenate([scores, more])
                    ids = pa.concat_arrays([ids, batch["doc_id"].take(pa.array(docs_found))])
                    order = pc.sort_indices(pa.table({"score": scores, "doc_id": ids}),
                                            [("score", "descending"), ("doc_id", "ascending")])[:places]
                    best[k] = scores[order.to_numpy()], ids.take(order)
        for k, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(ids), pa.int32()), ids, pa.array(scores)], ["query", "doc_id", "score"])

    kind = _arrow_type(docs)
    found = held.mapInArrow(search, f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    return _best(found, places)


def _arrow_type(docs: DataFrame) -> pa.DataType:
    return docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type


def search(docs: DataFrame, queries: DataFrame, places: int = PLACES) -> DataFrame:
    """The best documents for each query text: `item_id`, `rank` (from 1), `doc_id` and `score`.

    `docs` has `doc_id` and `text`, `queries` has `item_id` and `text`. Equal scores rank by smaller id; documents that share
    no word with a query are not in its result. Null texts have no words, documents without an id take no part, and repeated
    documents rank one by one. Texts that share an item id are one query; repeated rows of it count once.
    """
    spark = docs.sparkSession
    items = staged(queries.groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_set("text"))).alias("text")), "queries")
    blocks = max(1, -(-items.count() // QUERIES_TOGETHER))
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        ids = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_search_block(docs, [r["text"] for r in rows], places).join(ids, "query")
                       .select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
