"""Nearest neighbours of a set of queries by counting collisions on many single projections.

Vectors are projected on random lines; each line keeps its vectors as a sorted array. A query opens a window around its
own projection on every line and widens all windows together: radius after radius, only what newly falls into a window
is counted. A vector that is in enough windows is verified by its exact cosine. The needed count is such that a vector
within the current radius reaches it with probability `recall`, so a query may stop once it knows k vectors within the
radius. If that never happens, the widest windows hold every vector.

The index is cut into blocks by a hash of the vector's id. Blocks of queries meet every block of the index; the best k
of all blocks are the answer.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.staging import staged
from vigilo.llm.vectors import cosines, unit_rows, usable
from vigilo.sources.tables import read_table

LINES = 96
INDEX_BLOCK = 8192  # vectors per block of the index, about
QUERY_BLOCK = 16384  # queries per block, about; the index is copied once for each
AT_ONCE = 2048  # queries whose windows are held in memory together
WINDOW = 1.0  # half width of a window, per unit of radius
FIRST_RADIUS, GROWTH, LAST_RADIUS = 0.25, 1.15, 2.0  # of unit vectors; no two are further apart than 2
RADII = np.append(FIRST_RADIUS * GROWTH ** np.arange(np.ceil(np.log(LAST_RADIUS / FIRST_RADIUS) / np.log(GROWTH))), LAST_RADIUS)


def needed_collisions(lines: int, recall: float) -> int:
    """Most collisions that a vector at the radius still reaches with probability `recall`."""
    hit = erf(WINDOW / sqrt(2))
    chance, total, count = (1 - hit) ** lines, 0.0, 0
    while total + chance <= 1 - recall:
        total += chance
        chance *= (lines - count) / (count + 1) * hit / (1 - hit)
        count += 1
    return count


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int = LINES, recall: float = 0.98):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(11).standard_normal((lines, vectors.shape[1]))
        projected = self.directions @ vectors.T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.needed = needed_collisions(lines, recall)

    def nearest(self, query_ids: list[int], queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """Query id, id and cosine of the k nearest vectors found for each query, nearest first, ties to the smaller id."""
        centres = self.directions @ queries.T
        wide = np.append(WINDOW * RADII[:-1], np.inf)[:, None]
        # Where each window begins and ends on each line: lines x radii x queries, with the empty window first.
        low, high = (np.empty((len(centres), len(RADII) + 1, len(queries)), np.int32) for _ in range(2))
        for line, (row, centre) in enumerate(zip(self.sorted, centres)):
            low[line, 0] = high[line, 0] = np.searchsorted(row, centre)
            low[line, 1:] = np.searchsorted(row, centre - wide)
            high[line, 1:] = np.searchsorted(row, centre + wide, "right")
        return [(query_id, *hit) for at, query_id in enumerate(query_ids)
                for hit in self._widen(query_id, queries[at], k, low[:, :, at].T.tolist(), high[:, :, at].T.tolist())]

    def _widen(self, query_id: int, query: np.ndarray, k: int, low: list, high: list) -> list[tuple[int, float]]:
        counts = np.zeros(len(self.ids), np.int64)
        found_ids, found = np.zeros(0, self.ids.dtype), np.zeros(0)
        verified = np.zeros(len(self.ids), bool)
        for step, radius in enumerate(RADII.tolist(), 1):
            rings = [line[a:b] for line, a, b in zip(self.order, low[step], low[step - 1])]
            rings += [line[a:b] for line, a, b in zip(self.order, high[step - 1], high[step])]
            counts += np.bincount(np.concatenate(rings), minlength=len(counts))
            fresh = np.flatnonzero((counts >= self.needed) & ~verified)
            if len(fresh):
                verified[fresh] = True
                fresh = fresh[self.ids[fresh] != query_id]
                found_ids = np.concatenate([found_ids, self.ids[fresh]])
                found = np.concatenate([found, cosines(query, self.vectors[fresh])])
                best = np.lexsort((found_ids, -found))[:k]
                found_ids, found = found_ids[best], found[best]
            if len(found) == k and 2 - 2 * found[-1] <= radius * radius:
                break
        return list(zip(found_ids.tolist(), found.tolist()))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.98) -> DataFrame:
    """The k nearest of `vectors` by cosine for each row of `queries`: query_id, rank, vec_id, score.

    Both have `vec_id` and `embedding`. A row is never its own neighbour; rows that repeat a vec_id count once, and of
    different vectors under one id one is taken. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do rows without an id. Ties go to the smaller vec_id. Queries find fewer than k only if there
    are fewer vectors. Empty tables give an empty result.
    """
    clean = [staged(t.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                    .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
             for t in (vectors, queries)]
    blocks, chunks = (1 + t.count() // size for t, size in zip(clean, (INDEX_BLOCK, QUERY_BLOCK)))

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Each row with its own block, once for every block of the other side."""
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<bigint>"))))

    def meet(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(asked):
            table = CollisionIndex(index["vec_id"].to_numpy(), unit_rows(index["embedding"]), recall=recall)
            for start in range(0, len(asked), AT_ONCE):
                some = asked[start:start + AT_ONCE]
                rows += table.nearest(some["vec_id"].tolist(), unit_rows(some["embedding"]), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    met = (dealt(clean[0], "block", blocks, "chunk", chunks).groupBy("block", "chunk")
           .cogroup(dealt(clean[1], "chunk", chunks, "block", blocks).groupBy("block", "chunk"))
           .applyInPandas(meet, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
