"""Connected components of a graph whose edges are a table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.staging import staged


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the least of its node's others and the node itself."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its least one."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_towards_least(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).where("node != other").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and itself, to the least of them."""
    down = _towards_least(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")))
    return (down.select("other", "least").union(down.select("node", "least")).toDF("node", "other")
            .where("node != other").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node that is not the least of its component, that least one: `node`, `component`.

    `edges` has two columns of ids, in any direction; repeated edges and loops do no harm.
    """
    edges = staged(edges.toDF("node", "other").where("node != other").distinct(), "edges")
    before = _fingerprint(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)), "edges")
        after = _fingerprint(edges)
        if after == before:
            return edges.select("node", F.col("other").alias("component"))
        before = after
