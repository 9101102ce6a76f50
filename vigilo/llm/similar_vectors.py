"""Groups of nearly equal embeddings under one label, found with hashes from the E8 lattice.

Each of several tables projects the vectors to eight dimensions and takes the nearest lattice point as a cell. A vector
stands in its own cell and looks into the neighbouring cells that lie nearest. Vectors that meet in a cell are linked if
their cosine is high enough. Equal vectors are one entry that counts as often as it occurs, and a crowded cell is cut
into tiles, each pair of which is a task of its own. A task returns sums and one root for each vector, not the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.components import connected_components
from vigilo.llm.lattice import near_points
from vigilo.llm.staging import staged
from vigilo.llm.vectors import unit_rows, usable
from vigilo.llm.words import mix
from vigilo.sources.tables import read_table

TABLES = 5
NEIGHBOURS = 4  # neighbouring cells that a vector looks into
CELL = 0.55  # edge of the lattice for unit vectors; with the values above, 0.1 % of pairs at cosine 0.93 never meet
TILE = 1024  # entries of a cell that are compared as one block, about
BATCH = 16384  # entries of all cells that one call compares, about


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cells of unit vectors: rows x tables x (own cell, then neighbours)."""
    random = np.random.default_rng(5)
    out = np.empty((len(vectors), TABLES, 1 + NEIGHBOURS), np.int64)
    for table in range(TABLES):
        lines = random.standard_normal((vectors.shape[1], 8)) / np.sqrt(8) / CELL
        points = near_points(vectors @ lines + random.random(8), NEIGHBOURS)
        code = np.full(points.shape[:2], table + 1, np.uint64)
        for k in range(8):
            code = mix(code * np.uint64(31) + np.round(points[:, :, k] * 2).astype(np.int64).view(np.uint64))
        out[:, table] = code.view(np.int64)
    return out


def _place(batches):
    for batch in batches:
        if len(batch):
            found = cells(unit_rows(batch["embedding"])).reshape(len(batch), -1)
            yield batch.assign(cells=list(found))


def _first_meetings(found: np.ndarray, a: np.ndarray, b: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) of rows meet in no cell before the one given.

    The cells where a pair can meet are, table by table, the own cell of a and then that of b.
    """
    first, pending = np.zeros(len(a), bool), np.ones(len(a), bool)
    for table in range(TABLES):
        for own, other in ((a, b), (b, a)):
            place = found[own, table, 0]
            meet = pending & (found[other, table] == place[:, None]).any(axis=1)
            first |= meet & (place == cell)
            pending &= ~meet
    return first


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` rows the least row that links (a, b) lead to."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _near_pairs(rows: pd.DataFrame, vectors: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are in one cell and pair of tiles, of which one is in its own cell, and that are near."""
    own, tile, first, second = (rows[c].to_numpy() for c in ("own", "tile", "first", "second"))
    cell = rows["cell"].to_numpy()
    new = (cell[1:] != cell[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    bounds = [0, *(np.flatnonzero(new) + 1).tolist(), len(rows)]
    pairs = []
    for start, end in zip(bounds, bounds[1:]):
        left = right = np.arange(start, end)
        if first[start] != second[start]:
            left, right = left[tile[start:end] == first[start]], right[tile[start:end] == second[start]]
        near = (vectors[left] @ vectors[right].T >= least_cosine) & (own[left][:, None] | own[right])
        a, b = np.nonzero(near)
        if first[start] == second[start]:
            a, b = a[a < b], b[a < b]
        if len(a):
            pairs.append((left[a], right[b]))
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _link(least_cosine: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "first", "second", "entry"], ignore_index=True)
        vectors = unit_rows(rows["embedding"])
        a, b = _near_pairs(rows, vectors, least_cosine)
        entry, cell = rows["entry"].to_numpy(), rows["place"].to_numpy()[a]
        a, b = np.where(entry[a] < entry[b], a, b), np.where(entry[a] < entry[b], b, a)
        members, at = np.unique(entry[np.concatenate([a, b])], return_index=True)
        at = np.concatenate([a, b])[at]
        a, b = np.searchsorted(members, entry[a]), np.searchsorted(members, entry[b])
        links = np.zeros(len(members))
        if len(members):
            new = _first_meetings(cells(vectors[at]), a, b, cell)
            copies = rows["copies"].to_numpy()[at]
            links += np.bincount(a[new], copies[b[new]], len(members)) + np.bincount(b[new], copies[a[new]], len(members))
        return pd.DataFrame({"entry": members, "links": links.astype(np.int64),
                             "root": members[_roots(a, b, len(members))]})
    return link


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Per vector: how many others of its label it is linked with, and the least vec_id that links lead to.

    `vectors` has `vec_id`, `embedding` and `label`. A vector without a label, or one that is null, zero or holds null
    or non-finite components, has no links. Rows that repeat a vec_id are one vector, the least of them; rows without
    an id are left out.
    """
    given = staged(vectors.where("vec_id IS NOT NULL").groupBy("vec_id")
                   .agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*"), "vectors")
    whole = given.where(F.col("label").isNotNull() & usable(F.col("embedding")))
    entries = staged(whole.groupBy("label", "embedding").agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies")),
                     "vector_entries")
    schema = f"label {entries.schema['label'].dataType.simpleString()}, " \
             f"embedding {entries.schema['embedding'].dataType.simpleString()}, entry long, copies long, cells array<long>"
    placed = staged(
        staged(entries.mapInPandas(_place, schema), "vector_cells")
        .select("label", "entry", F.posexplode("cells").alias("at", "place"))
        .select("entry", "place", F.xxhash64("label", "place").alias("cell"), (F.col("at") % (1 + NEIGHBOURS) == 0).alias("own")),
        "vector_places")
    met = (placed.groupBy("cell").agg(F.count("*").alias("held"), F.max("own").alias("lived_in"))
           .where("held > 1 AND lived_in").select("cell", F.ceil(F.col("held") / TILE).alias("tiles")))
    tiled = (placed.join(met, "cell")
             .withColumn("tile", F.pmod(F.xxhash64("entry"), F.col("tiles")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("first", F.least("tile", "with")).withColumn("second", F.greatest("tile", "with")).drop("with"))
    tiled = staged(tiled.drop("tiles"), "vector_tiles")
    batches = 1 + tiled.count() // BATCH
    linked = staged(
        tiled.join(entries.select("entry", "copies", "embedding"), "entry")
        .withColumn("batch", F.pmod(F.xxhash64("cell", "first", "second"), F.lit(batches)))
        .groupBy("batch").applyInPandas(_link(least_cosine), "entry long, links long, root long"), "vector_links")
    components = connected_components(linked.select("entry", "root"))
    summed = (entries.join(linked.groupBy("entry").agg(F.sum("links").alias("links")), "entry", "left")
              .join(components.withColumnRenamed("node", "entry"), "entry", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "entry").alias("component_id")))
    members = whole.join(summed, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (given.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93, with the one to keep."""
    return similar_vectors(read_table(spark, root, "embeddings"))
