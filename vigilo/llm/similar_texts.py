"""Near-duplicate documents by the Jaccard similarity of their shingles, weighted by TF-IDF or plain.

A shingle is a run of five words; a repeated one counts as often as it occurs. Its weight falls with the share of
documents that hold it, smoothed so that only shingles in a few per cent of the corpus or more lose much. What a large
group of near copies shares weighs little for that reason, so a pair also counts if its plain similarity is high enough.
Consistent samples of each document, weighted and plain ones, are banded: documents that agree on a band are compared
in full.

Documents with equal words are one text from the start. Texts of a band that many share are compared in blocks, each
pair of blocks in a task of its own, which returns one link for each text instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.batches import parts
from vigilo.llm.components import connected_components
from vigilo.llm.sampling import plain_samples, weighted_samples
from vigilo.llm.staging import staged
from vigilo.llm.words import mix, shingle_hashes, word_hashes
from vigilo.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 12, 4  # of each kind of sample; 0.2 % of pairs at similarity 0.8 agree on no band
SLOT_BITS = 18  # document frequencies are counted in 2**18 hashed slots
SMOOTHING = 0.05  # share of the corpus added to every document frequency
BLOCK = 512  # texts compared as one block, about
MARK_BITS = 26  # candidates are marked in a table of 2**26 bits, 8 MB


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text as sorted 32-bit elements, whose high bits are the slot of the shingle.

    The second and later occurrences of a shingle are elements of their own.
    """
    shingles, bounds = shingle_hashes(*word_hashes(texts), SHINGLE)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((shingles, owner))
    shingles = shingles[order]
    again = np.zeros(len(shingles), np.int64)
    same = np.flatnonzero((shingles[1:] == shingles[:-1]) & (owner[1:] == owner[:-1])) + 1
    if len(same):
        runs = np.concatenate([[0], np.flatnonzero(np.diff(same) > 1) + 1])
        again[same] = np.arange(len(same)) - np.repeat(runs, np.diff([*runs, len(same)])) + 1
    slot = shingles >> np.uint64(64 - SLOT_BITS)
    rest = mix(shingles + again.astype(np.uint64)) >> np.uint64(32 + SLOT_BITS)
    return ((slot << np.uint64(32 - SLOT_BITS)) | rest).astype(np.uint32), bounds


def _parts(batches):
    for batch in batches:
        yield from parts(batch, "text")


def _count_slots(batches):
    """How many documents of this task hold a shingle of each slot."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for part in _parts(batches):
        elements, bounds = _elements(part["text"])
        slots = (elements >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        first = np.ones(len(slots), bool)
        first[1:] = (slots[1:] != slots[:-1]) | (owner[1:] != owner[:-1])
        counts += np.bincount(slots[first], minlength=len(counts))
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held], pa.int64())], ["slot", "documents"])


def slot_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each slot's shingles, from 1 for a rare one down; the table's size doesn't depend on the corpus."""
    total = max(docs.count(), 1)
    counted = docs.select("text").mapInArrow(_count_slots, "slot int, documents long").groupBy("slot").agg(
        F.sum("documents").alias("documents")).toArrow()
    share = np.zeros(1 << SLOT_BITS)
    share[counted["slot"].to_numpy()] = counted["documents"].to_numpy() / total
    return np.log1p(1 / (share + SMOOTHING)) / np.log1p(1 / SMOOTHING)


def _digests(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of all shingles of each text, in any order."""
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _sketch(weights: np.ndarray):
    log_weights = np.log(weights)

    def sketch(batches):
        for part in _parts(batches):
            elements, bounds = _elements(part["text"])
            samples = weighted_samples(elements.astype(np.uint64), log_weights[elements >> np.uint32(32 - SLOT_BITS)],
                                       bounds, BANDS * ROWS)
            samples = np.hstack([samples, plain_samples(elements.astype(np.uint64), bounds, BANDS * ROWS)])
            bands = np.zeros((len(part), 2 * BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(31) + samples[:, row::ROWS] + np.uint64(row))
            bands += np.arange(2 * BANDS, dtype=np.uint64)
            offsets = pa.array(np.arange(0, bands.size + 1, 2 * BANDS), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), pa.array(_digests(elements, bounds)), pa.array(np.diff(bounds), pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "digest", "shingles", "bands"])
    return sketch


def _mark(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << MARK_BITS))


def _marks(ids: DataFrame) -> np.ndarray:
    """A bit for every hashed doc_id of a table, packed into bytes; its size doesn't depend on the table."""
    place = _mark("doc_id") + 1  # the bitmap functions count from one
    packed = (ids.groupBy((F.bitmap_bucket_number(place) - 1).alias("row"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    marks = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for row, bits in zip(packed["row"].to_pylist(), packed["bits"].to_pylist()):
        marks[row] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _marked_elements(marks: np.ndarray):
    """The shingles of the documents that are marked, and of a few others that share a bit with one."""
    def pick(batches):
        for part in _parts(batches):
            place = part["mark"].to_numpy()
            part = part.filter(pa.array((marks[place >> 3] >> (place & 7) & 1).astype(bool)))
            if len(part):
                elements, bounds = _elements(part["text"])
                data = elements.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(_digests(elements, bounds)),
                    pa.array([data[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["doc_id", "digest", "elements"])
    return pick


def _similarities(left: list[np.ndarray], right: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every text of the one list with every text of the other.

    Only elements that occur on both sides can be shared; for these, a product of matrices adds up what pairs share.
    """
    def flat(texts):
        return np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])

    (a, a_owner), (b, b_owner) = flat(left), flat(right)
    weight = weights[a >> np.uint32(32 - SLOT_BITS)], weights[b >> np.uint32(32 - SLOT_BITS)]
    totals = np.bincount(a_owner, weight[0], len(left))[:, None] + np.bincount(b_owner, weight[1], len(right))
    shared = np.intersect1d(a, b)
    common = np.zeros((len(left), len(right)))
    a_in, b_in = np.isin(a, shared), np.isin(b, shared)
    a_at, b_at = np.searchsorted(shared, a[a_in]), np.searchsorted(shared, b[b_in])
    for start in range(0, len(shared), 4096):
        end = min(start + 4096, len(shared))
        sides = []
        for at, owner, values, count in ((a_at, a_owner[a_in], weight[0][a_in], len(left)),
                                         (b_at, b_owner[b_in], np.ones(b_in.sum()), len(right))):
            here = (at >= start) & (at < end)
            side = np.zeros((count, end - start), np.float32)
            side[owner[here], at[here] - start] = values[here]
            sides.append(side)
        common += sides[0] @ sides[1].T
    return common / np.maximum(totals - common, 1e-12)


def _near(left: list[np.ndarray], right: list[np.ndarray], weights: np.ndarray, least: float) -> np.ndarray:
    """Which pairs have a weighted or a plain similarity of at least `least`."""
    weighted = _similarities(left, right, weights)
    near = weighted >= least
    # A pair of that plain similarity has at least this weighted one: all it shares has the least weight, the rest weighs 1.
    lowest = least * weights.min() / (least * weights.min() + 1 - least) - 1e-4
    if (~near & (weighted >= lowest)).any():
        near |= _similarities(left, right, np.ones_like(weights)) >= least
    return near


def _compare(weights: np.ndarray, least: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, second = key[1:]
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        texts = [np.frombuffer(e, "<u4") for e in rows["elements"]]
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "other": []})
        a, b = np.nonzero(_near([texts[k] for k in left], [texts[k] for k in right], weights, least))
        a, b = left[a], right[b]
        root = np.arange(len(ids))
        while True:
            new = root.copy()
            np.minimum.at(new, a, root[b])
            np.minimum.at(new, b, root[a])
            new = new[new]
            if (new == root).all():
                break
            root = new
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"node": ids[linked], "other": ids[root[linked]]})
    return compare


def similar_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per document: `class_id`, the least doc_id among the texts that links of similarity `least` or more lead to.

    `kept` marks that document. Texts without words, null ones too, are classes of their own. Rows that repeat a doc_id
    are one document, in the class of the least of its texts' classes; rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    weights = slot_weights(docs)
    sketches = staged(docs.mapInArrow(
        _sketch(weights), "doc_id long, digest long, shingles long, bands array<long>"), "sketches")
    equal = F.struct("digest", "shingles")
    texts = staged(sketches.where("shingles > 0").groupBy(equal.alias("text")).agg(F.min("doc_id").alias("first")), "texts")
    members = sketches.where("shingles > 0").select("doc_id", equal.alias("text")).join(texts, "text").select("doc_id", "first")
    # Bands that hold the same texts would repeat the same comparisons: one of them is enough.
    banded = (sketches.join(texts, (F.col("first") == F.col("doc_id")) & (F.col("text") == equal), "left_semi")
              .dropDuplicates(["doc_id", "digest"]).select("doc_id", "digest", F.explode("bands").alias("band")))
    banded = staged(banded, "bands")
    bands = (banded.groupBy("band").agg(F.count("*").alias("held"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("who"))
             .where("held > 1").groupBy("held", "who").agg(F.min("band").alias("band"))
             .select("band", F.ceil(F.col("held") / BLOCK).alias("blocks")))
    placed = (banded.join(bands, "band")
              .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("doc_id", "digest", "band", "block", F.least("block", "with").alias("first"),
                      F.greatest("block", "with").alias("second")))
    placed = staged(placed, "comparisons")
    # Only the texts that have a comparison ahead go through the shuffle.
    candidates = (docs.withColumn("mark", _mark("doc_id"))
                  .mapInArrow(_marked_elements(_marks(placed)), "doc_id long, digest long, elements binary"))
    links = (candidates.join(placed.select("doc_id", "digest").distinct(), ["doc_id", "digest"], "left_semi")
             .dropDuplicates(["doc_id", "digest"]).join(placed, ["doc_id", "digest"]).groupBy("band", "first", "second")
             .applyInPandas(_compare(weights, least), "node long, other long"))
    # A document that stands with several texts links them.
    same = members.where("doc_id != first").toDF("node", "other")
    classes = connected_components(links.unionByName(same))
    return (docs.select("doc_id").distinct().join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def without_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of each class of copies and near copies: the one with the least doc_id, or any if none has an id.

    Every row is compared by itself, so rows that repeat or lack an id are copies only if their texts are.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    classes = similar_texts(rows.select(F.col("row").alias("doc_id"), "doc.text"), least).select(
        F.col("doc_id").alias("row"), "class_id")
    members = staged(rows.select("row", "doc.doc_id").join(classes, "row"), "members")
    first = members.groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    copies = staged(members.select("row").join(first, "row", "left_anti"), "copies")
    return rows.join(copies, "row", "left_anti").select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that are copies or near copies of each other, with the one to keep."""
    return similar_texts(read_table(spark, root, "documents"))
