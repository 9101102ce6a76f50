"""Text quality by a factorisation machine over hashed words, structure statistics and length.

Every word of a text is a feature of weight one over the number of words, every statistic a feature of its own, and each
pair of features interacts through the product of two short vectors. The sum over all pairs is half the difference of
the square of the summed vectors and the sum of the squared ones, so a text is scored in time linear in its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.learning import held_out, sample_per_class
from vigilo.llm.words import word_hashes
from vigilo.sources.tables import read_table

WORD_SLOTS = 1 << 14
FACTORS = 8
LEARNED_DOCS = 1000  # per label
STEPS = 60
TOGETHER = 1000  # texts at a time

_CLASSES = {"upper": lambda b: (b >= 65) & (b <= 90), "digit": lambda b: (b >= 48) & (b <= 57), "space": lambda b: b == 32,
            "line": lambda b: b == 10, "stop": lambda b: (b == 44) | (b == 46), "other script": lambda b: b >= 128,
            "mark": lambda b: (b > 32) & (b < 127) & ~((b >= 48) & (b <= 57)) & ~((b | 32) >= 97) & (b != 44) & (b != 46)
            | (b >= 123) & (b < 127)}
STATISTICS = [*_CLASSES, "characters", "words", "word length", "repeated words", "seen words"]


def statistics(texts: pa.Array, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Structure statistics of whole texts, all between about 0 and 1."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets, size = offsets - offsets[0], np.maximum(np.diff(offsets), 1)
    counts = np.diff(bounds)

    def share(flags: np.ndarray, at: np.ndarray, whole: np.ndarray) -> np.ndarray:
        hits = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return (hits[at[1:]] - hits[at[:-1]]) / whole

    repeated = np.zeros(len(words), bool)
    repeated[1:] = words[1:] == words[:-1]
    repeated[bounds[:-1][counts > 0]] = False
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    ordered = np.sort((words >> np.uint64(24)) | (owner << np.uint64(40)))
    new = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    kinds = np.bincount((ordered[new] >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    return np.column_stack(
        [share(test(data), offsets, size) for test in _CLASSES.values()]
        + [np.log1p(size) / 10, np.log1p(counts) / 10, size / np.maximum(counts, 1) / 20,
           share(repeated, bounds, np.maximum(counts, 1)), 1 - kinds / np.maximum(counts, 1)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots of all texts, where each text's begin, and the statistics."""
    words, bounds = word_hashes(texts)
    return (words & np.uint64(WORD_SLOTS - 1)).astype(np.int64), bounds, statistics(texts, words, bounds)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        out[held] = np.add.reduceat(values, bounds[:-1][held], axis=0)
    return out


class FactorisationMachine:
    """Weights and vectors of the words (first) and the statistics (last)."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(13)
        self.centre, self.spread, self.bias = centre, spread, 0.0
        count = WORD_SLOTS + len(centre)
        self.weights = np.zeros(count, np.float32)
        self.vectors = (random.standard_normal((count, FACTORS)) * 0.05).astype(np.float32)

    def _scaled(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.centre) / self.spread, -5, 5)

    def _sums(self, slots: np.ndarray, bounds: np.ndarray, stats: np.ndarray):
        each = 1 / np.maximum(np.diff(bounds), 1)
        # One row of a table per word holds its vector, weight and squared length, so that words are looked up once.
        table = np.column_stack([self.vectors, self.weights, (self.vectors ** 2).sum(axis=1)]).astype(np.float32)
        words = _per_text(table[slots], bounds).astype(float)
        own = table[WORD_SLOTS:]
        summed = words[:, :FACTORS] * each[:, None] + stats @ own[:, :FACTORS]
        squares = words[:, -1] * each ** 2 + stats ** 2 @ own[:, -1]
        linear = words[:, FACTORS] * each + stats @ own[:, FACTORS]
        return self.bias + linear + ((summed ** 2).sum(axis=1) - squares) / 2, summed, each

    def score(self, slots: np.ndarray, bounds: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self._sums(slots, bounds, self._scaled(stats))[0], -30, 30)))

    def fit(self, slots: np.ndarray, bounds: np.ndarray, stats: np.ndarray, labels: np.ndarray) -> None:
        """Lower the logistic loss, with both labels weighed alike, by Adam steps over all examples."""
        stats = self._scaled(stats)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
        owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
        first, second = [np.zeros((len(self.weights), FACTORS + 1)) for _ in range(2)]
        for step in range(1, STEPS + 1):
            margin, summed, each = self._sums(slots, bounds, stats)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * weight
            pull = np.column_stack([error[:, None] * summed, error])
            slope = np.empty_like(first)
            for k in range(FACTORS + 1):
                slope[:WORD_SLOTS, k] = np.bincount(slots, (pull[:, k] * each)[owner], WORD_SLOTS)
            slope[WORD_SLOTS:] = stats.T @ pull
            own = np.concatenate([np.bincount(slots, (error * each ** 2)[owner], WORD_SLOTS), (stats ** 2).T @ error])
            slope[:, :FACTORS] -= self.vectors * own[:, None]
            slope += 1e-4 * np.column_stack([self.vectors, self.weights])
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope ** 2
            move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
            self.vectors -= move[:, :FACTORS].astype(np.float32)
            self.weights -= move[:, FACTORS].astype(np.float32)
            self.bias -= float(error.sum())


def _examples(batches):
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            part = batch.slice(at, TOGETHER)
            slots, bounds, stats = features(part["text"])
            yield pa.RecordBatch.from_arrays([
                part["quality"].cast(pa.int32()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots, pa.int32())),
                pa.ListArray.from_arrays(pa.array(np.arange(0, stats.size + 1, stats.shape[1]), pa.int32()), pa.array(stats.ravel()))],
                ["quality", "slots", "stats"])


def train(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A model from at most 1,000 documents of each label; `labels` has `doc_id` and `quality`, 0 or 1.

    Labels of equal id must agree; null ones don't count. Without labels every text scores 0.5.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = sample_per_class(marked, "quality", LEARNED_DOCS)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(_examples, "quality int, slots array<int>, stats array<double>").toArrow().combine_chunks())
    stats = np.array(rows["stats"].to_pylist(), float).reshape(-1, len(STATISTICS))
    if not len(stats):
        return FactorisationMachine(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = FactorisationMachine(stats.mean(axis=0), stats.std(axis=0) + 1e-3)
    slots = [np.array(s, np.int64) for s in rows["slots"].to_pylist()]
    model.fit(np.concatenate(slots), np.concatenate([[0], np.cumsum([len(s) for s in slots])]), stats,
              rows["quality"].to_numpy().astype(float))
    return model


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The documents' `doc_id` and the probability that their whole text is good; a null text counts as an empty one."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(model.score(*features(part["text"])))],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of a third of them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train(docs, labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 3, 1)))
    return (score(docs, model).withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
