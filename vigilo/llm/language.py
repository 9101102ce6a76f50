"""Language of texts by unigram models over the pieces of a fixed vocabulary.

Each language has a probability for every piece. A word's probability is the sum over all ways to cut it into pieces,
which the forward algorithm gives without listing them; the probabilities are learned by expectation maximisation over
the same lattice. A text's words multiply, and Bayes' rule with equal priors turns that into a score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vigilo.llm.batches import parts
from vigilo.llm.learning import held_out, sample_per_class
from vigilo.llm.staging import staged
from vigilo.sources.tables import read_table

FLOOR = 1e-7  # probability of a letter that no piece covers
CELLS = 1 << 17  # letters of words that share a lattice, padding included
LEARNED_DOCS = 500  # per language
ROUNDS = 4
UNKNOWN = "und"
SHORT = 3  # standard errors of the fit that short texts are spared
MARGIN = 1.2  # how much further than the oddest learned document a text may fall behind the usual fit

Model = tuple[list[str], list[str], np.ndarray, np.ndarray]  # languages, pieces, log-probabilities, least fit of each language


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece model that consist of letters, lower-cased; a word's start is an underline mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(k).lower() for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix("▁").isalpha() or p == "▁")


def word_table(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a column (runs of letters, lower-cased), the word at each position, and where texts begin."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\p{L}]+", " ")
    words = pc.split_pattern(pc.utf8_trim(letters, " "), " ")
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(), offsets - offsets[0]


def _codes(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


_BASE = 0x9E3779B97F4A7C15


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes; column k is that of the first k letters."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * np.uint64(_BASE) + codes[:, k] + np.uint64(1)
    return out


Lattice = list[tuple[int, int, np.ndarray, np.ndarray]]  # end, length, words with a piece there, and the pieces, by end


class Pieces:
    """The vocabulary as the hashes of all beginnings of pieces, by length."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)  # stands for a letter that is no piece
        self.begins = []
        order = sorted(range(len(pieces)), key=lambda k: len(pieces[k]))
        hashes, sizes = _hashes(_codes(pieces)), np.array([len(p) for p in pieces], np.int64)
        for length in range(1, int(sizes.max(initial=0)) + 1):
            held = np.array([k for k in order if sizes[k] >= length], np.int64)
            begins, first = np.unique(hashes[held, length], return_index=True)
            self.begins.append((begins, np.where(sizes[held[first]] == length, held[first], -1)))

    def lattice(self, words: list[str]) -> tuple[np.ndarray, Lattice]:
        """Letters per word, and every piece at every place in the words."""
        codes = _codes(words)
        sizes, hashes = (codes != 0).sum(axis=1), _hashes(codes)
        word, start = np.nonzero(np.arange(codes.shape[1]) < sizes[:, None])
        found = []
        for length, (begins, piece) in enumerate(self.begins, 1):
            inside = start + length <= sizes[word]
            word, start = word[inside], start[inside]
            part = hashes[word, start + length] - hashes[word, start] * np.uint64(pow(_BASE, length, 1 << 64))
            at = np.minimum(np.searchsorted(begins, part), len(begins) - 1)
            goes_on, here = begins[at] == part, piece[at]
            here = np.where(goes_on, here, -1)
            if length == 1:
                here = np.where(here < 0, self.unknown, here)
            hit = here >= 0
            found.append((start[hit] + length, np.full(hit.sum(), length), word[hit], here[hit]))
            word, start = word[goes_on], start[goes_on]
        end, length, word, piece = (np.concatenate(part) for part in zip(*found))
        key = end * (len(self.begins) + 1) + length
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        return sizes, [(int(end[part[0]]), int(length[part[0]]), word[part], piece[part]) for part in np.split(order, cuts) if len(part)]


def forward(lattice: Lattice, sizes: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log-probability of every prefix, summed over all its segmentations: words x letters x languages."""
    total = np.full((len(sizes), sizes.max(initial=0) + 1, logs.shape[1]), -np.inf)
    total[:, 0] = 0
    for end, length, word, piece in lattice:
        total[word, end] = np.logaddexp(total[word, end], total[word, end - length] + logs[piece])
    return total


def _alike(words: list[str]) -> Iterator[np.ndarray]:
    """Groups of words of similar length, so that a lattice is no wider than they need."""
    order = np.array(sorted(range(len(words)), key=lambda k: len(words[k])), np.int64)
    at = 0
    while at < len(order):
        size = len(words[order[at]]) + 1
        group = order[at:at + max(1, CELLS // size)]
        # The last word is the longest; words much longer than the first wait for the next group.
        group = group[:max(1, sum(len(words[k]) < 2 * size for k in group))]
        yield group
        at += len(group)


def learn(words: list[str], counts: np.ndarray, pieces: list[str]) -> np.ndarray:
    """Log-probabilities of one language's pieces from word counts, followed by that of an unknown letter."""
    vocabulary = Pieces(pieces)
    groups = [(counts[group].astype(float), *vocabulary.lattice(["▁" + words[k] for k in group])) for group in _alike(words)]
    logs = np.full((len(pieces) + 1, 1), -np.log(len(pieces)))
    logs[-1] = np.log(FLOOR)
    for _ in range(ROUNDS):
        expected = np.zeros(len(pieces) + 1)
        for times, sizes, lattice in groups:
            ahead = forward(lattice, sizes, logs)[:, :, 0]
            rows = np.arange(len(sizes))
            whole, behind = ahead[rows, sizes], np.full_like(ahead, -np.inf)
            behind[rows, sizes] = 0
            shares = []
            for end, length, word, piece in reversed(lattice):
                path = logs[piece, 0] + behind[word, end]
                behind[word, end - length] = np.logaddexp(behind[word, end - length], path)
                shares.append(times[word] * np.exp(ahead[word, end - length] + path - whole[word]))
            expected += np.bincount(np.concatenate([edge[3] for edge in reversed(lattice)]), np.concatenate(shares), len(expected))
        logs[:-1, 0] = np.log((expected[:-1] + 0.01) / (expected[:-1] + 0.01).sum())
    return logs[:, 0]


def _word_counts(batches):
    for batch in batches:
        for part in parts(batch, "text"):
            for lang in pc.unique(part["lang"]).to_pylist():
                words, at, _ = word_table(part.filter(pc.equal(part["lang"], lang))["text"])
                counts = np.bincount(at, minlength=len(words))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.string()),
                                                  pa.array(counts, pa.int64())], ["lang", "word", "n"])


def train(labelled: DataFrame, vocabulary: str) -> Model:
    """A model from documents with `text` and `lang`.

    Learns from all words of at most 500 documents per language.
    """
    pieces = vocabulary_pieces(vocabulary)
    chosen = sample_per_class(labelled, "lang", LEARNED_DOCS)
    learned = staged(labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
                     .select("lang", "text"), "learned")
    counted = (learned.mapInArrow(_word_counts, "lang string, word string, n long")
               .where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counted = counted.orderBy("lang", "word").toPandas()
    languages = sorted(counted["lang"].unique())
    models = [learn(rows["word"].tolist(), rows["n"].to_numpy(), pieces)
              for _, rows in sorted(counted.groupby("lang"), key=lambda group: group[0])]
    logs = np.array(models).T.reshape(len(pieces) + 1, len(languages))
    fits = classify(learned, (languages, pieces, logs, np.zeros(len(languages))), ("lang",)).where("lang = lang_pred")
    found = fits.groupBy("lang").agg(F.min("fit").alias("least"), F.median("fit").alias("usual")).collect()
    # How far odd texts fall behind usual ones is taken from all languages, as few documents of one may hold no odd text.
    tail = MARGIN * max((r["least"] / r["usual"] for r in found), default=1)
    usual = {r["lang"]: r["usual"] for r in found}
    return languages, pieces, logs, np.array([tail * usual.get(lang, -np.inf) for lang in languages])


def classify(docs: DataFrame, model: Model, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named by `carry` with `lang_pred`, `score` and `fit`.

    The score is the probability of that language among the learned ones, given the whole text. The fit tells whether it
    is the language at all: the text's log-likelihood per letter, eased for short texts.

    A text that is null or has no letter is `und` with score 0, and so is every text if nothing was learned.
    """
    languages, pieces, logs, _ = model
    carried = docs.select(*[F.col(f"`{c}`") for c in carry])
    given = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*carry, "text"])])

    def predict(batches):
        vocabulary = Pieces(pieces)
        for batch in batches:
            for part in parts(batch, "text"):
                words, position, bounds = word_table(part["text"])
                words = words.to_pylist()
                of_word = np.zeros((len(words), len(languages)))
                for group in _alike(words):
                    sizes, lattice = vocabulary.lattice(["▁" + words[k] for k in group])
                    of_word[group] = forward(lattice, sizes, logs)[np.arange(len(group)), sizes]
                of_word[[k for k, word in enumerate(words) if not word]] = 0
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                total = np.array([np.bincount(text, one[position], len(part)) for one in of_word.T]).T
                letters = np.bincount(text, np.array([len(word) for word in words], float)[position], len(part))
                known, best, letters = letters > 0, total.argmax(axis=1), np.maximum(letters, 1)
                fit = total.max(axis=1) / (letters + SHORT * np.sqrt(letters))
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    *[part[c] for c in carry], pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)]),
                    pa.array(np.where(known, score, 0.0)), pa.array(np.where(known, fit, 0.0))],
                    [*carry, "lang_pred", "score", "fit"])

    if not languages:
        return carried.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0)).withColumn("fit", F.lit(0.0))
    schema = StructType([*carried.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("fit", DoubleType())])
    return given.mapInArrow(predict, schema)


def in_a_language(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents whose text is in one of the learned languages with at least that probability, as they are.

    A text that fits its likeliest language far worse than what that language was learned from is in none of them.
    """
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    fits = F.lit(False)
    for lang, worst in zip(model[0], model[3].tolist()):
        fits |= (F.col("lang_pred") == lang) & (F.col("fit") >= worst)
    kept = classify(docs.select("text", others.alias("others")), model, ("text", "others")).where(fits & (F.col("score") >= least))
    return kept.select(*[F.col(c if c == "text" else f"others.`{c}`") for c in docs.columns])


def default_vocabulary() -> str:
    """The SentencePiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def trained_on(docs: DataFrame) -> Model:
    """A model from the documents that are not held out and have a language."""
    return train(docs.where(~held_out(F.col("doc_id"), 4, 2) & F.col("lang").isNotNull()), default_vocabulary())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, root, "documents")
    return (classify(docs, trained_on(docs)).withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
            .select("doc_id", "held_out", "lang_pred", "score"))
