"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The words form two tries, one read forwards and one backwards, whose nodes are numbered. A word cut at a position is a pair
of nodes, that of the part before and that of the part after, with or without the character between them. Two words that
differ by one character have such a pair in common, and as nodes stand for exact strings, no other words have.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.staging import staged
from vigilo.sources.tables import read_table

LEAST_LENGTH = 7
LEAST_COUNT = 2
MUCH_MORE = 10  # how many times more frequent the usual form of a word must be
LETTERS = r"[A-Za-zÀ-ÿ]"
PACKED = 6  # characters of a node's string that fit into its number


def words_of(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, misspelt: int = 0) -> DataFrame:
    """Distinct words of the texts, A to Z in lower case, and their number of occurrences: `word`, `n`.

    With `misspelt` above 0, about one in so many pairs of document and word loses a letter, as a hash of both decides. That
    gives a corpus without typing errors some of a known kind. A missing id counts as an empty one.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}+"), F.lit(0))).alias("word"))
    word = F.translate("word", ascii_uppercase, ascii_lowercase)
    if misspelt:
        found = found.select(word.alias("word"), F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), word)).alias("h"))
        at = (F.col("h") % F.length("word")).cast("int")
        word = F.when(F.col("h") % misspelt == 0, F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
                      ).otherwise(F.col("word"))
    return (found.select(word.alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def trie_nodes(words: list[str], first: int, before: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Node numbers of all prefixes of sorted words, as a table of words by prefix length, and the words' lengths.

    Short prefixes spell their own numbers; longer ones are numbered from `first` on, where they differ from the word before.
    `before` is what the last call returned for its last word.
    """
    width = max([len(w) for w in words] + [len(before[0]) if before else 0])
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    nodes = np.zeros((len(words) + 1, width + 1), np.int64)
    above = np.zeros((1, width), np.uint32)
    if before:
        above[0, :len(before[0])], nodes[0, :len(before[1])] = before
    same = np.logical_and.accumulate(codes == np.concatenate([above, codes[:-1]]), axis=1)
    fresh = ~same & (codes > 0)
    fresh[:, :PACKED] = False
    nodes[1:, 1:][fresh] = first + np.arange(fresh.sum())
    # Numbers rise from word to word, so the largest so far at a depth is that of the latest node there.
    nodes = np.maximum.accumulate(nodes, axis=0)[1:]
    for k in range(min(PACKED, width)):
        nodes[:, k + 1] = nodes[:, k] * 256 + codes[:, k]
    return nodes, (codes > 0).sum(axis=1), (codes[-1], nodes[-1])


def _with_nodes(words: DataFrame, column: str, out: str) -> DataFrame:
    """Adds the nodes of all prefixes of `column`, from the empty one to the whole, as the array `out`.

    All words with the same beginning are sorted in one task, so each longer prefix gets one number; the task's own number
    in front keeps it unique.
    """
    def number(batches):
        first, before = (1 << 62) + (TaskContext.get().partitionId() << 40), None
        for batch in batches:
            if len(batch):
                nodes, sizes, before = trie_nodes(batch[column].to_pylist(), first, before)
                first = max(first, int(nodes.max()) + 1)
                held = np.arange(nodes.shape[1]) <= sizes[:, None]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes + 1)]), pa.int32()), pa.array(nodes[held]))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, out])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + f", {out} array<long>"
    return (words.repartition(F.substring(column, 1, PACKED)).sortWithinPartitions(column).mapInArrow(number, schema))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words (`word`, `n`) that differ by one character: `word`, `near`, `near_n`.

    A pair of nodes has at most one word for each letter between them, so no group of candidates is larger than the alphabet.
    """
    numbered = _with_nodes(words.withColumn("backwards", F.reverse("word")), "word", "heads")
    numbered = staged(_with_nodes(numbered, "backwards", "tails"), "trie_nodes")
    size = F.length("word")
    skipping = numbered.select("word", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), size - 1), lambda at: F.struct(F.get("heads", at).alias("head"), F.get("tails", size - 1 - at).alias("tail")))
    ).alias("at", "cut")).select("word", "n", "at", "cut.*")
    whole = numbered.select("word", "n", F.explode(F.transform(
        F.sequence(F.lit(0), size), lambda at: F.struct(F.get("heads", at).alias("head"), F.get("tails", size - at).alias("tail")))
    ).alias("cut")).select("word", "n", "cut.*")

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.alias("l").join(right.alias("r"), ["head", "tail"]).select(
            F.col("l.word").alias("word"), F.col("l.n").alias("n"), F.col("r.word").alias("near"), F.col("r.n").alias("near_n"))

    replaced = meet(skipping, skipping).where("word != near").select("word", "near", "near_n")
    # Leaving out any of several equal letters in a row gives the same word; the first one stands for all.
    letter = F.substring("word", F.col("at") + 1, F.lit(1))
    first = skipping.where((F.col("at") == 0) | (letter != F.substring("word", F.col("at"), F.lit(1))))
    longer = meet(whole, first)
    return (replaced.union(longer.select("word", "near", "near_n"))
            .union(longer.select("near", "word", "n")))


def _followed(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to: `word`, `root`.

    Each step leads to a word that is several times as frequent, so chains are short, and every round doubles the steps made.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, much_more: int = MUCH_MORE) -> DataFrame:
    """For each word (`word`, `n`): its usual `form`, the `root` its forms lead to, `n`, `n_near` and `form_n`.

    The form is the most frequent word near it (of equal ones the first in code-point order) if that is `much_more` times as
    frequent; otherwise it is null, and the word is its own root. Words must be distinct and have no character above U+00FF.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = staged(words.join(near, "word", "left").withColumn("form", F.when(-F.col("best.less") >= much_more * F.col("n"), F.col("best.form")))
                   .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n")), "near")
    roots = _followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelt_words(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the documents' words, after one in 31 words of a document has lost a letter."""
    return spelling_variants(words_of(read_table(spark, root, "documents"), misspelt=31))
