"""Mix documents so that each source contributes a wanted number of words.

A source below its wanted share is repeated, one above it is thinned. Every document is emitted floor(rate) times, and
once more with a probability equal to the fraction of the rate. For that, a source's documents lie on a circle in hash
order, each as long as its text. A stretch of the length that is still wanted starts at a point drawn from the seed, and the
documents that begin in it get the extra copy. So the chance is the fraction for every document, also for the only one of a
source, and the words taken stay within about a document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.llm.staging import staged
from vigilo.sources.tables import read_table

SLOTS = 1 << 14  # resolution of the circle


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _slot(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(SLOTS)).cast("int")


def source_rates(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                 max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Target, certain copies and stretch of slots with an extra copy per source, from documents with `doc_id`, `source` and `size`.

    Sources in code-point order (null last) take the weights in turn and share `share` times all words by them.
    No target exceeds `max_repeats` times its source's words; what that leaves over goes to the others by weight.
    Needs max_repeats >= share. A source without words has target 0.
    """
    slots = staged(
        sized.groupBy("source", _slot(F.col("doc_id"), seed).alias("slot")).agg(F.sum("size").alias("words")), "mixing_slots")
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    rates = (
        slots.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.row_number().over(in_order) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        # The sources that reach their limit come first in this order. What is left for the rest, per unit of
        # weight, grows up to the first source below its limit and shrinks after it.
        .withColumn("per_weight",
                    (F.sum("source_size").over(everything) * F.lit(float(share))
                     - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))))
        .withColumn("target", F.least("limit", F.max("per_weight").over(everything) * F.col("weight")))
        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("extra", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("drawn", F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "source"), F.lit(1 << 30)) / F.lit(1 << 30) * F.col("source_size"))
        .withColumn("end", F.col("drawn") + F.col("extra"))
        .select("source", "source_size", "target", "copies", "drawn", (F.col("end") > F.col("source_size")).alias("wraps"),
                F.when(F.col("end") > F.col("source_size"), F.col("end") - F.col("source_size")).otherwise(F.col("end")).alias("end")))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    passed = slots.select("source", "slot", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("passed"))

    def first_from(point: str) -> Column:
        return F.coalesce(F.min(F.when(F.col("passed") >= F.col(point), F.col("slot"))), F.lit(SLOTS)).alias(point)

    return staged(
        rates.alias("r").join(passed.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .groupBy("r.source", "source_size", "target", "copies", "wraps").agg(first_from("drawn"), first_from("end")), "mixing_rates")


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Each row as `doc`, with its source's `source_size` and `target` and the `copies` to emit of it."""
    slot = _slot(F.col("doc.doc_id"), seed)
    after, ahead = slot >= F.col("drawn"), slot < F.col("end")
    extra = F.when(F.col("wraps"), after | ahead).otherwise(after & ahead)
    return (docs.select(F.struct("*").alias("doc")).join(rates, F.col("doc.source").eqNullSafe(rates["source"]))
            .select("doc", "source_size", "target", (F.col("copies") + extra.cast("long")).alias("copies")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the documents' own columns, each row as often as its source's rate asks for.

    Null and empty texts weigh nothing and follow their source's rate. Rows that repeat a doc_id share its fate.
    An empty table gives an empty mix.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    out = with_copies(docs, source_rates(sized, **options), options.get("seed", 17))
    return (out.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"doc.`{c}`") for c in docs.columns]))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    return (with_copies(sized, source_rates(sized, **options), options.get("seed", 17))
            .select("doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("copies")).alias("taken"), "doc.source"))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus with sources weighed 5, 2, 1."""
    return mixing_plan(read_table(spark, root, "documents"))
