"""Find credentials in every version of every text, scanning each distinct content once.

A ledger keeps what was scanned: texts are addressed by their SHA-256, and a pair of content and rule version that is
in the ledger is never scanned again. Findings belong to contents and are joined back to all documents that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm.staging import scratch_dir
from vigilo.sources.tables import read_table

RULE_VERSION = "1"
# Kind, pattern, group whose length counts, least length. The order of the kinds breaks ties of position.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,kind:string,stop:int>>"


def _kind_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind in code points: a match starts after all earlier matches and the gaps between them."""
    p = F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, p, F.lit(group)), F.length).alias("counted"))
    walked = F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["counted"] >= least, F.concat(
                F.coalesce(acc["spans"], F.array().cast(SPANS)),
                F.array(F.struct((acc["at"] + m["gap"]).alias("start"), F.lit(rank).alias("rank"),
                                 F.lit(kind).alias("kind"), (acc["at"] + m["gap"] + m["size"]).alias("stop")))))
            .otherwise(acc["spans"]).alias("spans")))
    return F.when(text.rlike(pattern), walked["spans"])


def find_secrets(text: Column) -> Column:
    """All spans of a text by position, then kind; null if there are none."""
    none = F.array().cast(SPANS)
    kinds = [F.coalesce(_kind_spans(text, rank, *rule), none) for rank, rule in enumerate(RULES)]
    spans = F.array_sort(F.concat(*kinds))
    return F.when(F.size(spans) > 0, spans)


def _blob() -> Column:
    """The address of a row's text."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def scan_contents(docs: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """`blob` and `spans` of every content with secrets, after scanning those of the documents that the ledger lacks.

    `ledger` is a folder; it may not exist yet. It gets one sub-folder for each run, which counts once Spark has
    marked it complete, so a run that stops is repeated in full. A null text is an empty one.
    """
    spark = docs.sparkSession
    known = _completed(spark, ledger)
    unseen = docs.select(_blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if known:
        seen = spark.read.parquet(*known).where(F.col("rule_version") == rule_version)
        unseen = unseen.join(seen.select("blob"), "blob", "left_anti")
    run = f"{ledger.rstrip('/')}/{len(known):06d}"
    (unseen.dropDuplicates(["blob"])
     .select("blob", F.lit(rule_version).alias("rule_version"), find_secrets(F.col("text")).alias("spans"))
     .write.mode("overwrite").parquet(run))
    return (spark.read.parquet(*known, run)
            .where((F.col("rule_version") == rule_version) & F.col("spans").isNotNull()).select("blob", "spans"))


def scan_versions(docs: DataFrame, ledger: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """The documents' `doc_id` and `spans` (null if none). Rows that repeat give repeated rows."""
    findings = scan_contents(docs, ledger, rule_version)
    return docs.select("doc_id", _blob().alias("blob")).join(findings, "blob", "left").drop("blob")


def _completed(spark: SparkSession, ledger: str) -> list[str]:
    """The ledger's complete runs, in order; the first incomplete one is where the next run writes."""
    runs = []
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    while fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{ledger.rstrip('/')}/{len(runs):06d}/_SUCCESS")):
        runs.append(f"{ledger.rstrip('/')}/{len(runs):06d}")
    return runs


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame, ledger: str) -> DataFrame:
    """Counts per kind, the spans as `kind:start:end`, and a digest of the spans of the base kinds."""
    spans = F.coalesce("spans", F.array().cast(SPANS))
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return scan_versions(docs, ledger).select(
        "doc_id",
        *[_count(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every found span replaced by `mask`, overlapping spans by one; other texts stay as they are.

    Spans belong to the text itself, so ids may repeat or be null. Other columns stay, but `n_chars`, if there is one,
    follows the new text.
    """
    text, spans = F.col("doc.text"), F.col("spans")
    masked = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    out = docs.select(F.struct("*").alias("doc"), _blob().alias("blob")).join(scan_contents(docs, ledger), "blob", "left").select(
        "doc", "spans", F.when(spans.isNull(), text).otherwise(masked).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(spans.isNull(), F.col("doc.n_chars")).otherwise(F.length("text").cast("long"))
           if "n_chars" in docs.columns else None}
    return out.select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, access keys, tokens and long hexadecimal keys."""
    return secret_report(read_table(spark, root, "documents"), scratch_dir(spark, "secret_ledger"))
