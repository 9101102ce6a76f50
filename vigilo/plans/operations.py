"""Server operations checks: host lists, portal discovery, availability, backups and logs.

The inputs are recorded observations (probe responses, folder listings, file
contents, log lines) held in DataFrames; the live probing itself is outside Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.functions.stats import count_where
from vigilo.operators.ranking import top_k_per_group
from vigilo.operators.sequences import with_next_value
from vigilo.sources.tables import read_table

PORTAL_SCHEMES = ("http", "https")
PORTAL_PATHS = ("/reports", "/ReportServer")
PORTAL_PATTERN = "(?i)(report server|pbirs)"
LOG_PATTERN = "(?i)(error|warning|fail)"
DATED_LINE = r"^\d{4}-\d{2}-\d{2}"
BACKUP_EVENT = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) EventClass=32 EventSubclass=([12]) Database=([^\n]+)$"


def server_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The landed pieces of one kind of file; rows equal in path and number are copies and count once."""
    return read_table(spark, root, "server_files").where(F.col("kind") == kind).dropDuplicates(["path", "number"])


def merge_host_lists(lists: dict[str, DataFrame], column: str = "host") -> DataFrame:
    """Union of several host lists: trimmed, blanks dropped, distinct ignoring case.

    One row per host (lower case) with the spelling seen first in name order and the lists naming it.
    """
    parts = [df.select(F.col(column).alias("spelling"), F.lit(name).alias("list")) for name, df in lists.items()]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return merged_hosts(allrows)


def merged_hosts(rows: DataFrame) -> DataFrame:
    """One row per host from rows of ``spelling`` and ``list``, whatever white space stands around a name."""
    kept = rows.withColumn("spelling", F.btrim("spelling", F.lit(" \t\r\n")))
    kept = kept.filter(F.col("spelling").isNotNull() & (F.col("spelling") != ""))
    return kept.groupBy(F.lower("spelling").alias("host")).agg(
        F.min("spelling").alias("spelling"), F.array_sort(F.collect_set("list")).alias("lists"))


def listed_hosts(spark: SparkSession, root: str) -> DataFrame:
    """All hosts that the landed server lists name, each with the lists that hold it."""
    lines = server_files(spark, root, "host")
    return merged_hosts(lines.select(F.col("text").alias("spelling"), F.regexp_replace("file_name", r"\.[^.]*$", "").alias("list")))


def portal_candidates(hosts: DataFrame) -> DataFrame:
    """Every host with each of the two schemes and two portal paths."""
    combos = F.array(*[F.struct(F.lit(s).alias("scheme"), F.lit(p).alias("path"))
                       for s in PORTAL_SCHEMES for p in PORTAL_PATHS])
    out = hosts.select("host", F.inline(combos))
    return out.withColumn("url", F.concat("scheme", F.lit("://"), "host", "path"))


def classify_portals(hosts: DataFrame, responses: DataFrame) -> DataFrame:
    """Match candidates to recorded responses (url, http_status, body).

    A host is a likely portal when some candidate answered (status below 400) with a
    body mentioning the report server.  One row per host and candidate URL: of several
    responses to one URL, a reachable one that mentions the report server counts first.
    """
    cands = portal_candidates(hosts)
    answered = F.coalesce(F.col("http_status") < 400, F.lit(False))
    named = F.coalesce(F.col("body").rlike(PORTAL_PATTERN), F.lit(False))
    best = F.max_by(F.struct("http_status", named.alias("named")),
                    F.struct(answered & named, answered, named, -F.col("http_status")))
    resp = (responses.groupBy(F.lower(F.regexp_replace("url", "/+$", "")).alias("__u")).agg(best.alias("r"))
            .select("__u", "r.http_status", "r.named"))
    joined = cands.join(resp, F.lower(cands["url"]) == resp["__u"], "left").drop("__u")
    reachable = F.coalesce(F.col("http_status") < 400, F.lit(False))
    title = F.coalesce(F.col("named"), F.lit(False))
    rows = joined.select("host", "url", "http_status", reachable.alias("reachable"), title.alias("title_match"))
    likely = rows.groupBy("host").agg(F.bool_or(F.col("reachable") & F.col("title_match")).alias("is_likely_portal"))
    return rows.join(likely, "host")


def portal_classification(spark: SparkSession, root: str) -> DataFrame:
    """Which of the listed or recorded hosts look like report portals, by the recorded answers of their addresses."""
    checks = read_table(spark, root, "web_checks").where("kind = 'address'")
    recorded = checks.select(F.lower(F.regexp_extract("target", r"^[a-zA-Z]+://([^/:?#]+)", 1)).alias("host")).where("host != ''")
    hosts = listed_hosts(spark, root).select("host").union(recorded).distinct()
    return classify_portals(hosts, checks.select(F.col("target").alias("url"), "http_status", "body"))


def uptime_records(checks: DataFrame) -> DataFrame:
    """Every recorded uptime probe: ``server`` in lower case, ``checked_at``, ``reachable``."""
    reachable = F.coalesce(F.col("http_status") < 400, F.lit(False)) & F.col("error").isNull()
    return checks.where("kind = 'uptime'").select(F.lower(F.trim("target")).alias("server"), "checked_at", reachable.alias("reachable"))


def portal_probes(checks: DataFrame) -> DataFrame:
    """The uptime probes; one recorded more than once counts once, as reachable if any record is."""
    return uptime_records(checks).groupBy("server", "checked_at").agg(F.bool_or("reachable").alias("reachable"))


def portal_availability(spark: SparkSession, root: str, max_minutes: float = 2.0) -> DataFrame:
    """Uptime share and long outages of each report portal, from its recorded probes."""
    return availability(portal_probes(read_table(spark, root, "web_checks")), min_outage_minutes=max_minutes)


def availability(probes: DataFrame, key: str = "server", ts: str = "checked_at", ok: str = "reachable",
                 min_outage_minutes: float = 2.0) -> DataFrame:
    """Uptime share per server and outages longer than ``min_outage_minutes``.

    An outage is a run of consecutive failed probes; it lasts from its first failed
    probe to the next successful one (or its last failed probe if none follows).
    Ordered steps run per (server, day); what crosses midnight (the previous probe's
    state, the start of an outage still open, the next day's first probe) comes from a
    small per-(server, day) table, so a server with most of the probes is not one task.
    """
    p = probes.select(key, F.col(ts).alias("t"), F.coalesce(F.col(ok), F.lit(False)).alias("up"))
    p = p.withColumn("d", F.to_date("t"))
    local = Window.partitionBy(key, "d").orderBy("t")
    p = p.withColumns({"__prev_up": F.lag("up").over(local), "__next_t": F.lead("t").over(local)})

    days = p.groupBy(key, "d").agg(F.max_by("up", "t").alias("last_up"), F.min("t").alias("first_t"))
    by_day = Window.partitionBy(key).orderBy("d")
    days = days.withColumns({"carry_up": F.lag("last_up").over(by_day),
                             "next_day_t": F.lead("first_t").over(by_day)})
    p = p.join(days.select(key, "d", "carry_up", "next_day_t"), [key, "d"], "left")
    p = p.withColumn("__start", ~F.col("up") & F.coalesce("__prev_up", "carry_up", F.lit(True)))
    p = p.withColumn("__next", F.coalesce("__next_t", "next_day_t"))
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("__local_start", F.max(F.when(F.col("__start"), F.col("t"))).over(running))

    opened = p.groupBy(key, "d").agg(F.max_by("__local_start", "t").alias("own"), F.max_by("up", "t").alias("lu"))
    opened = opened.withColumn("own", F.when(~F.col("lu"), F.col("own")))
    opened = opened.withColumn("inherited", F.last("own", ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))).select(key, "d", "inherited")
    down = p.filter(~F.col("up")).join(opened, [key, "d"], "left")
    down = down.withColumn("outage_start", F.coalesce("__local_start", "inherited"))
    outages = down.groupBy(key, "outage_start").agg(
        F.max("t").alias("__last"), F.max_by("__next", "t").alias("__after"))
    outages = outages.withColumn("outage_end", F.coalesce("__after", "__last")).withColumn(
        "minutes", (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / F.lit(60_000_000.0))
    long = outages.filter(F.col("minutes") > min_outage_minutes).groupBy(key).agg(
        F.count("*").alias("outages"), F.max("minutes").alias("longest_outage_minutes"))
    share = p.groupBy(key).agg(F.count("*").alias("probes"), count_where(F.col("up")).alias("up_probes"))
    out = share.join(long, key, "left")
    return out.select(key, "probes", "up_probes", (F.col("up_probes") / F.col("probes")).alias("uptime_share"),
                      F.coalesce("outages", F.lit(0)).cast("bigint").alias("outages"), "longest_outage_minutes")


def read_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Files under ``path`` as (path, length, content); the ``binaryFile`` source reads each file whole."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .load(path).select("path", "length", "content"))


def hash_blocks(blocks: DataFrame) -> DataFrame:
    """Size and SHA-256 of files landed in blocks (``path``, ``number`` from 0, ``data``), whatever their order.

    A hash is carried from block to block, so a task holds a few blocks of a file and never the whole file. Repeated
    blocks count once. ``complete`` is false if a block before the last one is missing.
    """
    def carried(rows: Iterable[Row]) -> Iterator[tuple]:
        path, number, size, digest, complete = None, -1, 0, None, True
        for row in rows:
            if row["path"] != path or digest is None:
                if digest is not None:
                    yield path, size, digest.hexdigest().upper(), complete
                path, number, size, digest, complete = row["path"], -1, 0, hashlib.sha256(), True
            if row["number"] == number:
                continue
            complete &= row["number"] == number + 1
            number = row["number"]
            digest.update(row["data"] or b"")
            size += len(row["data"] or b"")
        if digest is not None:
            yield path, size, digest.hexdigest().upper(), complete

    ordered = (blocks.where("path IS NOT NULL AND number IS NOT NULL").select("path", "number", "data")
               .repartition("path").sortWithinPartitions("path", "number"))
    # Rows go to Python in batches of a few megabytes this way; Arrow batches are bounded by rows alone.
    return blocks.sparkSession.createDataFrame(
        ordered.rdd.mapPartitions(carried), "path string, size long, sha256 string, complete boolean")


def compare_checksums(actual: DataFrame, manifest: DataFrame, key: str) -> DataFrame:
    """Files (``key``, size, sha256) against a manifest (``key``, sha256), joined in full."""
    expected = manifest.select(key, F.upper(F.trim("sha256")).alias("expected_sha256"))
    both = actual.join(expected, key, "full")
    status = (F.when(F.col("sha256").isNull(), F.lit("missing_file"))
              .when(F.col("expected_sha256").isNull(), F.lit("not_in_manifest"))
              .when(F.col("sha256") == F.col("expected_sha256"), F.lit("ok")).otherwise(F.lit("mismatch")))
    return both.withColumn("status", status)


def verify_checksums(files: DataFrame, manifest: DataFrame, key: str = "file_name") -> DataFrame:
    """Size and SHA-256 of each file against the manifest (file_name, sha256).

    Status: ok, mismatch, missing_file (in the manifest only) or not_in_manifest. The files' contents are single values,
    which Spark limits to 2 GiB; ``hash_blocks`` takes larger files in blocks.
    """
    actual = files.select(key, F.col("length").alias("size"), F.upper(F.sha2("content", 256)).alias("sha256"))
    return compare_checksums(actual, manifest, key).select(key, "size", "sha256", "expected_sha256", "status")


def backup_checksums(listing: DataFrame, blocks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every listed file, hashed from its blocks, against the hash stored when it was written.

    Status as in ``verify_checksums``, and ``incomplete`` for a file that lacks blocks or is not as long as its listing
    says. A listed file without blocks is empty.
    """
    hashed = listing.select("path", "size_bytes").join(hash_blocks(blocks), "path", "left").select(
        "path", F.col("size_bytes").alias("listed_size"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest().upper())).alias("sha256"),
        F.coalesce("complete", F.lit(True)).alias("complete"))
    lacking = ~F.col("complete") | (F.col("listed_size") != F.col("size"))
    return compare_checksums(hashed, manifest, "path").select(
        "path", "listed_size", "size", "sha256", "expected_sha256",
        F.when(lacking & F.col("status").isin("mismatch", "not_in_manifest"), F.lit("incomplete")).otherwise(F.col("status")).alias("status"))


def verify_backup_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Which backup files still hold what was written, by their stored hashes."""
    return backup_checksums(server_files(spark, root, "backup"), read_table(spark, root, "server_files").where("kind = 'block'"),
                            server_files(spark, root, "hash").select("path", F.col("text").alias("sha256")))


BACKUP_NAME = r"(?i)^(.+)_(\d{8}_\d{6})\.(bak|abf)$"


def latest_backups(listing: DataFrame, name_col: str = "file_name", modified_col: str = "modified_at",
                   by: Sequence[str] = ()) -> DataFrame:
    """Newest backup per database from a folder listing; names look like ``<db>_<yyyyMMdd_HHmmss>.bak``, in either case.

    The time in the name decides, then the modification time, then the name. ``by`` names columns that tell apart
    databases of the same name, such as the folder of their server.
    """
    parsed = listing.select(
        "*", F.regexp_extract(name_col, BACKUP_NAME, 1).alias("database"),
        F.try_to_timestamp(F.regexp_extract(name_col, BACKUP_NAME, 2), F.lit("yyyyMMdd_HHmmss")).alias("backup_time"))
    parsed = parsed.filter(F.col("database") != "")
    best = parsed.groupBy(*by, "database").agg(
        F.max(F.struct("backup_time", modified_col, name_col)).alias("b"), F.count("*").alias("backups"))
    return best.select(*by, "database", F.col(f"b.{name_col}").alias(name_col), F.col("b.backup_time").alias("backup_time"),
                       F.col(f"b.{modified_col}").alias(modified_col), "backups")


def latest_backup_per_database(spark: SparkSession, root: str) -> DataFrame:
    """The backup file to restore for each database of each server instance, whose backups share a folder."""
    return latest_backups(server_files(spark, root, "backup"), by=["folder"])


def suspect_starts(lines: DataFrame) -> DataFrame:
    """Backups that started but never finished, from log lines (``path``, ``number``, ``text``).

    A start is finished if the next backup event of its database in the same log is an end. Lines of another form, and
    those whose time is not valid, are no events.
    """
    part = [F.regexp_extract("text", BACKUP_EVENT, k) for k in (1, 2, 3)]
    events = lines.where(F.col("text").rlike(BACKUP_EVENT)).select(
        "path", "number", F.try_to_timestamp(part[0], F.lit("yyyy-MM-dd HH:mm:ss")).alias("at"), part[1].alias("event"),
        part[2].alias("database")).where("at IS NOT NULL")
    started = with_next_value(events, ["path", "database"], "number", "event", "next").where("event = '1'")
    return started.where(F.coalesce("next", F.lit("")) != "2").select(
        F.col("path").alias("log_file"), F.col("number").alias("line_number"), "database", F.col("at").alias("started_at"))


def suspect_backups(spark: SparkSession, root: str) -> DataFrame:
    return suspect_starts(server_files(spark, root, "log"))


def scan_log(lines: DataFrame, keep: int = 50, show: int = 10, file_col: str = "file",
             line_col: str = "line_no", text_col: str = "text") -> DataFrame:
    """Per log file: dated lines mentioning error, warning or fail; how many of the last ``keep``
    lines are such matches, and the text of the last ``show`` of them."""
    hits = lines.filter(F.col(text_col).rlike(DATED_LINE) & F.col(text_col).rlike(LOG_PATTERN))
    total = hits.groupBy(file_col).agg(F.count("*").alias("matching_lines"))
    recent = top_k_per_group(hits, [file_col], [F.desc(line_col)], keep, rank_col="__r")
    shown = recent.groupBy(file_col).agg(
        F.count("*").alias("recent_matches"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("__r") <= show, F.struct(line_col, text_col)))),
                    lambda s: s[text_col]).alias("last_lines"))
    return total.join(shown, file_col)


def scan_error_log(spark: SparkSession, root: str) -> DataFrame:
    """Recent errors, warnings and failures of every landed server log."""
    return scan_log(server_files(spark, root, "log"), file_col="path", line_col="number")


def with_line_numbers(texts: DataFrame, file_col: str, text_col: str) -> DataFrame:
    """Split whole texts into numbered lines."""
    return texts.select(file_col, F.posexplode(F.split(text_col, "\n")).alias("line_no", "text"))


def hosts_in(df: DataFrame, column: str, pattern: str) -> DataFrame:
    return df.select(F.regexp_extract(column, pattern, 1).alias("host"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUSPECT_BACKUPS_SQL = r"""
WITH e AS (SELECT path, number, regexp_extract(text, '^(.{19}) EventClass=32 EventSubclass=([12]) Database=(.+)$', ['at', 'event', 'db']) AS e
  FROM (SELECT DISTINCT path, number, text FROM server_files WHERE kind = 'log')
  WHERE regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} EventClass=32 EventSubclass=[12] Database=.+$')),
valid AS (SELECT path, number, e.event AS event, e.db AS db, try_strptime(e.at, '%Y-%m-%d %H:%M:%S') AS started FROM e WHERE started IS NOT NULL),
n AS (SELECT *, lead(event) OVER (PARTITION BY path, db ORDER BY number) AS following FROM valid)
SELECT path AS log_file, number AS line_number, db AS database, started AS started_at
FROM n WHERE event = '1' AND following IS DISTINCT FROM '2'
"""

# Reference SQL of each job, by job name.
REFERENCE_SQL = {"suspect_backups": SUSPECT_BACKUPS_SQL}
