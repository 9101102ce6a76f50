"""Operations checks and catalog helpers on small made-up inputs, against hand-worked answers."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import functions as F

from vigilo.plans import catalog, operations
from vigilo.session import shared_dir
from vigilo.sources.tables import read_table

T0 = dt.datetime(2026, 11, 30, 8, 0)


def test_merge_host_lists(spark):
    # Made-up server lists.
    a = spark.createDataFrame([(" srv01.corp.example.com ",), ("",), (None,), ("SRV02",)], "host string")
    b = spark.createDataFrame([("srv01.CORP.example.com",), ("srv03",), ("   ",)], "host string")
    got = {r["host"]: r["lists"] for r in operations.merge_host_lists({"a": a, "b": b}).collect()}
    assert got == {"srv01.corp.example.com": ["a", "b"], "srv02": ["a"], "srv03": ["b"]}


def test_classify_portals(spark):
    hosts = spark.createDataFrame([("rs1.example.com",), ("web.example.com",)], "host string")
    responses = spark.createDataFrame([
        ("https://rs1.example.com/ReportServer/", 200, "<title>SQL Server Report Server</title>"),
        ("http://rs1.example.com/reports", 500, "error"),
        ("https://web.example.com/reports", 200, "<title>Shop</title>"),
    ], "url string, http_status int, body string")
    rows = operations.classify_portals(hosts, responses).collect()
    assert len(rows) == 8
    likely = {r["host"]: r["is_likely_portal"] for r in rows}
    assert likely == {"rs1.example.com": True, "web.example.com": False}


def test_availability_outages(spark):
    minute = dt.timedelta(minutes=1)
    ups = [True, False, False, False, True, False, True, True, False]
    probes = spark.createDataFrame([("p1", T0 + i * minute, u) for i, u in enumerate(ups)],
                                   "server string, checked_at timestamp, reachable boolean")
    r = operations.availability(probes).first()
    assert (r["probes"], r["up_probes"]) == (9, 4)
    assert r["uptime_share"] == 4 / 9
    # Outages: 1->4 (3 min), 5->6 (1 min), 8 alone (0 min); only the first lasts more than 2 minutes.
    assert (r["outages"], r["longest_outage_minutes"]) == (1, 3.0)


def test_verify_checksums(spark):
    folder = f"{shared_dir(spark)}/test-backups-{uuid.uuid4().hex}"
    os.makedirs(folder)
    contents = {"a.bak": b"alpha", "b.bak": b"bravo", "c.bak": b"charlie"}
    for name, data in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    files = operations.read_files(spark, folder, "*.bak").select(
        F.regexp_extract("path", "([^/]+)$", 1).alias("file_name"), "length", "content")
    # A made-up manifest: one hash matches, one is of other bytes, one file is missing.
    manifest = spark.createDataFrame([
        ("a.bak", hashlib.sha256(b"alpha").hexdigest()), ("b.bak", hashlib.sha256(b"tampered").hexdigest().upper()),
        ("d.bak", "00")], "file_name string, sha256 string")
    got = {r["file_name"]: (r["status"], r["size"]) for r in operations.verify_checksums(files, manifest).collect()}
    assert got == {"a.bak": ("ok", 5), "b.bak": ("mismatch", 5), "c.bak": ("not_in_manifest", 7),
                   "d.bak": ("missing_file", None)}


def test_latest_backups(spark):
    listing = spark.createDataFrame([
        ("Sales_20261101_020000.bak", T0), ("Sales_20261130_020000.bak", T0 - dt.timedelta(days=3)),
        ("HR_Model_20261129_230000.abf", T0), ("notes.txt", T0)], "file_name string, modified_at timestamp")
    got = {r["database"]: (r["file_name"], r["backups"]) for r in operations.latest_backups(listing).collect()}
    assert got == {"Sales": ("Sales_20261130_020000.bak", 2), "HR_Model": ("HR_Model_20261129_230000.abf", 1)}


def test_files_are_hashed_from_their_blocks(spark):
    # Made-up files: whole, damaged, without a stored hash, lacking a block, cut short, empty, deleted.
    data = {name: [os.urandom(1000 + k) for k in range(5)] for name in ("whole", "damaged", "new", "gap", "short")}
    blocks = [(name, k, part) for name, parts in data.items() for k, part in enumerate(parts) if (name, k) not in (("gap", 2), ("short", 4))]
    blocks = blocks[::-1] + blocks[3:5]  # in no order, some landed twice
    listing = [(name, sum(map(len, parts))) for name, parts in data.items()] + [("empty", 0)]
    hashes = [(name, hashlib.sha256(b"".join(parts)).hexdigest()) for name, parts in data.items() if name != "new"]
    hashes = [(name, sha[::-1] if name == "damaged" else sha) for name, sha in hashes] + [("gone", "00"), ("empty", hashlib.sha256().hexdigest())]
    got = operations.backup_checksums(
        spark.createDataFrame(listing, "path string, size_bytes long"),
        spark.createDataFrame(blocks, "path string, number long, data binary").repartition(4),
        spark.createDataFrame(hashes, "path string, sha256 string"))
    assert {r["path"]: r["status"] for r in got.collect()} == {
        "whole": "ok", "damaged": "mismatch", "new": "not_in_manifest", "gap": "incomplete", "short": "incomplete", "empty": "ok",
        "gone": "missing_file"}


def test_latest_backups_in_either_case_per_folder(spark):
    listing = spark.createDataFrame([
        ("a", "Sales_20261130_020000.BAK", T0), ("a", "Sales_20261129_020000.bak", T0), ("b", "Sales_20261128_020000.bak", T0),
        ("a", "Sales_20261201_020000.bak.tmp", T0), ("a", "rskey_20261201.snk", T0)], "folder string, file_name string, modified_at timestamp")
    got = {(r["folder"], r["database"]): r["file_name"] for r in operations.latest_backups(listing, by=["folder"]).collect()}
    assert got == {("a", "Sales"): "Sales_20261130_020000.BAK", ("b", "Sales"): "Sales_20261128_020000.bak"}


def test_suspect_backups(spark):
    # A made-up server log; events are a start (1) or an end (2).
    def event(kind, database, when="2026-11-30 02:00:00"):
        return f"{when} EventClass=32 EventSubclass={kind} Database={database}"

    lines = [event(1, "A"), "noise", event(1, "B"), event(2, "A"), event(1, "A"), event(1, "A"), event(2, "A"), event(2, "C"),
             event(1, "C d"), event(2, "C d", "2026-11-31 02:00:00"), event(3, "B"), event(2, "b")]
    rows = [("x.log", k + 99_997, text) for k, text in enumerate(lines, 1)] + [("y.log", 1, event(2, "B"))]
    got = operations.suspect_starts(spark.createDataFrame(rows, "path string, number long, text string")).collect()
    assert sorted((r["log_file"], r["line_number"] - 99_997, r["database"]) for r in got) == [("x.log", 3, "B"), ("x.log", 5, "A"), ("x.log", 9, "C d")]


def test_probes_of_one_server_count_once(spark):
    # Made-up probes: two spellings of one server, one probe recorded twice.
    checks = spark.createDataFrame([("uptime", "P1.example.com", T0, 200, None), ("uptime", "p1.example.com", T0, 200, None),
                                    ("uptime", "p1.example.com", T0 + dt.timedelta(minutes=1), None, "timeout"),
                                    ("render", "/A", T0, 200, None)], "kind string, target string, checked_at timestamp, http_status long, error string")
    r = operations.availability(operations.portal_probes(checks)).collect()
    assert [(x["server"], x["probes"], x["up_probes"]) for x in r] == [("p1.example.com", 2, 1)]


def test_render_address_escapes_parameters(spark):
    rows = [("/A b", " ", "Region=Nord & Sud;Year=2026;broken;=x"), ("/A", "EXCEL", None), ("/A", None, "q=a=b+c")]
    got = spark.createDataFrame(rows, "p string, f string, q string").select(catalog.test_url("p", "f", "q", "https://r/")).collect()
    assert [r[0] for r in got] == ["https://r?/A%20b&rs:Format=PDF&rs:Command=Render&Region=Nord%20%26%20Sud&Year=2026",
                                   "https://r?/A&rs:Format=EXCEL&rs:Command=Render", "https://r?/A&rs:Format=PDF&rs:Command=Render&q=a%3Db%2Bc"]


def test_access_review_inherits_from_the_nearest_folder(spark):
    # A made-up catalog: /A/B is missing from it, /a stands there twice, and /C has no folder of its own.
    def item(item_id, path, kind, inherits, *grants):
        return item_id, path, kind, inherits, [(who, list(roles)) for who, *roles in grants]

    rows = [item("0", "/", "Folder", False, ("Root", "Browser")), item("1", "/A", "Folder", False, ("G1", "Browser", "Publisher")),
            item("2", "/a", "folder", False, ("g1", "Browser"), ("G2", "Browser"), (None, "Browser")), item("3", "/A/B/r1", "Report", True),
            item("4", "/A/r2", "LinkedReport", False, ("G3", "Browser")), item("5", "/C/r3", "Report", True), item("6", "/A/r4", "Report", False)]
    got = catalog.access_review(spark.createDataFrame(rows, "item_id string, path string, type_name string, inherit_parent boolean, "
                                                      "policies array<struct<group_user_name string, roles array<string>>>"))
    assert sorted((r["item_id"], r["principal"], r["role"], r["granted_at"]) for r in got.collect()) == [
        ("3", "g1", "Browser", "/a"), ("3", "g1", "Publisher", "/a"), ("3", "g2", "Browser", "/a"), ("4", "g3", "Browser", "/a/r2"),
        ("5", "root", "Browser", "/")]


def test_scan_log_keeps_last_matches(spark):
    # A made-up server log.
    lines = [f"2026-11-30 10:{i:02d}:00 {'ERROR disk' if i % 3 == 0 else 'info ok'}" for i in range(60)]
    lines += ["no date Error here", "2026-11-30 11:00:00 Warning: slow", "2026-11-30 11:01:00 FAILED job"]
    df = spark.createDataFrame([("srv.log", i, t) for i, t in enumerate(lines)], "file string, line_no int, text string")
    r = operations.scan_log(df, keep=5, show=2).first()
    assert r["matching_lines"] == 22
    assert r["recent_matches"] == 5
    assert r["last_lines"] == ["2026-11-30 11:00:00 Warning: slow", "2026-11-30 11:01:00 FAILED job"]


def test_nest_then_flatten_gives_the_distinct_rows(spark, small_root):
    cat = read_table(spark, small_root, "catalog_items")
    flat = catalog.permissions_of(cat)
    nested = catalog.nest(flat)
    again = catalog.permissions_of(nested.withColumn("policies", F.col("policies")))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, flat.distinct().collect()), key=str)


def test_reconcile_reports_counts_and_items(spark, small_root):
    src = read_table(spark, small_root, "catalog_items")
    first = src.orderBy("path").first()["path"]
    tgt = src.filter(F.col("path") != first).withColumn(
        "name", F.when(F.lower("type_name") == "folder", F.upper("name")).otherwise(F.col("name")))
    out = catalog.reconcile(src, tgt).collect()
    items = {(r["path"], r["status"]) for r in out if r["check"] == "item"}
    assert (first, "missing_in_target") in items
    changed = {p for p, s in items if s == "changed"}
    folders = {r["path"] for r in src.filter(F.lower("type_name") == "folder").collect()
               if r["name"] != r["name"].upper() and r["path"] != first}
    assert changed == folders
    counts = {r["type"]: (r["source_count"], r["target_count"]) for r in out if r["check"] == "count"}
    assert sum(s for s, _ in counts.values()) == src.count()
    assert sum(t for _, t in counts.values()) == src.count() - 1


def test_render_results(spark):
    requests = spark.createDataFrame([("1", "/A/R1", "A_R1.PDF"), ("2", "/A/R2", "A_R2.PDF"),
                                      ("3", "/A/R3", "A_R3.PDF"), ("4", "/A/R4", "A_R4.PDF")],
                                     "item_id string, path string, file_name string")
    responses = spark.createDataFrame([("/A/R1", 200, 12, 1000, None), ("/A/R2", 200, 10, 0, None),
                                       ("/A/R3", 500, 5, 10, "HTTP 500")],
                                      "path string, http_status int, duration_ms bigint, size_bytes bigint, error string")
    results = catalog.render_results(requests, responses)
    got = {r["path"]: r["status"] for r in results.collect()}
    assert got == {"/A/R1": "OK", "/A/R2": "KO", "/A/R3": "KO", "/A/R4": "KO"}
    assert tuple(catalog.render_counts(results).first()) == (1, 3)


def _availability_whole_history(probes, min_minutes=2.0):
    """Brute force: one window over each server's whole probe history."""
    from pyspark.sql import Window

    w = Window.partitionBy("server").orderBy("checked_at")
    p = probes.withColumn("start", ~F.col("reachable") & F.coalesce(F.lag("reachable").over(w), F.lit(True)))
    p = p.withColumn("run", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    p = p.withColumn("next_up", F.min(F.when(F.col("reachable"), F.col("checked_at"))).over(
        w.rowsBetween(1, Window.unboundedFollowing)))
    down = p.filter(~F.col("reachable")).groupBy("server", "run").agg(
        F.min("checked_at").alias("s"), F.max("checked_at").alias("l"), F.min("next_up").alias("e"))
    down = down.withColumn("m", (F.unix_micros(F.coalesce("e", "l")) - F.unix_micros("s")) / 60e6)
    return {r["server"]: (r["n"], r["longest"]) for r in down.filter(F.col("m") > min_minutes).groupBy("server").agg(
        F.count("*").alias("n"), F.max("m").alias("longest")).collect()}


def test_availability_across_midnight_matches_whole_history(spark, small_root):
    from vigilo.plans import governance

    log = governance.executions(read_table(spark, small_root, "report_executions"))
    probes = log.select(F.col("source").alias("server"), F.col("time_start").alias("checked_at"),
                        F.coalesce(F.lower("status") == "rssuccess", F.lit(False)).alias("reachable"))
    # Made-up probes: an outage from 23:58 to 00:05 across two days, then one spanning a whole day.
    extra = spark.createDataFrame(
        [("edge", dt.datetime(2026, 11, 1, 23, 56), True), ("edge", dt.datetime(2026, 11, 1, 23, 58), False),
         ("edge", dt.datetime(2026, 11, 2, 0, 1), False), ("edge", dt.datetime(2026, 11, 2, 0, 5), True),
         ("edge", dt.datetime(2026, 11, 3, 9, 0), False), ("edge", dt.datetime(2026, 11, 4, 9, 0), False),
         ("edge", dt.datetime(2026, 11, 5, 9, 0), True), ("edge", dt.datetime(2026, 11, 6, 9, 0), False)],
        "server string, checked_at timestamp, reachable boolean")
    probes = probes.unionByName(extra)
    got = {r["server"]: (r["outages"], r["longest_outage_minutes"])
           for r in operations.availability(probes).collect() if r["outages"] > 0}
    assert got == _availability_whole_history(probes)
    assert got["edge"] == (2, 2 * 24 * 60.0)


def test_sequence_operators_do_not_depend_on_the_slice(spark, small_root):
    from vigilo.operators.sequences import peak_overlap, with_previous_time
    from vigilo.plans import governance

    runs = governance.refresh_runs(governance.executions(read_table(spark, small_root, "report_executions")))
    runs = runs.filter(F.col("time_end").isNotNull())
    by_day = sorted(map(tuple, peak_overlap(runs, "source", "time_start", "time_end").collect()))
    by_hour = sorted(map(tuple, peak_overlap(runs, "source", "time_start", "time_end", unit="hour").collect()))
    assert by_day == by_hour
    cols = ["execution_id", "prev_time"]
    a = with_previous_time(runs, "item_path", "time_start", "execution_id").select(*cols)
    b = with_previous_time(runs, "item_path", "time_start", "execution_id", unit="hour").select(*cols)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_peak_overlap_half_open_intervals(spark):
    from vigilo.operators.sequences import peak_overlap

    h = dt.timedelta(hours=1)
    # Made-up refresh runs on two sources.
    runs = spark.createDataFrame([
        ("s1", T0, T0 + h), ("s1", T0 + h, T0 + 2 * h),            # touching: never two at once
        ("s1", T0 + 3 * h, T0 + 3 * h),                              # empty: counts nowhere
        ("s2", T0, T0 + 3 * h), ("s2", T0 + h, T0 + 2 * h), ("s2", T0 + h, T0 + 5 * h),
        ("s2", T0 + 23 * h, T0 + 26 * h), ("s2", T0 + 24 * h, T0 + 25 * h),   # across midnight
    ], "source string, time_start timestamp, time_end timestamp")
    got = {r["source"]: (r["peak"], r["peak_start"]) for r in peak_overlap(runs, "source", "time_start", "time_end").collect()}
    assert got == {"s1": (1, T0), "s2": (3, T0 + h)}
